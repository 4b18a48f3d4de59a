"""Clean a document corpus and pack it for training, stage by stage.

Every stage takes the documents that the stage before kept.  ``run`` writes
each result as Parquet to the session's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import find_benchmark
from tessera.llm.language import fit_languages, predict_language
from tessera.llm.packing import pack_documents
from tessera.llm.quality import fit_quality, quality_rules
from tessera.llm.similarity import similar_documents
from tessera.llm.tables import read_table
from tessera.session import workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"), monotone=True)
    judged = docs.select(F.struct("*").alias("row"), quality_rules(F.col("text"), model).alias("rules"))
    return judged.filter("rules.kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    guess = predict_language(F.col("text"), fit_languages(docs))
    judged = docs.select(F.struct("*").alias("row"), guess.alias("guess"))
    return judged.filter("guess.lang_pred != 'und' AND guess.score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Rows that repeat a doc_id count as one document; rows without one stay.
    """
    groups = similar_documents(spark, docs)
    groups.write.parquet(base := workspace(spark, "groups"))
    groups = spark.read.parquet(base)
    rest = docs.join(groups.filter("doc_id != class_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    if not repeated.take(1):
        return rest
    again = rest.join(repeated, "doc_id", "left_semi").select(docs.columns)
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(again.dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; rows without a doc_id stay."""
    leaks = find_benchmark(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs, base = read_table(spark, sf_dir, "documents"), workspace(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/stage={number}")
        docs = spark.read.parquet(f"{base}/stage={number}")
    return docs
