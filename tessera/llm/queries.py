"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each ``job(spark, data_dir)`` applies one operator with its default
parameters to a whole table and returns its digest columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.contamination import find_benchmark
from tessera.llm.extraction import extract_text
from tessera.llm.language import fit_languages, predict_language
from tessera.llm.lexical import rank_documents
from tessera.llm.licenses import scan_licenses
from tessera.llm.negatives import mine_negatives
from tessera.llm.packing import pack_documents
from tessera.llm.quality import fit_quality, quality_rules, quality_score
from tessera.llm.scoring import score_documents
from tessera.llm.similarity import similar_documents
from tessera.llm.tables import fold, read_table
from tessera.llm.urls import judge_urls
from tessera.llm.warc import archive_pages

#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, one line per block."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 4,096 ids."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and context-mixing log10 probabilities; one of seven folds is held out."""
    held_out = fold("doc_id", 7) == 2
    scores = score_documents(spark, read_table(spark, data_dir, "documents"), ~held_out, F.col("lang"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of one fold in four are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_quality(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, on five-word shingles at 0.8."""
    return similar_documents(spark, read_table(spark, data_dir, "documents"))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"), monotone=True)
    return documents.select("doc_id", quality_rules(F.col("text"), model).alias("r")).select(
        "doc_id", "r.n_words", "r.word_chars", "r.n_symbols", "r.n_dup_lines", "r.n_repeat_words", "r.base_failed",
        "r.kept", "r.score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the WARC archives that hold all pages."""
    return archive_pages(spark, read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark, read_table(spark, data_dir, "documents")).drop("spans")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of one vector in a hundred; one label in seven is shifted to make labels noisy."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")
    )
    return mine_negatives(spark, rows, F.col("id") % 100 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of ``URL_RULES`` for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
