"""Small helpers that the corpus operators share."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import setting


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1000) -> AbstractContextManager[None]:
    """Hand Python at most ``rows`` rows at once in the jobs that run meanwhile.

    A worker holds a batch several times over, which adds up where rows carry whole texts or sets."""
    before = int(spark.conf.get(BATCH_ROWS))
    return setting(spark, BATCH_ROWS, str(min(rows, before) if before > 0 else rows))


def exact_id(name: str = "doc_id") -> Column:
    """A whole-number id as text, for pandas: a column of numbers with one null
    would become floats there, which round large ids."""
    return F.col(name).cast("long").cast("string")


def fold(key: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's text modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, y) of at most ``rows`` labelled documents, picked by a hash of their id.

    The picked ids are the only side that is broadcast, and ``rows`` bounds
    it.  Null labels are left out; of repeated labels the largest counts.
    """
    picked = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("y"))
        .dropna()
        .groupBy("_id")
        .agg(F.max("y").alias("y"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    texts = documents.select(F.col("doc_id").alias("_id"), "text")
    return texts.join(F.broadcast(picked), "_id").select("text", "y")
