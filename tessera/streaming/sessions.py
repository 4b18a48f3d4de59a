"""Viewing sessions over a stream of ratings, in which any rating may come late.

Every batch is reduced to its own sessions, which are appended to a table.
Readers join them up: a late rating may extend a session or connect two.  So a
batch costs in proportion to its input, nothing is ever too late, and no state
has to be kept.  A replayed batch appends rows that are there already, and equal
rows of one batch count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import partitions_for

SESSION_SCHEMA = "user_id long, first_ts long, last_ts long, n_ratings long, batch long"
GAP = 6 * 3600
# Seconds of a user's ratings that are put in order together at first, so that
# a busy user is spread over many tasks.
BLOCK = 30 * 86400


def join_sessions(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join parts of sessions (``first_ts, last_ts, n_ratings``) that lie at most
    ``gap`` seconds apart and agree in ``keys``."""
    before = Window.partitionBy(*keys).orderBy("first_ts", "last_ts").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("first_ts", "last_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_new = F.coalesce(F.col("first_ts") - F.max("last_ts").over(before) > gap, F.lit(True))
    return (
        parts.withColumn("_new", is_new.cast("int")).withColumn("_session", F.sum("_new").over(upto))
        .groupBy(*keys, "_session")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_ratings").alias("n_ratings"))
        .drop("_session")
    )


def batch_sessions(ratings: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions of one batch of ``user_id, ts``, cut at the ends of time blocks."""
    blocks = ratings.select("user_id", F.expr(f"ts div {BLOCK}").alias("block"), "ts").repartition(partitions_for(ratings), "user_id", "block")
    rows = blocks.groupBy("user_id", "block", "ts").agg(F.count(F.lit(1)).alias("n_ratings"))
    rows = rows.select("user_id", "block", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "n_ratings")
    return join_sessions(rows, ["user_id", "block"], gap).drop("block")


def start_sessions(stream: DataFrame, checkpoint: str, table: str, available_now: bool = False, gap: int = GAP) -> StreamingQuery:
    """Append each batch's sessions of ``user_id, ts`` to ``table``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch_sessions(batch, gap).withColumn("batch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_sessions(spark: SparkSession, table: str, gap: int = GAP) -> DataFrame:
    """``user_id, first_ts, last_ts, n_ratings`` of all sessions so far."""
    parts = spark.read.schema(SESSION_SCHEMA).parquet(table)
    parts = parts.repartition(partitions_for(parts), "user_id").distinct().drop("batch")
    return join_sessions(parts, ["user_id"], gap)
