"""Tasks keep their size when tables grow."""

import os

from pyspark.sql import functions as F
from tessera.session import partitions_for
from tessera.streaming import sessions


def test_more_rows_make_more_partitions(spark):
    assert partitions_for(spark.range(1000), each=50) == 20
    assert partitions_for(spark.range(10), each=50) == spark.sparkContext.defaultParallelism


def test_sessions_are_joined_in_the_partitions_that_their_number_asks_for(spark, scratch, monkeypatch):
    monkeypatch.setattr(sessions, "partitions_for", lambda rows: 13)
    rows = spark.range(500).select((F.col("id") % 50).alias("user_id"), (F.col("id") * 9000).alias("ts"))
    found = sessions.batch_sessions(rows)
    assert found.rdd.getNumPartitions() == 13
    found.withColumn("batch", F.lit(0).cast("long")).write.parquet(f"{scratch}/parts")
    assert sessions.current_sessions(spark, f"{scratch}/parts").rdd.getNumPartitions() == 13
