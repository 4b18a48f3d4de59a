"""Rules such as: users who watched these one or two movies mostly watched that one too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def watched_together(spark: SparkSession, ratings: DataFrame, support: float = 0.1, confidence: float = 0.5) -> DataFrame:
    """``watched, also_watched, n_users, support, confidence, lift`` of every rule
    from one or two movies to another, with at least the given shares.

    A movie in a rule has the share ``support`` of all users, so there are at
    most as many of them as a user's average number of movies divided by
    ``support``, however large the table.  Only these movies are counted
    together: each task adds up matrices of them and sends one number per set."""
    seen = ratings.select("user_id", "movie_id").distinct()
    users = seen.agg(F.count_distinct("user_id")).first()[0]
    single = seen.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") / F.lit(max(users, 1)) >= support)
    ids = np.array(sorted(r.movie_id for r in single.collect()), dtype=np.int64)
    shared = spark.sparkContext.broadcast(ids)
    numbered = spark.createDataFrame([(int(m), at) for at, m in enumerate(ids)], "movie_id long, number int")
    lists = seen.join(F.broadcast(numbered), "movie_id").groupBy("user_id").agg(F.collect_list("number").alias("numbers"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = shared.value
        size = len(ids)
        held = []
        for batch in batches:
            rows = np.zeros((len(batch), size), dtype=np.float32)
            for row, numbers in enumerate(batch.numbers):
                rows[row, numbers] = 1
            held.append(np.packbits(rows.astype(bool), axis=1))
        if held:
            packed = np.concatenate(held)
            for first in range(size):  # sets that begin with this movie
                mine = np.unpackbits(packed[packed[:, first // 8] >> (7 - first % 8) & 1 == 1], axis=1, count=size)[:, first:].astype(np.float32)
                both = np.triu(mine.T @ mine)  # row 0: pairs, the diagonal repeats them
                b, c = np.nonzero(both)
                kept = (b < c) | ((b == 0) & (c == 0))
                b, c, n = b[kept], c[kept], both[b[kept], c[kept]]
                yield pd.DataFrame({"a": ids[first], "b": ids[first + b], "c": ids[first + c], "n": n.astype(np.int64)})

    # a set of one movie repeats it three times, a set of two repeats the first
    counted = lists.mapInPandas(count, "a long, b long, c long, n long").groupBy("a", "b", "c").agg(F.sum("n").alias("n"))
    sets = (
        counted.where(F.col("n") / F.lit(max(users, 1)) >= support)
        .select(F.array_sort(F.array_distinct(F.array("a", "b", "c"))).alias("movies"), "n")
    )
    rules = sets.where(F.size("movies") > 1).select("movies", F.col("n").alias("n_users"), F.explode("movies").alias("also_watched"))
    rules = rules.withColumn("watched", F.array_remove("movies", F.col("also_watched")))
    alone = sets.where(F.size("movies") == 1).select(F.col("movies")[0].alias("also_watched"), F.col("n").alias("n_also"))
    share = F.col("n_users") / F.col("n_watched")
    return (
        rules.join(sets.select(F.col("movies").alias("watched"), F.col("n").alias("n_watched")), "watched")
        .join(alone, "also_watched").where(share >= confidence)
        .select(
            F.array_join(F.col("watched").cast("array<string>"), "|").alias("watched"), "also_watched", "n_users",
            (F.col("n_users") / F.lit(max(users, 1))).alias("support"), share.alias("confidence"),
            (share / (F.col("n_also") / F.lit(max(users, 1)))).alias("lift"),
        )
    )
