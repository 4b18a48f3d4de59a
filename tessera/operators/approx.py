"""Approximate distinct counts for very large ratings tables.

The counts use HyperLogLog sketches (Apache DataSketches, built into Spark).
A sketch starts as a short exact list and becomes a fixed-size register
array only once its group is large, so per-group sketches stay small for the
long tail of rarely rated movies.  Sketches are mergeable: the ``*_sketches``
functions return them as binary columns so that sketches of separate loads
can be combined with :func:`merge_sketches` instead of rescanning old data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the register count: relative standard error about 1.04 / sqrt(2^k),
# 1.6% per movie (k = 12) and 0.8% for table-wide counts (k = 14).
GROUP_LG_K = 12
GLOBAL_LG_K = 14


def rater_sketches(ratings: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """``movie_id, sketch``: a distinct-user sketch per movie."""
    return ratings.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, key: str = "movie_id") -> DataFrame:
    """Union sketches that share ``key`` (for example from several loads)."""
    return sketches.groupBy(key).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def approx_distinct_raters(ratings: DataFrame, lg_k: int = GROUP_LG_K) -> DataFrame:
    """``movie_id, n_users``: estimated distinct raters per movie."""
    return rater_sketches(ratings, lg_k).select("movie_id", F.hll_sketch_estimate("sketch").alias("n_users"))


def approx_catalog_summary(ratings: DataFrame, lg_k: int = GLOBAL_LG_K) -> DataFrame:
    """One row: exact row count, estimated distinct users and movies, and the
    mean of non-null ratings."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("n_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", lg_k)).alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )
