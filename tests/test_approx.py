"""Approximate distinct counts stay inside their error bounds."""

from pyspark.sql import functions as F

from tessera.operators import approx
from tessera.plans import catalog
from tessera.sources.tables import read_table


def test_distinct_raters_within_ten_percent(spark, sf_dir):
    ratings = read_table(spark, sf_dir, "ratings")
    exact = {r["movie_id"]: r["n"] for r in ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    estimated = {r["movie_id"]: r["n_users"] for r in catalog.approx_distinct_raters(spark, sf_dir).collect()}
    assert estimated.keys() == exact.keys()
    for movie, n in exact.items():
        assert abs(estimated[movie] - n) <= 0.10 * n


def test_summary_within_five_percent(spark, sf_dir):
    ratings = read_table(spark, sf_dir, "ratings")
    exact = ratings.agg(
        F.count(F.lit(1)), F.count_distinct("user_id"), F.count_distinct("movie_id"), F.avg("rating")
    ).first()
    got = approx.approx_catalog_summary(ratings).first()
    assert got["n_rows"] == exact[0]
    assert abs(got["n_users"] - exact[1]) <= 0.05 * exact[1]
    assert abs(got["n_movies"] - exact[2]) <= 0.05 * exact[2]
    assert abs(got["mean_rating"] - exact[3]) <= 1e-9 * abs(exact[3])


def test_skewed_group(spark):
    rows = [(1, u) for u in range(20_000)] + [(2, u % 3) for u in range(500)]
    df = spark.createDataFrame(rows, "movie_id long, user_id long")
    got = {r["movie_id"]: r["n_users"] for r in approx.approx_distinct_raters(df).collect()}
    assert abs(got[1] - 20_000) <= 2_000 and got[2] == 3


def test_merged_sketches_equal_one_pass(spark, sf_dir):
    ratings = read_table(spark, sf_dir, "ratings")
    halves = [ratings.where(F.col("line_no") % 2 == i) for i in (0, 1)]
    parts = approx.rater_sketches(halves[0]).unionByName(approx.rater_sketches(halves[1]))
    merged = approx.merge_sketches(parts).select("movie_id", F.hll_sketch_estimate("sketch").alias("n"))
    whole = approx.approx_distinct_raters(ratings)
    assert {r[0]: r[1] for r in merged.collect()} == {r[0]: r[1] for r in whole.collect()}
