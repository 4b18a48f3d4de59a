"""Audience jobs: who likes each genre, monthly charts, what drives ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import audience as ops
from tessera.operators import taste
from tessera.operators.regression import least_squares
from tessera.plans.catalog import CATALOG_CTE
from tessera.session import workspace
from tessera.sources.catalog import catalog_snapshot, catalog_titles, rating_rows, viewer_profiles
from tessera.sources.tables import read_table

TOP_K = 10

GENRE_AUDIENCE_SQL = CATALOG_CTE + """
, users AS (
  SELECT user_id, arg_max({'gender': upper(gender), 'age_group': CAST(floor(age / 10) * 10 AS INTEGER)}, line_no) AS u
  FROM viewers GROUP BY user_id
), tagged AS (
  SELECT movie_id, unnest(list_distinct(genres)) AS genre FROM catalog
)
SELECT genre, u.gender AS gender, u.age_group AS age_group, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM rated JOIN tagged USING (movie_id) LEFT JOIN users USING (user_id) GROUP BY ALL
"""


def genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating of every genre by gender and age group."""
    return ops.genre_audience(
        rating_rows(read_table(spark, data_dir, "ratings")),
        catalog_snapshot(read_table(spark, data_dir, "movies")),
        viewer_profiles(read_table(spark, data_dir, "viewers")),
    )


MONTHLY_CHARTS_SQL = CATALOG_CTE + f"""
, chart AS (
  SELECT month, movie_id, views,
         CAST(row_number() OVER (PARTITION BY month ORDER BY views DESC, movie_id) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month, movie_id, count(*) AS views
        FROM rated GROUP BY ALL)
  QUALIFY rank <= {TOP_K}
)
SELECT c.month, c.rank, c.movie_id, coalesce(t.title, 'Unknown') AS title, c.views, p.rank AS previous_rank
FROM chart c LEFT JOIN catalog t ON c.movie_id = t.movie_id
LEFT JOIN chart p ON p.movie_id = c.movie_id AND p.month + INTERVAL 1 MONTH = c.month
"""


def monthly_charts(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most-rated movies of every month with their place in the month before."""
    titles = catalog_titles(read_table(spark, data_dir, "movies"))
    return ops.monthly_charts(rating_rows(read_table(spark, data_dir, "ratings")), titles, k)


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a rating moves with the viewer's age, the release year and the
    number of genres: one least-squares coefficient per term."""
    movies = catalog_snapshot(read_table(spark, data_dir, "movies")).where("release_year > 0")
    viewers = viewer_profiles(read_table(spark, data_dir, "viewers")).where("age IS NOT NULL")
    rows = (
        rating_rows(read_table(spark, data_dir, "ratings"))
        .join(movies.select("movie_id", "release_year", F.size("genres").alias("n_genres")), "movie_id")
        .join(viewers.select("user_id", F.col("age").alias("viewer_age")), "user_id")
    )
    return least_squares(rows, ["viewer_age", "release_year", "n_genres"], "rating")


VIEWER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
), joined AS (
  SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM active
), counts AS (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, count(*) AS n_users FROM joined GROUP BY ALL
)
SELECT *, max(n_users) OVER (PARTITION BY cohort) AS cohort_size, n_users / max(n_users) OVER (PARTITION BY cohort) AS share FROM counts
"""


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users who joined in a month that come back in each later month."""
    return ops.viewer_retention(rating_rows(read_table(spark, data_dir, "ratings")))


def taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in eight groups by the genres that they watch; prints what each group prefers."""
    out = workspace(spark, "taste_groups")
    groups = taste.taste_groups(
        rating_rows(read_table(spark, data_dir, "ratings")), catalog_snapshot(read_table(spark, data_dir, "movies")), out
    )
    spark.read.parquet(f"{out}/groups").orderBy("taste_group", F.desc("mean_share")).show()
    return groups
