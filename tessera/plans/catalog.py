"""Catalog jobs: loading, genre and title summaries, most-viewed movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx, catalog as ops
from tessera.session import workspace
from tessera.sources.catalog import (
    catalog_snapshot,
    catalog_titles,
    parse_catalog,
    parse_ratings,
    rating_rows,
    viewer_profiles,
)
from tessera.sources.files import quarantine, write_snapshot
from tessera.sources.tables import read_table

TOP_K = 10
TOP_PER_GENRE = 3

# The catalog in SQL: latest line with a title per movie, genre list, year.
CATALOG_CTE = r"""
WITH latest AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn
    FROM movies WHERE title IS NOT NULL) WHERE rn = 1
), catalog AS (
  SELECT movie_id, title,
         list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> '') AS genres,
         coalesce(TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER), 0) AS release_year
  FROM latest
), rated AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
)
"""


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_rows(read_table(spark, data_dir, "ratings"))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_snapshot(_movies(spark, data_dir))


LOAD_MOVIES_SQL = CATALOG_CTE + "SELECT movie_id, title, genres, release_year FROM catalog"


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed catalog snapshot (and the rejected rows) to a new
    folder and return the published snapshot."""
    parsed = parse_catalog(_movies(spark, data_dir))
    out = workspace(spark, "load_movies")
    write_snapshot(parsed.accepted, f"{out}/catalog")
    quarantine(parsed.rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/catalog")


LOAD_RATINGS_SQL = (
    "SELECT line_no, user_id, movie_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL"
)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating facts; rows lacking a rating or time are quarantined."""
    parsed = parse_ratings(read_table(spark, data_dir, "ratings"))
    quarantine(parsed.rejected, f"{workspace(spark, 'load_ratings')}/rejected")
    return parsed.accepted


LOAD_VIEWERS_SQL = """
SELECT user_id, gender, age, occupation, zip_code FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) AS rn FROM viewers) WHERE rn = 1
"""


def load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user from the viewer file, the user's last line winning."""
    return viewer_profiles(read_table(spark, data_dir, "viewers"))


GENRE_COUNTS_SQL = CATALOG_CTE + """
SELECT genre, count(*) AS n FROM (SELECT unnest(genres) AS genre FROM catalog)
GROUP BY genre ORDER BY n DESC, genre
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog genre occurrences per genre, largest first."""
    return ops.genre_counts(_catalog(spark, data_dir))


DISTINCT_GENRES_SQL = CATALOG_CTE + "SELECT DISTINCT unnest(genres) AS genre FROM catalog ORDER BY genre"


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's distinct genres in ascending order."""
    return ops.distinct_genres(_catalog(spark, data_dir))


_INITIAL_SQL = (
    "CASE WHEN title = '' THEN NULL WHEN regexp_full_match(substr(title, 1, 1), '[0-9]') THEN '0-9' "
    "ELSE upper(substr(title, 1, 1)) END"
)

TITLE_INITIAL_COUNTS_SQL = CATALOG_CTE + f"""
SELECT initial, count(*) AS n FROM (SELECT {_INITIAL_SQL} AS initial FROM catalog)
WHERE initial IS NOT NULL GROUP BY initial ORDER BY initial
"""


def title_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per upper-cased first title character (digits pooled)."""
    return ops.title_initial_counts(catalog_titles(_movies(spark, data_dir)))


CATALOG_SUMMARY_SQL = CATALOG_CTE + f"""
SELECT (SELECT count(*) FROM catalog) AS n_movies,
       (SELECT count(*) FROM rated) AS n_ratings,
       (SELECT count(DISTINCT user_id) FROM viewers) AS n_users,
       (SELECT count(DISTINCT g) FROM (SELECT unnest(genres) AS g FROM catalog)) AS n_genres,
       (SELECT count(DISTINCT {_INITIAL_SQL}) FROM catalog) AS n_initials
"""


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: movies, rating rows, users, distinct genres and title initials."""
    viewers = read_table(spark, data_dir, "viewers")
    return ops.catalog_summary(_catalog(spark, data_dir), _rated(spark, data_dir), viewers)


TOP_VIEWED_MOVIES_SQL = CATALOG_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, movie_id) AS INTEGER) AS rank,
       movie_id, coalesce(c.title, 'Unknown') AS title, views
FROM (SELECT movie_id, count(*) AS views FROM rated GROUP BY movie_id
      ORDER BY views DESC, movie_id LIMIT {TOP_K}) v
LEFT JOIN catalog c USING (movie_id) ORDER BY rank
"""


def top_viewed_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-``k`` movies by views.  Only the ``k`` winning ids are looked up:
    the raw catalog rows are semi-joined with them (a broadcast of ``k``
    rows) before the latest-line-wins step."""
    movies = _movies(spark, data_dir)
    rated = _rated(spark, data_dir)
    winners = ops.most_viewed(rated, k).select("movie_id")
    titles = catalog_titles(movies.join(F.broadcast(winners), "movie_id", "left_semi"))
    return ops.top_viewed(rated, titles, k)


LATEST_RELEASES_SQL = CATALOG_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY release_year DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, release_year
FROM catalog ORDER BY release_year DESC, movie_id LIMIT {TOP_K}
"""


def latest_releases(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` newest catalog movies by the year in their title."""
    return ops.latest_releases(catalog_titles(_movies(spark, data_dir)), k)


VIEWS_WITH_TITLES_SQL = CATALOG_CTE + """
SELECT movie_id, coalesce(c.title, 'Unknown') AS title, views
FROM (SELECT movie_id, count(*) AS views FROM rated GROUP BY movie_id) v LEFT JOIN catalog c USING (movie_id)
"""


def views_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per rated movie with its catalog title, or ``Unknown``."""
    return ops.views_with_titles(_rated(spark, data_dir), catalog_titles(_movies(spark, data_dir)))


ORPHAN_RATINGS_SQL = CATALOG_CTE + """
SELECT movie_id, count(*) AS views, count(DISTINCT user_id) AS n_users FROM rated
WHERE movie_id NOT IN (SELECT movie_id FROM catalog) GROUP BY movie_id
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies the catalog does not know, with rating rows and raters."""
    return ops.orphan_ratings(_rated(spark, data_dir), catalog_titles(_movies(spark, data_dir)))


VIEWS_PER_GENRE_SQL = CATALOG_CTE + """
SELECT genre, CAST(coalesce(sum(views), 0) AS BIGINT) AS views, count(*) AS n_movies
FROM (SELECT movie_id, unnest(genres) AS genre FROM catalog) g
LEFT JOIN (SELECT movie_id, count(*) AS views FROM rated GROUP BY movie_id) v USING (movie_id)
GROUP BY genre
"""


def views_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows summed over each genre's catalog occurrences."""
    return ops.views_per_genre(_rated(spark, data_dir), _catalog(spark, data_dir))


TOP_VIEWED_PER_GENRE_SQL = CATALOG_CTE + f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, views FROM (
  SELECT genre, movie_id, title, views,
         row_number() OVER (PARTITION BY genre ORDER BY views DESC, movie_id) AS rank
  FROM (SELECT movie_id, title, unnest(list_distinct(genres)) AS genre FROM catalog) g
  JOIN (SELECT movie_id, count(*) AS views FROM rated GROUP BY movie_id) v USING (movie_id))
WHERE rank <= {TOP_PER_GENRE}
"""


def top_viewed_per_genre(spark: SparkSession, data_dir: str, k: int = TOP_PER_GENRE) -> DataFrame:
    """Per genre, the ``k`` most-viewed catalog movies carrying it."""
    return ops.top_viewed_per_genre(_rated(spark, data_dir), _catalog(spark, data_dir), k)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (all rating rows)."""
    return approx.approx_distinct_raters(read_table(spark, data_dir, "ratings"))


def approx_catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, estimated distinct users and movies, mean rating."""
    return approx.approx_catalog_summary(read_table(spark, data_dir, "ratings"))
