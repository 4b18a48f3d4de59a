"""Loaders for the catalog, ratings and viewer files.

The catalog and viewer files may repeat a key; the line that comes last in
the file (highest ``line_no``) wins.  That is a per-key aggregate
(``max_by`` on the line position), so it combines map-side and a hot key never
lands whole on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.titles import genre_list, release_year
from tessera.sources import Parsed

CATALOG_COLUMNS = ["movie_id", "title", "genres", "release_year"]


def last_line_wins(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the highest ``order``."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return df.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def parse_catalog(movies: DataFrame) -> Parsed:
    """Raw ``movies`` rows to a keyed catalog snapshot.

    Rows without a title are rejected.  Genres become a list, and the release
    year is derived from the title."""
    accepted = movies.where(F.col("title").isNotNull())
    latest = last_line_wins(accepted, "movie_id", "line_no", ["title", "genres"])
    catalog = latest.select(
        "movie_id",
        "title",
        genre_list(F.col("genres")).alias("genres"),
        release_year(F.col("title")).alias("release_year"),
    )
    rejected = movies.where(F.col("title").isNull()).select("line_no", "movie_id", "genres")
    return Parsed(catalog, rejected, movies.select(F.col("title").isNotNull().alias("accepted")))


def catalog_snapshot(movies: DataFrame) -> DataFrame:
    """The keyed catalog (accepted rows of :func:`parse_catalog`)."""
    return parse_catalog(movies).accepted


def catalog_titles(movies: DataFrame) -> DataFrame:
    """``movie_id, title, release_year`` of the catalog.  Jobs that need no
    genres use it, so the genre column is never read."""
    accepted = movies.where(F.col("title").isNotNull())
    latest = last_line_wins(accepted, "movie_id", "line_no", ["title"])
    return latest.withColumn("release_year", release_year(F.col("title")))


def parse_ratings(ratings: DataFrame) -> Parsed:
    """Rating facts: rows lacking a rating or a time are set aside; repeated
    content and out-of-range ratings are kept as given."""
    complete = F.col("rating").isNotNull() & F.col("ts").isNotNull()
    cols = ["line_no", "user_id", "movie_id", "rating", "ts"]
    return Parsed(
        ratings.where(complete).select(*cols), ratings.where(~complete).select(*cols), ratings.select(complete.alias("accepted"))
    )


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows with both a rating and a time."""
    return parse_ratings(ratings).accepted


def viewer_profiles(viewers: DataFrame) -> DataFrame:
    """One row per user, the user's last line winning; values unchanged."""
    return last_line_wins(viewers, "user_id", "line_no", ["gender", "age", "occupation", "zip_code"])
