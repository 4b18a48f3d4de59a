"""Loaders for raw ``::`` text files of movies, ratings and users.

The position of a line is derived while scanning: the file it is in, where its
piece of the file starts, and its place in that piece.  It doesn't depend on how
Spark cuts or spreads the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import field, fields, parse_integer
from tessera.functions.titles import genre_list, release_year
from tessera.sources import Parsed
from tessera.sources.catalog import last_line_wins


def record_line(*columns: str) -> Column:
    """``::``-joined text of ``columns``; null is empty, a line break a space."""
    texts = [F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"[\r\n]", " ") for c in columns]
    return F.concat_ws("::", *texts)


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """``position, line, parts`` of every line under ``path``.  Files count in
    the order of their names, a shorter name first (``part-99999`` comes before
    ``part-100000``)."""
    name = F.col("_metadata.file_path")
    position = F.struct(F.length(name), name, F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return spark.read.text(path).select(position.alias("position"), F.col("value").alias("line"), fields("value", "::").alias("parts"))


def _part(number: int) -> Column:
    return field(F.col("parts"), number)


def load_movie_records(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id, title, genres, release_year``; the last line of an id wins."""
    lines = scan_records(spark, path).select(
        "position", parse_integer(_part(1)).alias("movie_id"), _part(2).alias("title"), _part(3).alias("genres")
    )
    latest = last_line_wins(lines.where("movie_id IS NOT NULL"), "movie_id", "position", ["title", "genres"])
    return latest.select("movie_id", "title", genre_list(F.col("genres")).alias("genres"), release_year(F.col("title")).alias("release_year"))


def load_user_records(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, gender, age, occupation, zip_code``; the last line of an id wins."""
    lines = scan_records(spark, path).select(
        "position", parse_integer(_part(1)).alias("user_id"), _part(2).alias("gender"),
        parse_integer(_part(3), "int").alias("age"), parse_integer(_part(4), "int").alias("occupation"), _part(5).alias("zip_code"),
    )
    return last_line_wins(
        lines.where("user_id IS NOT NULL"), "user_id", "position", ["gender", "age", "occupation", "zip_code"]
    )


def load_rating_records(spark: SparkSession, path: str) -> Parsed:
    """``user_id, movie_id, rating, ts`` of every line, repeats kept; lines whose
    rating or time is no integer are rejected."""
    lines = scan_records(spark, path).select(
        "line", parse_integer(_part(1)).alias("user_id"), parse_integer(_part(2)).alias("movie_id"),
        parse_integer(_part(3), "int").alias("rating"), parse_integer(_part(4)).alias("ts"),
    )
    complete = F.col("rating").isNotNull() & F.col("ts").isNotNull()
    return Parsed(
        lines.where(complete).drop("line"), lines.where(~complete).select("line"), lines.select(complete.alias("accepted"))
    )
