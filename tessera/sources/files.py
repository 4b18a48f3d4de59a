"""Delimited-text and plain-text files: scans and sinks.

Writers never replace a folder that is also being read: snapshots and
exports go to a new folder (see :func:`tessera.session.workspace`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``value``), blank lines included."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def scan_csv_header(
    spark: SparkSession, path: str | Sequence[str], sep: str = ",", null_marker: str | None = None
) -> DataFrame:
    """CSV with a header naming the columns; every column is text.  Several
    paths are read as one table, duplicates kept."""
    paths = path if isinstance(path, str) else list(path)
    reader = spark.read.option("nullValue", null_marker) if null_marker is not None else spark.read
    return reader.csv(paths, header=True, sep=sep, inferSchema=False)


def scan_csv_inferred(
    spark: SparkSession, path: str, names: Sequence[str], sep: str = ",", null_marker: str | None = None
) -> DataFrame:
    """Headerless CSV with inferred column types, named by position.  Without
    a line there is nothing to infer from, and all columns are text."""
    reader = spark.read.option("nullValue", null_marker) if null_marker is not None else spark.read
    if spark.read.text(path).isEmpty():
        return spark.createDataFrame([], ", ".join(f"`{name}` string" for name in names))
    return reader.csv(path, header=False, sep=sep, inferSchema=True).toDF(*names)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    mode: str = "errorifexists",
    null_marker: str | None = None,
) -> None:
    """Write ``df`` as CSV; text keeps its spaces.  An existing ``path`` is
    refused unless ``mode`` says otherwise.  With the CSV defaults an empty
    text reads back as null; a ``null_marker`` written for nulls keeps the
    two apart."""
    writer = (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_marker is not None:
        writer = writer.option("nullValue", null_marker)
    writer.csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row, with no header, quoting or escaping."""
    df.select(column).write.mode("errorifexists").text(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Publish a Parquet snapshot to a new folder; refuses an existing one."""
    df.write.mode("errorifexists").parquet(path)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected input rows for inspection instead of failing the job."""
    rejected.write.mode("errorifexists").parquet(path)


RATINGS_TSV_SCHEMA = "user_id long, movie_id long, rating int, ts long"


def load_ratings_tsv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Tab-separated ``user, movie, rating, time`` lines without a header.
    Partition folders (such as ``file=u1.test``) become columns."""
    paths = path if isinstance(path, str) else list(path)
    return spark.read.schema(RATINGS_TSV_SCHEMA).option("sep", "\t").option("header", False).csv(paths)
