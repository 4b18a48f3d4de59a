"""The sales feed: CSV files dropped into a folder.

One parser serves the batch jobs (over a table of file lines) and the streams
(over the folder): comma-separated, double quotes around a field holding commas, ISO
dates, and a field that does not parse becomes null while the row is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from tessera.functions.parse import is_blank

FEED_SCHEMA = StructType(
    [
        StructField("Item_Id", IntegerType(), True),
        StructField("Item_name", StringType(), True),
        StructField("Item_price", DoubleType(), True),
        StructField("Item_qty", IntegerType(), True),
        StructField("date", DateType(), True),
    ]
)
FEED_CSV_OPTIONS = {"dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE"}
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def parse_feed_lines(
    feed: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    header: bool = True,
) -> DataFrame:
    """Rows of the dropped files, one per data line.

    The first line of every file is its header and is dropped even when it
    holds data, unless ``header`` is false; blank lines are skipped.  Output: ``FName, line_no`` and the
    feed columns."""
    data = feed.where((F.col(line_no_col) > int(header)) & ~is_blank(F.col(line_col)))
    row = F.from_csv(F.col(line_col), FEED_SCHEMA.simpleString(), FEED_CSV_OPTIONS)
    return data.select(
        F.col(file_col).alias("FName"),
        F.col(line_no_col).alias("line_no"),
        row.alias("_r"),
    ).select("FName", "line_no", *[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS])


def source_file_name() -> Column:
    """Base name of the file a row was read from.

    The file-source metadata gives the name in URL form (a space as ``%20``);
    a literal ``+`` is protected before decoding so it stays a ``+``."""
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))
