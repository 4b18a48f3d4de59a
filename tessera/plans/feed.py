"""Batch jobs over the dropped sales files, given as a table of file lines
(``file_name, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import sales as ops
from tessera.sources.feed import parse_feed_lines
from tessera.sources.tables import read_table

# The feed lines parsed in SQL: CSV fields (double quotes around a field
# holding commas), typed, with fields that do not parse as null.
FEED_CTE = r"""
WITH raw AS (
  SELECT file_name, line_no,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
  FROM shop_feed WHERE line_no > 1 AND NOT regexp_full_match(line, '[\x00-\x20]*')
), clean AS (
  SELECT file_name, line_no,
         list_transform(f, lambda x: CASE WHEN x LIKE '"%"' AND len(x) >= 2
                                     THEN replace(x[2:len(x) - 1], '""', '"') ELSE x END) AS f
  FROM raw
), sales AS (
  SELECT file_name AS FName, line_no,
         TRY_CAST(f[1] AS INTEGER) AS Item_Id,
         CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS Item_name,
         TRY_CAST(f[3] AS DOUBLE) AS Item_price,
         TRY_CAST(f[4] AS INTEGER) AS Item_qty,
         CAST(TRY_STRPTIME(f[5], '%Y-%m-%d') AS DATE) AS date
  FROM clean
)
"""


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_lines(read_table(spark, data_dir, "shop_feed"))


READ_FEED_CSV_SQL = FEED_CTE + "SELECT * FROM sales"


def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of the dropped files, tagged with its file name."""
    return _sales(spark, data_dir)


LINE_COST_SQL = FEED_CTE + "SELECT FName, line_no, Item_price * Item_qty AS Total_Cost FROM sales"


def line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price times quantity of every sold line."""
    return ops.line_cost(_sales(spark, data_dir)).select("FName", "line_no", "Total_Cost")


BATCH_FILE_TOTALS_SQL = FEED_CTE + """
SELECT FName, arg_min_null(date, line_no) AS sDate, sum(Item_price * Item_qty) AS Total_Cost, count(*) AS n_rows
FROM sales GROUP BY FName
"""


def batch_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: first date, total cost and data rows, over the whole folder."""
    return ops.file_totals(_sales(spark, data_dir))
