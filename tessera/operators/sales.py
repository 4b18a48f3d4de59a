"""Sales lines from the dropped CSV files: line cost and per-file totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_cost(sales: DataFrame) -> DataFrame:
    """Add ``Total_Cost = Item_price * Item_qty`` (null if either is null)."""
    return sales.withColumn("Total_Cost", F.col("Item_price") * F.col("Item_qty"))


def file_totals(sales: DataFrame) -> DataFrame:
    """Per file: the date of its first data row (lowest ``line_no``, even if
    null or not the earliest), the summed cost and the number of rows."""
    costed = line_cost(sales)
    return costed.groupBy("FName").agg(
        F.min_by("date", "line_no").alias("sDate"),
        F.sum("Total_Cost").alias("Total_Cost"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def item_totals(sales: DataFrame) -> DataFrame:
    """``Item_Id, n_lines, units, revenue`` over all lines of each item.

    Costs are added up as decimals, so the order of lines doesn't matter; one
    too large for that is added as it is.  Sums without a value are null."""
    cost = F.col("Total_Cost")
    exact = cost.try_cast("decimal(28,10)")
    sums = line_cost(sales).groupBy("Item_Id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("Item_qty").alias("units"),
        F.sum(exact).cast("double").alias("_usual"), F.sum(F.when(exact.isNull(), cost)).alias("_large"),
    )
    revenue = F.coalesce(F.col("_usual") + F.col("_large"), "_usual", "_large")
    return sums.select("Item_Id", "n_lines", "units", revenue.alias("revenue"))
