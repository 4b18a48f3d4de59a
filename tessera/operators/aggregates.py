"""Grouped summaries and simple projections over ratings, weather, orders and
people.  All aggregates combine map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import exact_sum


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value (nulls skipped), ascending by value."""
    rated = ratings.where(F.col("rating").isNotNull())
    return rated.groupBy("rating").agg(F.count(F.lit(1)).alias("n")).orderBy("rating")


def filter_measure(weather: DataFrame, kind: str = "TMIN") -> DataFrame:
    """Readings whose measure type equals ``kind`` exactly (case-sensitive)."""
    return weather.where(F.col("measureType") == F.lit(kind))


def min_temperature(weather: DataFrame, kind: str = "TMIN") -> DataFrame:
    """Lowest ``kind`` reading per station, as the raw integer."""
    readings = filter_measure(weather, kind)
    return readings.groupBy("stationID").agg(F.min("temperature").alias("minTemperature"))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Total per customer, as a double.  ``amountSpent`` is a decimal number
    in text form, so that the sum is exact and doesn't depend on partitioning."""
    return orders.groupBy("customerID").agg(exact_sum(F.col("amountSpent")).alias("totalAmountSpent"))


def count_by_name(people: DataFrame) -> DataFrame:
    """Rows per name, compared exactly; null names form one group."""
    return people.groupBy("name").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_NAME_SQL = "SELECT name, count(*) AS n FROM {view} GROUP BY name"


def age_flag(people: DataFrame, over: int = 21) -> DataFrame:
    """Each person's name with ``age > over``; every row is kept."""
    return people.select("name", (F.col("age") > F.lit(over)).alias(f"over_{over}"))


def filter_age_range(people: DataFrame, lo: int, hi: int, column: str = "age") -> DataFrame:
    """Rows with ``lo <= age <= hi``; a null age never matches."""
    return people.where(F.col(column).between(lo, hi))


def real_day(text: Column) -> Column:
    """The date of eight digits ``YYYYMMDD``; null if they are no real day."""
    digits = F.when(text.rlike(r"^[0-9]{8}\z"), text)
    dashed = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.when(digits.isNotNull(), dashed.try_cast("date"))


def climate_report(weather: DataFrame) -> DataFrame:
    """``stationID, month, n_days, mean_temperature, normal, anomaly`` from ``stationID, day, measureType, temperature``.

    A day counts if it has a low (``TMIN``) and a high (``TMAX``); its mean lies
    midway.  ``normal`` is the mean of all such days in the same month of any year."""
    low, high = (F.when(F.col("measureType") == kind, F.col("temperature")) for kind in ("TMIN", "TMAX"))
    days = weather.groupBy("stationID", "day").agg(F.min(low).alias("low"), F.max(high).alias("high")).where("low + high IS NOT NULL")
    # twice the day's mean is a whole number, so sums are exact in any order
    months = days.groupBy("stationID", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.sum(F.col("low").cast("long") + F.col("high")).alias("twice")
    )
    years = Window.partitionBy("stationID", F.month("month"))  # one row per year
    mean = F.col("twice") / F.col("n_days") / 2
    normal = F.sum("twice").over(years) / F.sum("n_days").over(years) / 2
    return months.select("stationID", "month", "n_days", mean.alias("mean_temperature"), normal.alias("normal"), (mean - normal).alias("anomaly"))
