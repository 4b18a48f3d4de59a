"""Weather readings and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates as ops
from tessera.session import workspace
from tessera.sources.files import quarantine
from tessera.sources.lines import parse_orders, parse_weather
from tessera.sources.tables import read_table

WEATHER_CTE = """
WITH reading_parts AS (SELECT string_split(line, ',') AS p FROM readings),
weather AS (
  SELECT p[1] AS stationID, p[2] AS date, p[3] AS measureType, CAST(p[4] AS INTEGER) AS temperature
  FROM reading_parts WHERE len(p) >= 4 AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
)
"""

ORDERS_CTE = r"""
WITH order_parts AS (SELECT string_split(line, ',') AS p FROM purchases),
orders AS (
  SELECT CAST(p[1] AS BIGINT) AS customerID, CAST(p[2] AS BIGINT) AS itemID,
         CAST(p[3] AS DECIMAL(38, 12)) AS amount
  FROM order_parts
  WHERE len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+(\.[0-9]+)?')
)
"""


def _weather(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    parsed = parse_weather(read_table(spark, data_dir, "readings"))
    quarantine(parsed.rejected, f"{workspace(spark, job)}/rejected")
    return parsed.accepted


LOAD_WEATHER_SQL = WEATHER_CTE + "SELECT * FROM weather"


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather lines as typed readings; bad lines are quarantined."""
    return _weather(spark, data_dir, "load_weather")


TMIN_READINGS_SQL = WEATHER_CTE + "SELECT * FROM weather WHERE measureType = 'TMIN'"


def tmin_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose measure type is exactly ``TMIN``."""
    return ops.filter_measure(parse_weather(read_table(spark, data_dir, "readings")).accepted, "TMIN")


MIN_TEMPERATURE_BY_STATION_SQL = WEATHER_CTE + """
SELECT stationID, min(temperature) AS minTemperature FROM weather WHERE measureType = 'TMIN' GROUP BY stationID
"""


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest ``TMIN`` reading per station; bad lines are quarantined."""
    return ops.min_temperature(_weather(spark, data_dir, "min_temperature_by_station"), "TMIN")


CLIMATE_REPORT_SQL = WEATHER_CTE + """, days AS (
  SELECT stationID, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
    (min(temperature) FILTER (measureType = 'TMIN') + max(temperature) FILTER (measureType = 'TMAX')) / 2 AS mean
  FROM weather WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY ALL
), normals AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month, avg(mean) OVER (PARTITION BY stationID, month(day)) AS normal
  FROM days WHERE mean IS NOT NULL
)
SELECT stationID, month, count(*) AS n_days, avg(mean) AS mean_temperature, any_value(normal) AS normal, round(avg(mean) - any_value(normal), 9) AS anomaly
FROM normals GROUP BY stationID, month
"""


def climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's months against its normal for that month of the year;
    bad lines, and temperatures without a real date, are quarantined."""
    weather = _weather(spark, data_dir, "climate_report")
    dated = weather.where(F.col("measureType").isin("TMIN", "TMAX")).withColumn("day", ops.real_day(F.col("date")))
    quarantine(dated.where("day IS NULL").drop("day"), f"{workspace(spark, 'climate_report')}/undated")
    return ops.climate_report(dated.where("day IS NOT NULL")).withColumn("anomaly", F.round("anomaly", 9))


LOAD_PURCHASES_SQL = ORDERS_CTE + "SELECT customerID, itemID, CAST(amount AS DOUBLE) AS amountSpent FROM orders"


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as customer, item and amount; bad lines are quarantined."""
    parsed = parse_orders(read_table(spark, data_dir, "purchases"))
    quarantine(parsed.rejected, f"{workspace(spark, 'load_purchases')}/rejected")
    return parsed.accepted


CUSTOMER_SPEND_SQL = ORDERS_CTE + """
SELECT customerID, CAST(sum(amount) AS DOUBLE) AS totalAmountSpent FROM orders GROUP BY customerID
"""


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal totals per customer, returned as doubles."""
    parsed = parse_orders(read_table(spark, data_dir, "purchases"), exact=True)
    quarantine(parsed.rejected, f"{workspace(spark, 'customer_spend')}/rejected")
    return ops.customer_spend(parsed.accepted)
