"""Load quality: how many input rows each loader accepted and set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.graph import GRAPH_CTE
from tessera.plans.readings import ORDERS_CTE, WEATHER_CTE
from tessera.sources.catalog import parse_catalog, parse_ratings
from tessera.sources.lines import parse_adjacency, parse_node_names, parse_orders, parse_weather
from tessera.sources.tables import read_table


def _body(cte: str) -> str:
    return cte.strip().removeprefix("WITH").strip()


LOAD_QUALITY_SQL = "WITH " + ",\n".join(_body(c) for c in (GRAPH_CTE, WEATHER_CTE, ORDERS_CTE)) + """
SELECT 'movies' AS source, count(*) FILTER (WHERE title IS NOT NULL) AS accepted,
       count(*) FILTER (WHERE title IS NULL) AS rejected FROM movies
UNION ALL
SELECT 'ratings', count(*) FILTER (WHERE rating IS NOT NULL AND ts IS NOT NULL),
       count(*) FILTER (WHERE rating IS NULL OR ts IS NULL) FROM ratings
UNION ALL
SELECT 'node_names', (SELECT count(*) FROM names), count(*) - (SELECT count(*) FROM names) FROM node_names
UNION ALL
SELECT 'graph_lines', (SELECT count(*) FROM adjacency), count(*) - (SELECT count(*) FROM adjacency) FROM graph_lines
UNION ALL
SELECT 'readings', (SELECT count(*) FROM weather), count(*) - (SELECT count(*) FROM weather) FROM readings
UNION ALL
SELECT 'purchases', (SELECT count(*) FROM orders), count(*) - (SELECT count(*) FROM orders) FROM purchases
"""


def load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, accepted, rejected``: per raw input, the rows its loader
    accepts and the rows it sets aside, each input counted in one pass."""

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    checks = {
        "movies": parse_catalog(table("movies")).checks,
        "ratings": parse_ratings(table("ratings")).checks,
        "node_names": parse_node_names(table("node_names")).checks,
        "graph_lines": parse_adjacency(table("graph_lines")).checks,
        "readings": parse_weather(table("readings")).checks,
        "purchases": parse_orders(table("purchases")).checks,
    }
    counts = [
        rows.agg(
            F.count_if(F.col("accepted")).alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        ).select(F.lit(name).alias("source"), "accepted", "rejected")
        for name, rows in checks.items()
    ]
    return reduce(DataFrame.unionByName, counts)
