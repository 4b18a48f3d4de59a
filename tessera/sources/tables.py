"""Access to the raw Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
