"""Streaming jobs that run over a table's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import workspace
from tessera.sources.catalog import rating_rows
from tessera.sources.tables import read_table
from tessera.streaming import rate, sessions


# files per micro-batch when a table is replayed as a stream
FILES_PER_BATCH = 256


def _table_files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table; one of a single file is picked by name
    from its folder, since only folders can be streamed."""
    first = read_table(spark, data_dir, table).select("_metadata.file_name").first()
    single = first is None or first.file_name == f"{table}.parquet"
    return (data_dir, f"{table}.parquet") if single else (f"{data_dir.rstrip('/')}/{table}.parquet", "*.parquet")


def stream_rate_increment(spark: SparkSession, data_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Replay the ratings files as a ``(timestamp, value)`` stream (rating
    time, line number), add one to each value and append the rows to a file
    sink; returns what the sink holds once the available input is done."""
    schema = read_table(spark, data_dir, "ratings").schema
    folder, files = _table_files(spark, data_dir, "ratings")
    stream = rate.table_as_rate(spark, folder, files, schema, "ts", "line_no", max_files)
    out = workspace(spark, "stream_rate_increment")
    query = rate.start_append(rate.increment(stream), f"{out}/checkpoint", f"{out}/rows", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


VIEWING_SESSIONS_SQL = """
WITH known AS (
  SELECT user_id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 21600, true) AS is_new
  FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM known
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ratings FROM numbered GROUP BY user_id, session
"""


def viewing_sessions(spark: SparkSession, data_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Read the ratings as a stream and return each user's viewing sessions:
    ratings at most six hours apart belong together."""
    folder, files = _table_files(spark, data_dir, "ratings")
    reader = spark.readStream.schema(read_table(spark, data_dir, "ratings").schema).option("pathGlobFilter", files)
    stream = rating_rows((reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder))
    out = workspace(spark, "viewing_sessions")
    sessions.start_sessions(stream.select("user_id", "ts"), f"{out}/checkpoint", f"{out}/parts", available_now=True).awaitTermination()
    return sessions.current_sessions(spark, f"{out}/parts")
