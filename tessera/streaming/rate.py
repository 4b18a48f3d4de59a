"""A stateless projection over a ``(timestamp, value)`` stream, appended to a
file sink as rows arrive.

The stream can be Spark's built-in ``rate`` source, or the files of a table
replayed as a stream in the same shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def rate_stream(spark: SparkSession, rows_per_second: int = 3, rows_per_batch: int | None = None) -> DataFrame:
    """Spark's generated ``(timestamp, value)`` stream.  With
    ``rows_per_batch`` each micro-batch holds a fixed number of rows
    (``rate-micro-batch``), which also works with an available-now trigger."""
    if rows_per_batch:
        return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch)).load()
    return spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()


def table_as_rate(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    schema: StructType | str,
    time_col: str,
    value_col: str,
    max_files: int | None = None,
) -> DataFrame:
    """Replay the Parquet files of ``folder`` matching ``file_glob`` as a
    ``(timestamp, value)`` stream: ``time_col`` in epoch seconds, ``value_col``
    as the value."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    rows = reader.parquet(folder)
    return rows.select(
        F.timestamp_seconds(F.col(time_col)).alias("timestamp"), F.col(value_col).cast("long").alias("value")
    )


def increment(stream: DataFrame, column: str = "value", output: str = "result") -> DataFrame:
    """Add ``output = column + 1``; stateless, so append mode applies."""
    return stream.withColumn(output, F.col(column) + F.lit(1))


def start_append(
    stream: DataFrame, checkpoint: str, output: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder, exactly once per row."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output)
