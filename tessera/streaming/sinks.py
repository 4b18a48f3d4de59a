"""Starting a streaming query on any built-in sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream: DataFrame,
    output_mode: str = "append",
    sink: str = "console",
    checkpoint: str | None = None,
    path: str | None = None,
    query_name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``stream`` on ``sink`` (``console``, ``memory``, ``parquet``,
    ...).  ``complete`` re-emits the whole result each batch; ``append`` only
    new rows.  A checkpoint keeps offsets and state across restarts."""
    writer = stream.writeStream.outputMode(output_mode).format(sink).options(**(options or {}))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path) if path else writer.start()
