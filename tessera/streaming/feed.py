"""Streams over a folder of dropped sales CSV files.

* :func:`start_file_totals` keeps totals per file in Spark's own state and
  publishes the complete result on every batch.
* :func:`start_file_totals_upsert` publishes only the files of the batch.  They are
  parsed by the rules of the batch jobs (``sources.feed``), whatever their size.
* :func:`start_item_sales` keeps running totals per item in Spark's own state;
  :func:`start_set_aside` collects the lines that name no item.

Offsets and state live in the checkpoint, so a restart resumes without counting
a file twice.  Published rows are appended with the number of their batch, and
:func:`current_table` takes each key's latest.  A replayed batch appends the same
rows again, which changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tessera.functions.parse import is_blank
from tessera.operators.sales import file_totals, item_totals
from tessera.sources.feed import FEED_CSV_OPTIONS, FEED_SCHEMA, parse_feed_lines, source_file_name

TOTALS_SCHEMA = "FName string, sDate date, timestamp timestamp, Total_Cost double, batch long"
PACK_SCHEMA = "FName string, line_no long, line string"
SALES_SCHEMA = "Item_Id int, n_lines long, units long, revenue double, batch long"


def _reader(spark: SparkSession, schema: str, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """Reader of files whose batches are limited by number of files or by size.

    A limit by size suits small files: a batch has fixed costs, and so many of them share one."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    return reader


def _text_schema(name_column: str | None) -> str:
    return "value string" + (f", `{name_column}` string" if name_column else "")


def write_packs(lines: DataFrame, folder: str, packs: int) -> None:
    """Append ``FName, line_no, line`` to ``folder`` as at most ``packs`` Parquet files.

    Opening, listing and committing a file costs far more than reading its few
    lines, so many small files share a pack.  Each lies whole in one pack."""
    chosen = lines.select("FName", "line_no", "line")
    chosen.repartition(packs, "FName").sortWithinPartitions("FName", "line_no").write.mode("append").parquet(folder)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    name_column: str | None = None,
    max_bytes_per_trigger: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Watch ``folder`` for text files: ``FName, _block, line``.

    ``FName`` is the file's base name or, for a folder that Spark partitioned
    by ``name_column``, that column's value; ``_block`` is where the piece of
    the file that holds the line starts.  ``packed`` watches for packs of files
    (:func:`write_packs`) instead, whose lines have a ``line_no`` for a ``_block``."""
    if packed:
        return _reader(spark, PACK_SCHEMA, max_files_per_trigger, max_bytes_per_trigger).parquet(folder)
    reader = _reader(spark, _text_schema(name_column), max_files_per_trigger, max_bytes_per_trigger)
    return reader.text(folder).select(
        (F.col(name_column) if name_column else source_file_name()).alias("FName"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def batch_file_totals(batch: DataFrame, header: bool = True) -> DataFrame:
    """``FName, sDate, Total_Cost`` of the files in one batch of lines.

    Lines without a ``line_no`` are numbered within their piece of the file, which Spark's split size
    bounds.  Added to the start of the piece, that number grows along the file
    (each line takes at least one byte) and is 1 for its first line only."""
    if "line_no" not in batch.columns:
        piece = Window.partitionBy("FName", "_block").orderBy("_read")
        start = F.when(F.col("_block") > 0, F.col("_block") + 1).otherwise(0)
        batch = batch.withColumn("_read", F.monotonically_increasing_id()).withColumn("line_no", start + F.row_number().over(piece))
    return file_totals(parse_feed_lines(batch, file_col="FName", header=header)).select("FName", "sDate", "Total_Cost")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def read_whole_files(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    name_column: str | None = None,
    max_bytes_per_trigger: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """As :func:`read_feed_stream`, but ``FName, line_no, line`` with real line
    numbers.  A file is read as one value, which limits it to about 1 GB, unless
    it comes in a pack."""
    if packed:
        return read_feed_stream(spark, folder, max_files_per_trigger, None, max_bytes_per_trigger, packed)
    reader = _reader(spark, _text_schema(name_column), max_files_per_trigger, max_bytes_per_trigger)
    files = reader.text(folder, wholetext=True).select(
        (F.col(name_column) if name_column else source_file_name()).alias("FName"), "value"
    )
    lines = files.select("FName", F.posexplode(F.split("value", "\r\n|\r|\n")).alias("_at", "line"))
    return lines.select("FName", (F.col("_at") + 1).alias("line_no"), "line")


def _publish(table: str):
    """Append a batch's rows, tagged with its number, to ``table``."""

    def append(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("batch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(table)

    return append


def start_file_totals(
    lines: DataFrame,
    checkpoint: str,
    table: str,
    available_now: bool = False,
    processing_time: str | None = None,
    header: bool = True,
) -> StreamingQuery:
    """Publish ``FName, sDate, timestamp, Total_Cost`` of all files so far on
    every batch of ``lines`` (:func:`read_whole_files`).  ``header`` drops every
    file's first line."""
    totals = file_totals(parse_feed_lines(lines, file_col="FName", header=header))
    result = totals.select("FName", "sDate", F.current_timestamp().alias("timestamp"), "Total_Cost")
    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_publish(table))
    return _trigger(writer, available_now, processing_time).start()


def upsert_file_totals(batch: DataFrame, epoch_id: int, table: str, header: bool = True) -> None:
    """Publish the totals of the files in one batch of lines (:func:`read_feed_stream`)."""
    _publish(table)(batch_file_totals(batch, header).withColumn("timestamp", F.current_timestamp()), epoch_id)


def start_file_totals_upsert(
    stream: DataFrame,
    checkpoint: str,
    table: str,
    available_now: bool = False,
    processing_time: str | None = None,
    header: bool = True,
) -> StreamingQuery:
    """Upsert each batch's per-file totals, so a batch costs in proportion to its input."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        upsert_file_totals(batch, epoch_id, table, header)

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _trigger(writer, available_now, processing_time).start()


def start_item_sales(
    stream: DataFrame, checkpoint: str, table: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Running totals per item over every line that names one, headers or not:
    ``Item_Id, n_lines, units, revenue``.  Each batch publishes the items it changed."""
    lines = parse_feed_lines(stream.withColumn("line_no", F.lit(1)), file_col="FName", header=False)
    writer = item_totals(lines.where(F.col("Item_Id").isNotNull())).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_publish(table))
    return _trigger(writer, available_now, processing_time).start()


def start_set_aside(
    stream: DataFrame, checkpoint: str, path: str, available_now: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Append the lines that name no item, such as headers, to the folder ``path``: ``FName, line``."""
    item = F.from_csv(F.col("line"), FEED_SCHEMA.simpleString(), FEED_CSV_OPTIONS)["Item_Id"]
    rest = stream.where(~is_blank(F.col("line")) & item.isNull()).select("FName", "line")
    writer = rest.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start(path)


def current_table(spark: SparkSession, table: str, schema: str = TOTALS_SCHEMA, key: str = "FName") -> DataFrame:
    """The published row of each key's latest batch; ``table`` must exist."""
    rows = spark.read.schema(schema).parquet(table)
    values = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch").alias("_row")).select(key, "_row.*")
