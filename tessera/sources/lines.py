"""Parsers for line-oriented text inputs: node names, adjacency lists,
weather readings and order lines.  Every parser splits accepted from rejected
lines instead of failing the job on the first bad line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import DECIMAL_TEXT, INTEGER_TEXT, field, fields, parse_integer, strict_trim
from tessera.sources import Parsed


def _split(parsed: DataFrame, ok: str, columns: list[str], raw: str = "line") -> Parsed:
    return Parsed(
        parsed.where(F.col(ok)).select(*columns),
        parsed.where(~F.col(ok)).select(raw),
        parsed.select(F.col(ok).alias("accepted")),
    )


def parse_node_names(lines: DataFrame, line: str = "line") -> Parsed:
    """``id "NAME"`` lines: the id is the trimmed text before the first double
    quote; the name is the text after it up to the next quote, or ``''``."""
    parts = F.split(F.col(line), '"', -1)
    id_text = strict_trim(field(parts, 1))
    parsed = lines.select(
        F.col(line),
        parse_integer(id_text).alias("id"),
        F.coalesce(field(parts, 2), F.lit("")).alias("name"),
    ).withColumn("_ok", F.col("id").isNotNull())
    return _split(parsed, "_ok", ["id", "name"], line)


def parse_adjacency(lines: DataFrame, line: str = "line") -> Parsed:
    """Whitespace-separated 64-bit integers: a node id, then its connections.

    Trailing whitespace is ignored; a line with any piece that is not an
    integer (an empty first piece from leading whitespace included) is
    rejected.  Repeated neighbours and self links are kept."""
    pieces = F.split(F.regexp_replace(F.col(line), r"\s+\z", ""), r"\s+", -1)
    numbers = F.transform(pieces, lambda p: F.when(p.rlike(INTEGER_TEXT), p.try_cast("bigint")))
    parsed = lines.select(F.col(line), numbers.alias("_n")).withColumn(
        "_ok", F.forall("_n", lambda x: x.isNotNull())
    )
    accepted = parsed.select(
        F.col(line),
        F.get(F.col("_n"), 0).alias("id"),
        F.slice(F.col("_n"), 2, F.greatest(F.size("_n") - 1, F.lit(0))).alias("connections"),
        F.col("_ok"),
    )
    return _split(accepted, "_ok", ["id", "connections"], line)


def parse_weather(lines: DataFrame, line: str = "line") -> Parsed:
    """``station,YYYYMMDD,TYPE,value,...`` lines.  Lines with fewer than four
    fields or a non-integer fourth field are rejected; further fields are
    ignored and the date stays text."""
    parts = fields(line, ",")
    parsed = lines.select(
        F.col(line),
        field(parts, 1).alias("stationID"),
        field(parts, 2).alias("date"),
        field(parts, 3).alias("measureType"),
        parse_integer(field(parts, 4), "int").alias("temperature"),
    ).withColumn("_ok", F.col("temperature").isNotNull())
    return _split(parsed, "_ok", ["stationID", "date", "measureType", "temperature"], line)


def parse_orders(lines: DataFrame, line: str = "line", exact: bool = False) -> Parsed:
    """``customer,item,amount,...`` lines.  Customer and item must be integers
    and the amount a plain decimal number; further fields are ignored.

    ``amountSpent`` is a double, or with ``exact`` the amount's text for exact
    money sums; both accept the same lines."""
    parts = fields(line, ",")
    amount_text = field(parts, 3)
    parsed = lines.select(
        F.col(line),
        parse_integer(field(parts, 1)).alias("customerID"),
        parse_integer(field(parts, 2)).alias("itemID"),
        F.when(amount_text.rlike(DECIMAL_TEXT), amount_text).alias("_amount"),
    ).withColumn(
        "_ok",
        F.col("customerID").isNotNull() & F.col("itemID").isNotNull() & F.col("_amount").isNotNull(),
    )
    amount = F.col("_amount") if exact else F.col("_amount").cast("double")
    parsed = parsed.withColumn("amountSpent", F.when(F.col("_ok"), amount))
    return _split(parsed, "_ok", ["customerID", "itemID", "amountSpent"], line)
