"""Field splitting and validated number parsing for delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional minus sign, then ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal field: optional minus sign, digits, optionally a point and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Characters that java.lang.String.trim removes (code points up to U+0020).
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def fields(line: Column | str, separator_regex: str) -> Column:
    """Split ``line`` on a regular expression, keeping every field."""
    return F.split(F.col(line) if isinstance(line, str) else line, separator_regex, -1)


def field(parts: Column, position: int) -> Column:
    """1-based field of a split line; null past the end."""
    return F.get(parts, position - 1)


def strict_trim(text: Column) -> Column:
    """Remove leading and trailing blanks and control characters."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """``text`` as an integer when it is one (and fits), else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def exact_sum(text: Column) -> Column:
    """Sum, as a double, of plain decimal numbers given as ``text``.

    Digits are added up exactly in groups of twelve: those before the last
    twelve of the whole part, these with the first twelve decimals, and two more
    groups of decimals.  So the sum doesn't depend on the order of rows, and usual
    amounts are rounded once, at the end.  Numbers of more than 36 digits before or
    after the point are added as doubles."""
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    whole = F.regexp_extract(text, r"^-?0*([0-9]*)", 1)
    decimals = F.regexp_extract(text, r"\.([0-9]*?)0*$", 1)
    fits = (F.length(whole) <= 36) & (F.length(decimals) <= 36)
    padded = F.rpad(decimals, 36, "0")
    middle = F.concat(F.lit("0"), F.right(whole, F.lit(12)), F.lit("."), F.substring(padded, 1, 12))
    high = F.concat(F.lit("0"), F.left(whole, F.greatest(F.length(whole) - 12, F.lit(0))))
    groups = [(middle, "decimal(24,12)", 1.0), (high, "decimal(25,0)", 1e12)]
    groups += [(F.substring(padded, at, 12), "decimal(12,0)", 10.0 ** (1 - at - 12)) for at in (13, 25)]
    total = F.coalesce(F.sum(F.when(~fits, text.cast("double"))), F.lit(0.0))
    for digits, kind, unit in groups:
        total = total + F.coalesce(F.sum(F.when(fits, digits.cast(kind) * sign)).cast("double"), F.lit(0.0)) * unit
    return total


def is_blank(text: Column) -> Column:
    """True for lines that hold nothing but blanks (CSV readers skip those)."""
    return text.rlike(r"^[\x00-\x20]*$")
