"""Tokenizers for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are ASCII letters, digits and the underscore; any other
# character separates words.
WORD_CHARS = "[A-Za-z0-9_]"
NON_WORD_CHAR = "[^A-Za-z0-9_]"


def word_tokens(line: Column) -> Column:
    """Tokens of a line split at runs of characters other than ASCII letters,
    digits and ``_``, with the JVM ``String.split`` rules for empty tokens:
    trailing empty tokens are dropped, so an empty line gives ``[""]``, a
    line of only separators gives ``[]`` and a leading separator gives one
    empty token.  Tokens keep their case.

    The non-empty tokens are exactly the maximal runs of word characters
    (one regular-expression pass); the only empty token is the leading one,
    present for an empty line or a line that starts with a separator and
    still holds a word."""
    runs = word_runs(line)
    leading_empty = (line == "") | line.rlike(f"(?s)^{NON_WORD_CHAR}.*{WORD_CHARS}")
    return F.concat(F.when(leading_empty, F.array(F.lit(""))).otherwise(F.array().cast("array<string>")), runs)


def word_runs(line: Column) -> Column:
    """The non-empty tokens of :func:`word_tokens`: maximal runs of word
    characters, in line order."""
    return F.regexp_extract_all(line, F.lit(f"{WORD_CHARS}+"), 0)


def ascii_words(line: Column) -> Column:
    """Lower-case, delete everything but ``a-z``, ``0-9`` and spaces, split on
    single spaces and drop empty strings.  ``it's`` becomes ``its``."""
    cleaned = F.regexp_replace(F.lower(line), "[^a-z0-9 ]", "")
    return F.array_remove(F.split(cleaned, " ", -1), "")
