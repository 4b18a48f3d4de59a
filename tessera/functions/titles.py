"""Rules on movie titles and genre text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release year: four ASCII digits in parentheses that end the title exactly.
_YEAR_AT_END = r"\(([0-9]{4})\)\z"


def release_year(title: Column) -> Column:
    """Year in ``(YYYY)`` at the very end of the title, else 0."""
    return F.coalesce(F.regexp_extract(title, _YEAR_AT_END, 1).try_cast("int"), F.lit(0))


def genre_list(genres: Column) -> Column:
    """``|``-joined genre text as a list: empty pieces dropped, others kept
    exactly (case, spaces, order and repeats); null gives an empty list."""
    return F.array_remove(F.split(F.coalesce(genres, F.lit("")), r"\|", -1), "")


def title_initial(title: Column) -> Column:
    """First character upper-cased; ASCII digits share the bucket ``0-9``.
    Null for an empty title."""
    first = F.substring(title, 1, 1)
    return (
        F.when(first == "", F.lit(None).cast("string"))
        .when(first.rlike("^[0-9]$"), F.lit("0-9"))
        .otherwise(F.upper(first))
    )


def export_line(movie_id: Column, title: Column, genres: Column) -> Column:
    """Catalog text line ``id::title::genre|genre`` (the year is not written)."""
    return F.concat_ws("::", movie_id.cast("string"), title, F.array_join(genres, "|"))
