"""Catalog maintenance: applying a log of inserts, updates and deletes.

Changes apply one at a time in ``change_seq`` order, each seeing the result
of the earlier ones.  Whether a change applies depends only on whether its
movie is present just before it, and presence is set by the latest earlier
insert (present) or delete (absent) of that movie, or else by the catalog.
That is a prefix scan per movie, computed in two levels so that a movie with
a huge change history is split into fixed ranges of ``change_seq``:

1. inside each ``(movie, range)`` block, the latest earlier insert/delete;
2. per block, the latest insert/delete of all earlier blocks of the movie,
   over a table with one row per block.

The final state is then a per-movie aggregate: the last insert/delete decides
presence, and each field takes the value of its latest *setting event* (an
applied insert, or an applied update that supplies the field).  All steps are
map-side combined aggregates or windows over bounded blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parse import field, fields
from tessera.functions.titles import export_line, genre_list, release_year
from tessera.sources.catalog import CATALOG_COLUMNS

# change_seq values per block of the per-movie prefix scan
SEQ_BLOCK = 1 << 20


@dataclass(frozen=True)
class Applied:
    snapshot: DataFrame  # movie_id, title, genres, release_year
    outcomes: DataFrame  # change_seq, movie_id, op, applied


def _is_insdel(op: Column) -> Column:
    return op.isin("insert", "delete")


def change_outcomes(catalog: DataFrame, changes: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Every change with ``applied``: inserts apply to absent movies, updates
    and deletes to present ones."""
    op = F.col("op")
    insdel_op = F.when(_is_insdel(op), op)
    blocked = changes.select(
        "change_seq", "movie_id", "op", "title", "genres", "release_year",
        F.floor(F.col("change_seq") / F.lit(block)).cast("long").alias("_blk"),
    )
    inside = Window.partitionBy("movie_id", "_blk").orderBy("change_seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_prev", F.last(insdel_op, ignorenulls=True).over(inside))

    per_block = blocked.groupBy("movie_id", "_blk").agg(
        F.max_by(insdel_op, F.when(_is_insdel(op), F.col("change_seq"))).alias("_last")
    )
    earlier = Window.partitionBy("movie_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    known = catalog.select("movie_id", F.lit(True).alias("_known"))
    carry = (
        per_block.withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
        .join(known, "movie_id", "left")
        .select("movie_id", "_blk", "_carry", "_known")
    )
    joined = scanned.join(carry, ["movie_id", "_blk"], "inner")
    before = F.coalesce(F.col("_prev"), F.col("_carry"))
    present = F.when(before.isNotNull(), before == "insert").otherwise(F.coalesce(F.col("_known"), F.lit(False)))
    applied = F.when(op == "insert", ~present).when(op.isin("update", "delete"), present).otherwise(F.lit(False))
    return joined.select("change_seq", "movie_id", "op", "title", "genres", "release_year", applied.alias("applied"))


def apply_changes(catalog: DataFrame, changes: DataFrame, block: int = SEQ_BLOCK) -> Applied:
    """Apply ``changes`` (``change_seq, op, movie_id, title, genres,
    release_year``) to ``catalog`` and return the new snapshot and the
    per-change outcome.  Inserts take the year as given (null gives 0);
    updates keep a field whose new value is null (or year -1)."""
    outcomes = change_outcomes(catalog, changes, block)
    return Applied(snapshot_after(catalog, outcomes), outcomes.select("change_seq", "movie_id", "op", "applied"))


def snapshot_after(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog after the changes in ``outcomes`` (the output of
    :func:`change_outcomes`)."""
    op, seq = F.col("op"), F.col("change_seq")
    ins = (op == "insert") & F.col("applied")
    upd = (op == "update") & F.col("applied")
    new_year = F.col("release_year")
    title_at = F.when(ins | (upd & F.col("title").isNotNull()), seq)
    genres_at = F.when(ins | (upd & F.col("genres").isNotNull()), seq)
    year_at = F.when(ins | (upd & new_year.isNotNull() & (new_year != -1)), seq)
    year_value = F.when(ins, F.coalesce(new_year, F.lit(0))).otherwise(new_year)
    per_movie = outcomes.groupBy("movie_id").agg(
        F.max_by(F.when(_is_insdel(op), op), F.when(_is_insdel(op), seq)).alias("_last_op"),
        F.max(title_at).alias("_t_at"),
        F.max_by(F.col("title"), title_at).alias("_title"),
        F.max(genres_at).alias("_g_at"),
        F.max_by(genre_list(F.col("genres")), genres_at).alias("_genres"),
        F.max(year_at).alias("_y_at"),
        F.max_by(year_value, year_at).alias("_year"),
    )
    base = catalog.select(*CATALOG_COLUMNS, F.lit(True).alias("_in_catalog"))
    merged = base.join(per_movie, "movie_id", "full")
    present = F.when(F.col("_last_op").isNotNull(), F.col("_last_op") == "insert").otherwise(
        F.coalesce(F.col("_in_catalog"), F.lit(False))
    )

    def pick(at: str, new: str, old: str) -> Column:
        return F.when(F.col(at).isNotNull(), F.col(new)).otherwise(F.col(old))

    return merged.where(present).select(
        "movie_id",
        pick("_t_at", "_title", "title").alias("title"),
        pick("_g_at", "_genres", "genres").alias("genres"),
        pick("_y_at", "_year", "release_year").cast("int").alias("release_year"),
    )


def match_keys(catalog: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct ``movie_id`` of ``keys`` with ``known`` and the catalog title."""
    ids = keys.select("movie_id").distinct()
    titles = catalog.select("movie_id", "title", F.lit(True).alias("known"))
    return ids.join(titles, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("known"), F.lit(False)).alias("known"), "title"
    )


def export_lines(catalog: DataFrame) -> DataFrame:
    """``line``: the catalog as ``id::title::genres`` text, without the year."""
    return catalog.select(export_line(F.col("movie_id"), F.col("title"), F.col("genres")).alias("line"))


def parse_export_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Load exported catalog lines back: fields are cut at every ``::`` (so a
    title holding ``::`` is cut there), genres come from the third field and
    the year is derived from the reloaded title."""
    parts = fields(column, "::")
    title = field(parts, 2)
    return lines.select(
        field(parts, 1).try_cast("bigint").alias("movie_id"),
        title.alias("title"),
        genre_list(field(parts, 3)).alias("genres"),
        release_year(title).alias("release_year"),
    )
