"""Catalog maintenance jobs: apply a change log, export and reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as catalog_ops
from tessera.operators import maintenance as ops
from tessera.plans.catalog import CATALOG_CTE, TOP_K
from tessera.session import workspace
from tessera.sources.catalog import catalog_snapshot, rating_rows
from tessera.sources.files import scan_text, write_lines, write_snapshot
from tessera.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_snapshot(read_table(spark, data_dir, "movies"))


def _changes(spark: SparkSession, data_dir: str, op: str | None = None) -> DataFrame:
    changes = read_table(spark, data_dir, "movie_changes")
    return changes if op is None else changes.where(F.col("op") == op)


def publish_changes(spark: SparkSession, catalog: DataFrame, changes: DataFrame, job: str) -> DataFrame:
    """Apply ``changes`` and publish to a new folder (never over an input):
    first the applied change log (each change with ``applied``), then the new
    snapshot, derived from the written log.  Returns the published snapshot."""
    out = workspace(spark, job)
    write_snapshot(ops.change_outcomes(catalog, changes), f"{out}/changes")
    write_snapshot(ops.snapshot_after(catalog, spark.read.parquet(f"{out}/changes")), f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def insert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only: an id already present is rejected (not an upsert)."""
    return publish_changes(spark, _catalog(spark, data_dir), _changes(spark, data_dir, "insert"), "insert_movies")


def update_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial updates of present movies; omitted fields keep their value."""
    return publish_changes(spark, _catalog(spark, data_dir), _changes(spark, data_dir, "update"), "update_movies")


def delete_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes of present movies; ratings are not touched."""
    return publish_changes(spark, _catalog(spark, data_dir), _changes(spark, data_dir, "delete"), "delete_movies")


def apply_movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole change log, in order, against the loaded catalog."""
    return publish_changes(spark, _catalog(spark, data_dir), _changes(spark, data_dir), "apply_movie_changes")


MATCH_MOVIE_KEYS_SQL = CATALOG_CTE + """
SELECT k.movie_id, c.movie_id IS NOT NULL AS known, c.title
FROM (SELECT DISTINCT movie_id FROM movie_changes) k LEFT JOIN catalog c USING (movie_id)
"""


def match_movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named by the change log, split into known and unknown."""
    return ops.match_keys(_catalog(spark, data_dir), _changes(spark, data_dir))


EXPORT_MOVIES_TEXT_SQL = CATALOG_CTE + """
SELECT CAST(movie_id AS VARCHAR) || '::' || title || '::' || array_to_string(genres, '|') AS line FROM catalog
"""


def export_movies_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as ``id::title::genres`` text to a new folder."""
    lines = ops.export_lines(_catalog(spark, data_dir))
    out = workspace(spark, "export_movies_text")
    write_lines(lines, "line", f"{out}/movies")
    return lines


EXPORT_RELOAD_MOVIES_SQL = CATALOG_CTE + r"""
, exported AS (
  SELECT string_split(CAST(movie_id AS VARCHAR) || '::' || title || '::' || array_to_string(genres, '|'), '::') AS f
  FROM catalog
)
SELECT CAST(f[1] AS BIGINT) AS movie_id, f[2] AS title,
       list_filter(string_split(coalesce(f[3], ''), '|'), lambda g: g <> '') AS genres,
       coalesce(TRY_CAST(regexp_extract(f[2], '\(([0-9]{4})\)$', 1) AS INTEGER), 0) AS release_year
FROM exported
"""


def export_reload_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as text, then load the text back."""
    out = workspace(spark, "export_reload_movies")
    write_lines(ops.export_lines(_catalog(spark, data_dir)), "line", f"{out}/movies")
    return ops.parse_export_lines(scan_text(spark, f"{out}/movies"))


def top_viewed_after_changes(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Most-viewed movies with titles from the catalog after the change log;
    movies absent from it (deleted or never inserted) show as ``Unknown``."""
    changed = publish_changes(
        spark, _catalog(spark, data_dir), _changes(spark, data_dir), "top_viewed_after_changes"
    )
    rated = rating_rows(read_table(spark, data_dir, "ratings"))
    return catalog_ops.top_viewed(rated, changed, k)
