"""Ratings jobs: histogram, preview, full sort, and evaluation splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates, splits
from tessera.operators.ordering import with_sorted_position
from tessera.session import workspace
from tessera.sources.files import load_ratings_tsv
from tessera.sources.tables import read_table

FOLDS = 5
PREVIEW_ROWS = 20
RATING_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "ts"]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


RATING_HISTOGRAM_SQL = (
    "SELECT rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating"
)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per rating value, ascending."""
    return aggregates.rating_histogram(_ratings(spark, data_dir))


PREVIEW_ROWS_SQL = f"SELECT line_no, user_id, movie_id, rating, ts FROM ratings ORDER BY line_no LIMIT {PREVIEW_ROWS}"


def preview_rows(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by ``line_no``; prints the schema.  The row cap
    is the purpose of the job."""
    first = _ratings(spark, data_dir).select(*RATING_COLUMNS).orderBy("line_no").limit(max(int(n), 0))
    first.printSchema()
    return first


SORT_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY user_id, movie_id, line_no) AS pos, line_no, user_id, movie_id, rating, ts
FROM ratings
"""


def sort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its 1-based position by user, movie, line."""
    ratings = _ratings(spark, data_dir).select(*RATING_COLUMNS)
    ranked = with_sorted_position(ratings, ["user_id", "movie_id", "line_no"])
    return ranked.select("pos", *RATING_COLUMNS)


KFOLD_SPLIT_SQL = f"""
SELECT line_no, CAST(((row_number() OVER (ORDER BY line_no) - 1) * {FOLDS}) // count(*) OVER () + 1 AS INTEGER) AS fold
FROM ratings
"""


def kfold_split(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Each rating line's contiguous test fold in file order."""
    return splits.kfold_split(_ratings(spark, data_dir), k)


HOLDOUT_SPLIT_SQL = """
SELECT line_no, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) BETWEEN 1 AND 10
                     THEN 'test' ELSE 'base' END AS split
FROM ratings
"""


def holdout_split(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Each rating line as ``test`` (per-user rows ``start..stop``) or ``base``."""
    return splits.holdout_split(_ratings(spark, data_dir), start, stop, max_test)


_SPLIT_MEMBERSHIP_CTE = f"""
WITH pos AS (
  SELECT line_no,
         ((row_number() OVER (ORDER BY line_no) - 1) * {FOLDS}) // count(*) OVER () + 1 AS fold,
         row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS n
  FROM ratings
), files AS (
  SELECT line_no, unnest([
    CASE WHEN fold = 1 THEN 'u1.test' ELSE 'u1.base' END,
    CASE WHEN fold = 2 THEN 'u2.test' ELSE 'u2.base' END,
    CASE WHEN fold = 3 THEN 'u3.test' ELSE 'u3.base' END,
    CASE WHEN fold = 4 THEN 'u4.test' ELSE 'u4.base' END,
    CASE WHEN fold = 5 THEN 'u5.test' ELSE 'u5.base' END,
    CASE WHEN n BETWEEN 1 AND 10 THEN 'ua.test' ELSE 'ua.base' END,
    CASE WHEN n BETWEEN 11 AND 20 THEN 'ub.test' ELSE 'ub.base' END]) AS file
  FROM pos
)
"""

RATINGS_SPLIT_FILES_SQL = _SPLIT_MEMBERSHIP_CTE + "SELECT file, line_no FROM files"


def ratings_split_files(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Write the ``u1..u5``, ``ua`` and ``ub`` base/test files and return the
    ``(file, line_no)`` membership.  The per-row split flags are written once
    to the shared folder; the files and the result both read that table."""
    membership, _ = _write_splits(spark, data_dir, k, "ratings_split_files")
    return splits.split_files(membership, k).select("file", "line_no")


def _write_splits(spark: SparkSession, data_dir: str, k: int, job: str) -> tuple[DataFrame, str]:
    out = workspace(spark, job)
    splits.split_membership(_ratings(spark, data_dir), k).write.parquet(f"{out}/membership")
    membership = spark.read.parquet(f"{out}/membership")
    # every rating is written k + 2 times
    splits.write_split_files(membership, f"{out}/files", k, compression="gzip")
    return membership, f"{out}/files"


SPLIT_FILE_HISTOGRAMS_SQL = _SPLIT_MEMBERSHIP_CTE + """
SELECT file, rating, count(*) AS n FROM files JOIN ratings USING (line_no)
WHERE rating IS NOT NULL GROUP BY file, rating
"""


def split_file_histograms(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Write the evaluation split files, read them back as tab-separated
    rating files and count rating rows per value in each file."""
    _, files = _write_splits(spark, data_dir, k, "split_file_histograms")
    rated = load_ratings_tsv(spark, files).where(F.col("rating").isNotNull())
    return rated.groupBy("file", "rating").agg(F.count(F.lit(1)).alias("n"))
