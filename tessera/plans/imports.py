"""Jobs that load raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import workspace
from tessera.sources.files import quarantine, write_lines
from tessera.sources.raw import load_movie_records, load_rating_records, load_user_records, record_line
from tessera.sources.tables import read_table

RAW_COLUMNS = {
    "movies": ["movie_id", "title", "genres"],
    "ratings": ["user_id", "movie_id", "rating", "ts"],
    "viewers": ["user_id", "gender", "age", "occupation", "zip_code"],
}

IMPORT_RAW_FILES_SQL = r"""
WITH movie_lines AS (
  SELECT movie_id, arg_max(string_split(coalesce(title, '') || '::' || coalesce(genres, ''), '::'), line_no) AS f
  FROM movies GROUP BY movie_id
), users AS (
  SELECT user_id, arg_max({'gender': coalesce(gender, ''), 'age': age, 'occupation': occupation,
                           'zip_code': coalesce(zip_code, '')}, line_no) AS u
  FROM viewers GROUP BY user_id
)
SELECT r.user_id, r.movie_id, r.rating, r.ts, coalesce(f[1], 'Unknown') AS title,
       list_filter(string_split(coalesce(f[2], ''), '|'), lambda g: g <> '') AS genres,
       coalesce(TRY_CAST(regexp_extract(f[1], '\(([0-9]{4})\)$', 1) AS INTEGER), 0) AS release_year,
       u.gender AS gender, u.age AS age, u.occupation AS occupation, u.zip_code AS zip_code
FROM ratings r LEFT JOIN movie_lines m ON r.movie_id = m.movie_id LEFT JOIN users ON r.user_id = users.user_id
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
"""


def import_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, ratings and users as ``::`` text files, load those
    files, set rejected rating lines aside, and return every rating with its
    movie and its user."""
    out = workspace(spark, "import_raw_files")
    for table, columns in RAW_COLUMNS.items():
        lines = read_table(spark, data_dir, table).orderBy("line_no").select(record_line(*columns).alias("line"))
        write_lines(lines, "line", f"{out}/{table}")
    ratings = load_rating_records(spark, f"{out}/ratings")
    quarantine(ratings.rejected, f"{out}/rejected")
    movies = load_movie_records(spark, f"{out}/movies")
    return (
        ratings.accepted.join(movies, "movie_id", "left").join(load_user_records(spark, f"{out}/viewers"), "user_id", "left")
        .select(
            "user_id", "movie_id", "rating", "ts", F.coalesce("title", F.lit("Unknown")).alias("title"),
            F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
            F.coalesce("release_year", F.lit(0)).alias("release_year"), "gender", "age", "occupation", "zip_code",
        )
    )
