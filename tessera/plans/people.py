"""Person-file jobs: CSV round trips, views and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregates as ops
from tessera.session import workspace
from tessera.sources.files import scan_csv_header, scan_csv_inferred, write_csv
from tessera.sources.tables import read_table

AGE_LO, AGE_HI, OVER = 20, 30, 21
PEOPLE_COLUMNS = ["person_id", "name", "age", "friends", "dob"]
# Written for null values, so that empty text reads back as empty text.
NULL_MARKER = "\\N"


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


FRIENDS_BY_AGE_SQL = f"""
SELECT person_id AS id, trim(name) AS name, age, friends FROM people
WHERE age IS NOT NULL AND age BETWEEN {AGE_LO} AND {AGE_HI}
"""


def friends_by_age(spark: SparkSession, data_dir: str, lo: int = AGE_LO, hi: int = AGE_HI) -> DataFrame:
    """Write the person file as headerless CSV, read it back with inferred
    types, register it as the session view ``friends`` and select an age
    range in SQL."""
    path = f"{workspace(spark, 'friends_by_age')}/people"
    columns = _people(spark, data_dir).select("person_id", "name", "age", "friends")
    write_csv(columns, path, header=False, null_marker=NULL_MARKER)
    people = scan_csv_inferred(spark, path, ["id", "name", "age", "friends"], null_marker=NULL_MARKER)
    people.createOrReplaceTempView("friends")
    chosen = spark.sql(f"SELECT id, name, age, friends FROM friends WHERE age BETWEEN {int(lo)} AND {int(hi)}")
    return chosen.select(
        F.col("id").cast("bigint"),
        F.trim(F.col("name")).alias("name"),
        F.col("age").cast("int"),
        F.col("friends").cast("int"),
    )


AGE_FLAG_SQL = f"SELECT name, age > {OVER} AS over_{OVER} FROM people"


def age_flag(spark: SparkSession, data_dir: str, over: int = OVER) -> DataFrame:
    """Each person's name with whether the age is over ``over``."""
    return ops.age_flag(_people(spark, data_dir), over)


COUNT_BY_NAME_SQL = "SELECT name, count(*) AS n FROM people GROUP BY name"
SQL_GROUP_COUNT_SQL = COUNT_BY_NAME_SQL


def count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows per name."""
    return ops.count_by_name(_people(spark, data_dir))


def sql_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-name count in SQL over the session view ``people``."""
    _people(spark, data_dir).createOrReplaceTempView("people")
    return spark.sql(ops.COUNT_BY_NAME_SQL.format(view="people"))


GLOBAL_VIEW_PEOPLE_SQL = "SELECT person_id, name, age, friends, dob FROM people"


def global_view_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the person table application-wide and read it from a new
    session (which shares no temporary views with this one)."""
    _people(spark, data_dir).select(*PEOPLE_COLUMNS).createOrReplaceGlobalTempView("people")
    return spark.newSession().sql("SELECT person_id, name, age, friends, dob FROM global_temp.people")


CSV_ROUND_TRIP_SQL = """
SELECT CAST(person_id AS VARCHAR) AS person_id, name, CAST(age AS VARCHAR) AS age,
       CAST(friends AS VARCHAR) AS friends, dob FROM people
"""
SCAN_CSV_MULTI_SQL = CSV_ROUND_TRIP_SQL


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person table as CSV with a header, replacing the target
    folder, and read it back with every column as text."""
    path = f"{workspace(spark, 'csv_round_trip')}/people"  # a new folder of this run
    people = _people(spark, data_dir).select(*PEOPLE_COLUMNS)
    write_csv(people, path, header=True, mode="overwrite", null_marker=NULL_MARKER)
    return scan_csv_header(spark, path, null_marker=NULL_MARKER).select(*PEOPLE_COLUMNS)


def scan_csv_multi(spark: SparkSession, data_dir: str, files: int = 3) -> DataFrame:
    """Write the person table as ``files`` pipe-delimited files with headers
    (rows split by ``person_id`` modulo ``files``) and read them back as one
    table."""
    out = workspace(spark, "scan_csv_multi")
    people = _people(spark, data_dir).select(*PEOPLE_COLUMNS)
    part = F.pmod(F.col("person_id"), F.lit(files))
    paths = []
    for i in range(files):
        path = f"{out}/people_{i}"
        write_csv(people.where(part == i), path, header=True, sep="|", null_marker=NULL_MARKER)
        paths.append(path)
    return scan_csv_header(spark, paths, sep="|", null_marker=NULL_MARKER).select(*PEOPLE_COLUMNS)
