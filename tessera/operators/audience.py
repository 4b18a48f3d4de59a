"""Who watches what, and when: audience groups per genre and monthly charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def genre_audience(rated: DataFrame, catalog: DataFrame, viewers: DataFrame) -> DataFrame:
    """``genre, gender, age_group, n_ratings, n_users, mean_rating``.

    Ratings are first added up per genre and user.  A user belongs to one
    group, so the users of a group are then counted without a distinct."""
    genres = catalog.select("movie_id", F.array_distinct("genres").alias("genres"))
    per_movie = rated.groupBy("movie_id", "user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    per_user = (
        per_movie.join(genres, "movie_id").select("user_id", F.explode("genres").alias("genre"), "n", "total")
        .groupBy("genre", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    groups = viewers.select(
        "user_id", F.upper("gender").alias("gender"), (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_group")
    )
    return per_user.join(groups, "user_id", "left").groupBy("genre", "gender", "age_group").agg(
        F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def monthly_charts(rated: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``month, rank, movie_id, title, views, previous_rank``: the ``k`` most
    rated movies of every UTC month, ties by id.

    ``previous_rank`` is the movie's place one calendar month before, null if
    it had none."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    views = rated.groupBy(F.trunc(day, "month").alias("month"), "movie_id").agg(F.count("*").alias("views"))
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("views"), "movie_id"))
    chart = views.withColumn("rank", place).where(F.col("rank") <= k)
    before = Window.partitionBy("movie_id").orderBy("month")
    follows = F.add_months(F.lag("month").over(before), 1) == F.col("month")
    return (
        chart.withColumn("previous_rank", F.when(follows, F.lag("rank").over(before)))
        .join(titles.select("movie_id", "title"), "movie_id", "left")
        .select("month", "rank", "movie_id", F.coalesce("title", F.lit("Unknown")).alias("title"), "views", "previous_rank")
    )


def month_of(seconds: Column) -> Column:
    """First day of the UTC month of an epoch time, whatever the session's time zone."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int")), "month")


def viewer_retention(ratings: DataFrame) -> DataFrame:
    """``cohort, months_after, n_users, cohort_size, share``: how many of the users
    who first rated in a month rate again in each later month.

    A user is reduced to the list of months in which they rated, which the
    calendar bounds, before anything is compared."""
    users = ratings.groupBy("user_id").agg(F.collect_set(month_of(F.col("ts"))).alias("months"))
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("n_users"))
    sizes = counts.where("months_after = 0").select("cohort", F.col("n_users").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_after", "n_users", "cohort_size", (F.col("n_users") / F.col("cohort_size")).alias("share")
    )
