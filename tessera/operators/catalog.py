"""Catalog analytics: genres, title initials, totals, most-viewed movies.

A *view* is one rating row.  Per-movie view counts are map-side combined
aggregates, so a hot movie (one that holds a large share of all ratings)
costs one partial row per input partition, never a skewed task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.titles import title_initial
from tessera.operators.ordering import rank_top

UNKNOWN_TITLE = "Unknown"


def genre_occurrences(catalog: DataFrame) -> DataFrame:
    """``movie_id, genre``: one row per entry of each movie's genre list."""
    return catalog.select("movie_id", F.explode("genres").alias("genre"))


def genre_counts(catalog: DataFrame) -> DataFrame:
    """Occurrences per genre (a genre listed twice for a movie counts twice),
    largest first, then by genre."""
    counts = genre_occurrences(catalog).groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("genre"))


def distinct_genres(catalog: DataFrame) -> DataFrame:
    """Distinct genres, compared exactly, in ascending code-point order."""
    return genre_occurrences(catalog).select("genre").distinct().orderBy("genre")


def title_initial_counts(catalog: DataFrame) -> DataFrame:
    """Movies per upper-cased first title character, digits pooled as ``0-9``;
    empty titles are skipped."""
    initials = catalog.select(title_initial(F.col("title")).alias("initial")).where(F.col("initial").isNotNull())
    return initials.groupBy("initial").agg(F.count(F.lit(1)).alias("n")).orderBy("initial")


def catalog_summary(catalog: DataFrame, ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """One row of totals.  Each figure is its own aggregate, joined as scalar
    subqueries rather than by a cross join."""
    n_ratings = ratings.select(F.count(F.lit(1))).scalar()
    n_users = viewers.select(F.count_distinct("user_id")).scalar()
    n_genres = genre_occurrences(catalog).select(F.count_distinct("genre")).scalar()
    n_initials = catalog.select(F.count_distinct(title_initial(F.col("title")))).scalar()
    return catalog.agg(F.count(F.lit(1)).alias("n_movies")).select(
        "n_movies",
        n_ratings.alias("n_ratings"),
        n_users.alias("n_users"),
        n_genres.alias("n_genres"),
        n_initials.alias("n_initials"),
    )


def views_per_movie(ratings: DataFrame) -> DataFrame:
    """``movie_id, views``: rating rows per movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))


def most_viewed(ratings: DataFrame, k: int) -> DataFrame:
    """``rank, movie_id, views`` of the ``k`` most-viewed movies, ties by id."""
    order: list[Column] = [F.desc("views"), F.asc("movie_id")]
    return rank_top(views_per_movie(ratings), order, k)


def attach_titles(rows: DataFrame, titles: DataFrame, bounded: bool = False) -> DataFrame:
    """Add the catalog ``title`` to ``rows`` by ``movie_id``; a movie missing
    from the catalog gets ``Unknown`` and keeps its place.

    With ``bounded=True`` the caller guarantees ``rows`` is a small top-k
    result: its ids are broadcast to pick their titles from the catalog, and
    those few titles are broadcast back."""
    found = titles.select("movie_id", "title")
    if bounded:
        found = F.broadcast(found.join(F.broadcast(rows.select("movie_id")), "movie_id", "left_semi"))
    joined = rows.join(found, "movie_id", "left")
    return joined.withColumn("title", F.coalesce(F.col("title"), F.lit(UNKNOWN_TITLE)))


def top_viewed(ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``rank, movie_id, title, views``: the limit comes before the title
    lookup, so only ``k`` rows are joined."""
    top = most_viewed(ratings, k)
    return attach_titles(top, titles, bounded=True).select("rank", "movie_id", "title", "views").orderBy("rank")


def latest_releases(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Newest ``k`` movies by release year (year 0, unknown, sorts last),
    ties by ascending id."""
    order = [F.desc("release_year"), F.asc("movie_id")]
    top = rank_top(catalog.select("movie_id", "title", "release_year"), order, k)
    return top.select("rank", "movie_id", "title", "release_year").orderBy("rank")


def views_with_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Every rated movie with its views and catalog title (or ``Unknown``)."""
    return attach_titles(views_per_movie(ratings), titles).select("movie_id", "title", "views")


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated movies unknown to the catalog, with rating rows and distinct
    raters.  The unknown ids come from one row per movie, so that only their
    ratings are shuffled to count distinct users."""
    unknown = views_per_movie(ratings).join(catalog.select("movie_id"), "movie_id", "left_anti").select("movie_id")
    return ratings.join(unknown, "movie_id", "left_semi").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("n_users")
    )


def views_per_genre(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views summed over each genre's occurrences; genres without views get 0."""
    occurrences = genre_occurrences(catalog).join(views_per_movie(ratings), "movie_id", "left")
    return occurrences.groupBy("genre").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("n_movies"),
    )


def top_viewed_per_genre(ratings: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Per genre, the ``k`` most-viewed movies carrying it (a movie counts
    once per distinct genre).  The row-number filter lets Spark keep only
    ``k`` rows per genre in each partition before the shuffle, so a genre
    shared by most of the catalog does not overload one task."""
    carried = catalog.select("movie_id", "title", F.explode(F.array_distinct("genres")).alias("genre"))
    viewed = carried.join(views_per_movie(ratings), "movie_id", "inner")
    window = Window.partitionBy("genre").orderBy(F.desc("views"), F.asc("movie_id"))
    ranked = viewed.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= max(int(k), 0))
    return ranked.select("genre", "rank", "movie_id", "title", "views")
