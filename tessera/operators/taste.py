"""Groups of users who watch the same genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import distinct_genres


def genre_profiles(rated: DataFrame, catalog: DataFrame, genres: list[str]) -> DataFrame:
    """``user_id, shares``: the share of each of ``genres`` in what a user rated.

    A rating counts once for every distinct genre of its movie.  Users whose
    movies all lack genres or a catalog entry have no profile."""
    tags = catalog.select("movie_id", F.array_distinct("genres").alias("genres"))
    per_movie = rated.groupBy("movie_id", "user_id").agg(F.count("*").alias("n"))
    per_genre = (
        per_movie.join(tags, "movie_id").select("user_id", F.explode("genres").alias("genre"), "n")
        .groupBy("user_id", "genre").agg(F.sum("n").alias("n"))
    )
    counts = per_genre.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "n"))).alias("counts"), F.sum("n").alias("total")
    )
    names = F.array(*[F.lit(g) for g in genres]).cast("array<string>")
    shares = F.transform(names, lambda g: F.coalesce(F.col("counts")[g], F.lit(0)) / F.col("total"))
    return counts.select("user_id", shares.alias("shares"))


def taste_groups(rated: DataFrame, catalog: DataFrame, folder: str, k: int = 8, tries: int = 10) -> DataFrame:
    """``user_id, taste_group``: users in ``k`` groups of similar genre profiles.

    Groups are numbered from 1 by falling size.  Users with equal profiles
    share a group, so fewer different profiles than ``k`` give fewer groups.
    K-means can leave a group empty; it then starts again, up to ``tries``
    times, and the run with the most groups counts.

    Profiles are written to ``folder``/profiles, and each group's size and mean
    share of every genre to ``folder``/groups.  The catalog's genre names are
    columns of the profiles and have to fit the driver."""
    spark = rated.sparkSession
    genres = [r.genre for r in distinct_genres(catalog).collect()]
    genre_profiles(rated, catalog, genres).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    different = profiles.select("shares").distinct().limit(k + 1).collect()
    if len(different) <= k:
        known = spark.createDataFrame([(r.shares, at) for at, r in enumerate(different)], "shares array<double>, found int")
        grouped = profiles.join(F.broadcast(known), "shares")
    else:
        points = profiles.withColumn("point", array_to_vector("shares"))
        best, most = None, 0
        for seed in range(1, tries + 1):
            model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="point", predictionCol="found").fit(points)
            held = sum(size > 0 for size in model.summary.clusterSizes)
            if held > most:
                best, most = model, held
            if held == k:
                break
        grouped = best.transform(points)
    means = F.array(*[F.avg(F.col("shares")[at]) for at in range(len(genres))]).cast("array<double>")
    sizes = grouped.groupBy("found").agg(F.count("*").alias("n_users"), means.alias("shares")).collect()
    sizes.sort(key=lambda r: (-r.n_users, r.found))
    numbered = [(r.found, at, r.n_users) for at, r in enumerate(sizes, 1)]
    spark.createDataFrame(
        [(at, r.n_users, genre, share) for at, r in enumerate(sizes, 1) for genre, share in zip(genres, r.shares)],
        "taste_group int, n_users long, genre string, mean_share double",
    ).coalesce(1).write.parquet(f"{folder}/groups")
    numbers = spark.createDataFrame(numbered, "found int, taste_group int, n_users long")
    return grouped.join(F.broadcast(numbers), "found").select("user_id", "taste_group")
