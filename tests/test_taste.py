"""Groups of users by the genres they watch, on small invented ratings and on whole tables."""

import numpy as np

from tessera.operators.taste import taste_groups
from tessera.plans import audience

RATED = "user_id long, movie_id long"
CATALOG = "movie_id long, genres array<string>"


def test_few_different_profiles_are_groups_of_their_own(spark, scratch):
    catalog = spark.createDataFrame([(1, ["Drama", "Drama"]), (2, ["War", "drama"]), (3, []), (4, None)], CATALOG)
    rated = [(u, 1) for u in (10, 11, 12, 12)] + [(20, 2), (21, 2), (21, 2), (30, 1), (30, 2), (40, 3), (41, 4), (42, 99)]
    got = taste_groups(spark.createDataFrame(rated, RATED), catalog, f"{scratch}/a").collect()
    assert {r.user_id: r.taste_group for r in got} == {10: 1, 11: 1, 12: 1, 20: 2, 21: 2, 30: 3}
    told = spark.read.parquet(f"{scratch}/a/groups").collect()
    assert {(r.taste_group, r.n_users, r.genre): round(r.mean_share, 6) for r in told if r.taste_group == 3} == {
        (3, 1, "Drama"): round(1 / 3, 6), (3, 1, "War"): round(1 / 3, 6), (3, 1, "drama"): round(1 / 3, 6),
    }


def test_no_ratings_give_no_groups(spark, scratch):
    empty = spark.createDataFrame([], RATED)
    assert taste_groups(empty, spark.createDataFrame([], CATALOG), f"{scratch}/a").count() == 0


def test_users_lie_nearest_to_their_own_group(spark, sf_dir, scratch):
    audience.taste_groups(spark, sf_dir)
    rated = audience.rating_rows(audience.read_table(spark, sf_dir, "ratings"))
    catalog = audience.catalog_snapshot(audience.read_table(spark, sf_dir, "movies"))
    groups = taste_groups(rated, catalog, f"{scratch}/a").toPandas().set_index("user_id").taste_group
    profiles = spark.read.parquet(f"{scratch}/a/profiles").toPandas().set_index("user_id").shares
    assert groups.index.is_unique and set(groups.index) == set(profiles.index)
    points, own = np.array(profiles.tolist()), groups[profiles.index].to_numpy()
    assert np.allclose(points.sum(axis=1), 1)
    sizes = np.bincount(own)[1:]
    assert len(sizes) == 8 and (np.diff(sizes) <= 0).all() and sizes.min() > 0
    centres = np.array([points[own == g].mean(axis=0) for g in range(1, 9)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    inside = distances[np.arange(len(own)), own - 1]
    assert (distances.min(axis=1) < inside - 1e-12).mean() <= 0.01
    assert inside.sum() <= 0.9 * ((points - points.mean(axis=0)) ** 2).sum()
