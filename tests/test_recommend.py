"""Rating models, recommendations and similar movies on small invented ratings."""

import math

import numpy as np
import pandas as pd
import pytest

SCHEMA = "line_no long, user_id long, movie_id long, rating int, ts long"


def tastes(n=4000, seed=1):
    """Two groups of users who like opposite halves of the movies."""
    rng = np.random.default_rng(seed)
    rows = []
    for line in range(n):
        user, movie = int(rng.integers(60)), int(rng.integers(40))
        rows.append((line, user + (1 << 40), movie, int(np.clip(4 + rng.integers(2) if user % 2 == movie % 2 else 1 + rng.integers(2), 1, 5)), line))
    return [*rows, (n, 5, 999, 3, 1)]  # a user and a movie that all other folds lack


def test_node_influence_solves_its_equation(spark, scratch):
    from tessera.operators.graph import node_clustering, node_influence

    rng = np.random.default_rng(2)
    lines = [(int(i), [int(x) for x in rng.integers(0, 60, 3)]) for i in range(60)] + [(0, list(range(60))), (70, []), (71, [71]), (80, [81])]
    adjacency = spark.createDataFrame(lines, "id long, connections array<long>")
    got = {r.id: r.influence for r in node_influence(spark, adjacency, f"{scratch}/a").collect()}
    ids = sorted({i for line, others in lines for i in (line, *others)})
    links = np.zeros((len(ids), len(ids)))
    for line, others in lines:
        for other in others:
            if other != line:
                links[ids.index(line), ids.index(other)] = links[ids.index(other), ids.index(line)] = 1
    spread = np.where(links.sum(axis=0) > 0, links / np.maximum(links.sum(axis=0), 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * spread, np.full(len(ids), 0.15 / len(ids)))
    assert sorted(got) == ids and [got[i] for i in ids] == pytest.approx(exact.tolist(), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1, rel=1e-3)
    corners = np.diag(links @ links @ links) / 2
    triangles = {r.id: r.n_triangles for r in node_clustering(spark, adjacency, f"{scratch}/b").collect()}
    assert [triangles[i] for i in ids] == corners.astype(int).tolist()
    assert node_influence(spark, adjacency.limit(0), f"{scratch}/c").count() == 0


def test_triangles_are_counted_in_blocks_without_a_list_per_link(spark):
    from tessera.operators.triangles import count_triangles

    rng = np.random.default_rng(4)
    linked = np.triu(rng.random((50, 50)) < 0.3, 1)
    linked[0, 1:] = True
    above = [(int(i) * 7, [int(j) * 7 for j in np.flatnonzero(row)]) for i, row in enumerate(linked) if row.any()]
    both = (linked | linked.T).astype(int)
    expected = {i * 7: int(n) for i, n in enumerate(np.diag(both @ both @ both) // 2) if n}
    lists = spark.createDataFrame(above, "id long, above array<long>")
    for links in (15, 60, 1 << 20):
        found = count_triangles(lists, links)
        assert {r.id: r.n_triangles for r in found.collect()} == expected
        assert "Join" not in found._jdf.queryExecution().toString()
    assert count_triangles(lists.limit(0)).count() == 0


def test_rules_of_movies_watched_together(spark):
    from itertools import combinations

    from tessera.operators.together import watched_together

    rng = np.random.default_rng(5)
    seen = {u: {m for m in range(12) if rng.random() < (0.9 if m % 3 == u % 3 else 0.15)} for u in range(60)}
    rows = [(u, m) for u, movies in seen.items() for m in movies] * 2
    holders = lambda movies: sum(set(movies) <= own for own in seen.values())
    users, expected = sum(map(bool, seen.values())), {}
    for size in (2, 3):
        for movies in combinations(range(12), size):
            for also in movies:
                rest = [m for m in movies if m != also]
                n, confidence = holders(movies), holders(movies) / max(1, holders(rest))
                if n / users >= 0.1 and confidence >= 0.5:
                    expected["|".join(map(str, rest)), also] = (n, n / users, confidence, confidence / (holders([also]) / users))
    got = watched_together(spark, spark.createDataFrame(rows, "user_id long, movie_id long").repartition(3)).collect()
    assert len(got) == len(expected) > 50
    assert {(r.watched, r.also_watched): tuple(r)[2:] for r in got} == {k: pytest.approx(v) for k, v in expected.items()}
    assert watched_together(spark, spark.createDataFrame([], "user_id long, movie_id long")).count() == 0
