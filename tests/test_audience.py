"""Graph distances and rating drivers against plain computations on small rows."""

import numpy as np

from tessera.operators.graph import node_distances
from tessera.operators.regression import least_squares
from tessera.session import workspace


def distances(links, start):
    """Breadth-first search over (id, connections) rows."""
    near = {}
    for node, others in links:
        near.setdefault(node, set())
        for other in others:
            near[node].add(other)
            near.setdefault(other, set()).add(node)
    found, wave = ({start: 0}, [start]) if start in near else ({}, [])
    while wave:
        following = sorted({other for node in wave for other in near[node]} - found.keys())
        found |= dict.fromkeys(following, found[wave[0]] + 1)
        wave = following
    return found


def test_node_distances_match_breadth_first_search(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), [int(b) for b in rng.integers(0, 60, rng.integers(0, 3))]) for a in rng.integers(0, 60, 45)]
    links += [(100, [101]), (200, []), (7, [7, 7])]
    adjacency = spark.createDataFrame(links, "id bigint, connections array<bigint>")
    for start in (7, 101, 200, 999):
        got = node_distances(spark, adjacency, start, workspace(spark, "distances")).collect()
        assert len(got) == len({r.id for r in got})
        assert {r.id: r.distance for r in got} == distances(links, start)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.integers(10, 80, 300), rng.integers(1950, 2020, 300), rng.integers(0, 6, 300)]).astype(float)
    y = 3 + x @ [0.01, -0.002, 0.3] + rng.normal(0, 0.5, 300)
    rows = spark.createDataFrame([*map(tuple, np.column_stack([x, y]).tolist()), (None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double")
    got = {r.term: r.coefficient for r in least_squares(rows, ["a", "b", "c"], "y").collect()}
    wanted = np.linalg.lstsq(np.column_stack([np.ones(300), x]), y, rcond=None)[0]
    assert np.allclose([got[t] for t in ("intercept", "a", "b", "c")], wanted, rtol=1e-6)
    assert {r.n_rows for r in least_squares(rows, ["a"], "y").collect()} == {300}
    assert least_squares(rows.limit(0), ["a"], "y").count() == 0
