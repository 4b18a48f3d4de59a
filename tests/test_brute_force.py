"""Jobs without a SQL statement of their result, checked against plain
Python on the real tables."""

import os
from collections import Counter

import pytest

from tessera.plans import maintenance, streams
from tessera.sources.catalog import catalog_snapshot
from tessera.sources.tables import read_table
from tests.test_maintenance import replay


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_viewed_after_changes(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    state, _ = replay(
        catalog_snapshot(read_table(spark, path, "movies")).collect(),
        read_table(spark, path, "movie_changes").collect(),
    )
    ratings = read_table(spark, path, "ratings").select("movie_id", "rating", "ts").collect()
    views = Counter(r["movie_id"] for r in ratings if r["rating"] is not None and r["ts"] is not None)
    top = sorted(views.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    expected = [
        (rank, movie, state[movie][0] if movie in state else "Unknown", n)
        for rank, (movie, n) in enumerate(top, start=1)
    ]
    got = [tuple(r) for r in maintenance.top_viewed_after_changes(spark, path).collect()]
    assert got == expected


def test_replayed_rate_stream_covers_every_rating(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    out = streams.stream_rate_increment(spark, path)
    lines = [r["line_no"] for r in read_table(spark, path, "ratings").select("line_no").collect()]
    rows = out.select("value", "result").collect()
    assert sorted(r["value"] for r in rows) == sorted(lines)
    assert all(r["result"] == r["value"] + 1 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,op",
    [
        (maintenance.insert_movies, "insert"),
        (maintenance.update_movies, "update"),
        (maintenance.delete_movies, "delete"),
        (maintenance.apply_movie_changes, None),
    ],
    ids=["insert", "update", "delete", "all"],
)
def test_published_snapshots(spark, data_root, folder, job, op):
    path = os.path.join(data_root, folder)
    changes = [r for r in read_table(spark, path, "movie_changes").collect() if op is None or r["op"] == op]
    state, _ = replay(catalog_snapshot(read_table(spark, path, "movies")).collect(), changes)
    got = {r["movie_id"]: (r["title"], list(r["genres"]), r["release_year"]) for r in job(spark, path).collect()}
    assert got == state
