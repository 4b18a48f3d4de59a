"""Change-log application against a one-change-at-a-time replay in Python."""

import os

import pytest

from tessera.operators import maintenance
from tessera.sources.catalog import catalog_snapshot
from tessera.sources.tables import read_table


def _genres(text):
    return [g for g in (text or "").split("|") if g != ""]


def replay(catalog_rows, change_rows):
    state = {r["movie_id"]: (r["title"], list(r["genres"]), r["release_year"]) for r in catalog_rows}
    outcomes = {}
    for c in sorted(change_rows, key=lambda r: r["change_seq"]):
        mid, op = c["movie_id"], c["op"]
        if op == "insert":
            ok = mid not in state
            if ok:
                year = c["release_year"] if c["release_year"] is not None else 0
                state[mid] = (c["title"], _genres(c["genres"]), year)
        elif op in ("update", "delete"):
            ok = mid in state
            if ok and op == "delete":
                del state[mid]
            elif ok:
                title, genres, year = state[mid]
                if c["title"] is not None:
                    title = c["title"]
                if c["genres"] is not None:
                    genres = _genres(c["genres"])
                if c["release_year"] is not None and c["release_year"] != -1:
                    year = c["release_year"]
                state[mid] = (title, genres, year)
        else:
            ok = False
        outcomes[c["change_seq"]] = ok
    return state, outcomes


def check(catalog, changes, block):
    applied = maintenance.apply_changes(catalog, changes, block)
    expected_state, expected_outcomes = replay(catalog.collect(), changes.collect())
    got_state = {r["movie_id"]: (r["title"], list(r["genres"]), r["release_year"]) for r in applied.snapshot.collect()}
    got_outcomes = {r["change_seq"]: r["applied"] for r in applied.outcomes.collect()}
    assert got_outcomes == expected_outcomes
    assert got_state == expected_state


SCHEMA = "change_seq long, op string, movie_id long, title string, genres string, release_year int"

# Invented change log: repeated ids, delete then re-insert, updates of absent
# ids, an insert with null fields, and an unknown operation.
CHANGES = [
    (1, "update", 1, "One (2001)", None, -1),
    (2, "delete", 1, None, None, None),
    (3, "update", 1, "Lost", "X", 1999),
    (4, "insert", 1, "One Again", None, None),
    (5, "insert", 1, "Rejected", "Y", 2000),
    (6, "update", 1, None, "A|B|", 1990),
    (7, "update", 2, None, None, None),
    (8, "insert", 3, None, "Z", 2010),
    (9, "delete", 3, None, None, None),
    (10, "delete", 3, None, None, None),
    (11, "insert", 3, "Three", "", -1),
    (12, "update", 4, "Four (1960)", None, 0),
    (13, "merge", 4, "Nope", None, None),
    (14, "delete", 5, None, None, None),
    (15, "insert", 5, "Five", "Q", 2015),
]


@pytest.mark.parametrize("block", [1, 2, 4, 1 << 20])
def test_invented_log(spark, block):
    movies = spark.createDataFrame(
        [(1, 1, "One", "Drama"), (2, 4, "Four", None), (3, 5, "Five (1955)", "War|War")],
        "line_no long, movie_id long, title string, genres string",
    )
    check(catalog_snapshot(movies), spark.createDataFrame(CHANGES, SCHEMA), block)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("op", [None, "insert", "update", "delete"])
def test_real_log(spark, data_root, folder, op):
    path = os.path.join(data_root, folder)
    catalog = catalog_snapshot(read_table(spark, path, "movies"))
    changes = read_table(spark, path, "movie_changes")
    if op:
        changes = changes.where(changes.op == op)
    check(catalog, changes, 3)
