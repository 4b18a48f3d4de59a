"""The physical plans keep work in the JVM, prune columns at the scan and
cap per-group work before shuffles."""

import contextlib
import io

import pytest

from tessera.plans import catalog, feed, graph, ratings, readings, text


def physical(df):
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PLANS = [
    catalog.genre_counts, catalog.top_viewed_movies, catalog.views_per_genre, catalog.top_viewed_per_genre,
    ratings.kfold_split, ratings.holdout_split, graph.most_connected_merged, text.word_count,
    readings.min_temperature_by_station, feed.batch_file_totals,
]


@pytest.mark.parametrize("job", PLANS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_dir, job):
    plan = physical(job(spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = physical(ratings.rating_histogram(spark, sf_dir))
    assert "ReadSchema: struct<rating:int>" in plan
    assert "IsNotNull(rating)" in plan


def test_per_genre_top_k_limits_before_shuffle(spark, sf_dir):
    df = catalog.top_viewed_per_genre(spark, sf_dir)
    plan = physical(df)
    assert "WindowGroupLimit" in plan


def test_holdout_limits_rows_per_user_before_shuffle(spark, sf_dir):
    df = ratings.holdout_split(spark, sf_dir)
    assert "WindowGroupLimit" in physical(df)


def test_top_viewed_broadcasts_only_the_top_rows(spark, sf_dir):
    df = catalog.top_viewed_movies(spark, sf_dir)
    plan = physical(df)
    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan


def test_title_jobs_do_not_read_genres(spark, sf_dir):
    for job in (catalog.title_initial_counts, catalog.latest_releases, catalog.views_with_titles):
        plan = physical(job(spark, sf_dir))
        scans = [line for line in plan.split("\n") if "movies.parquet" in line]
        assert scans
        for scan in scans:
            assert "genres" not in scan.split("ReadSchema:")[1]


def test_folds_are_a_map_without_shuffle_or_window(spark, sf_dir):
    df = ratings.kfold_split(spark, sf_dir)
    plan = physical(df)
    assert "Exchange" not in plan and "Window" not in plan


def test_holdout_window_is_partitioned_by_user(spark, sf_dir):
    df = ratings.holdout_split(spark, sf_dir)
    windows = [line for line in physical(df).split("\n") if "Window [" in line]
    assert windows and all("windowspecdefinition(user_id" in line for line in windows)
