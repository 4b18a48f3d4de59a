"""The command-line runner finds every job and runs one."""

import os

from tessera.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"top_viewed_movies", "word_count", "apply_movie_changes", "revenue_kfold_eval"} <= listed
    assert listed == set(jobs())


def test_runs_a_job(spark, data_root, capsys):
    assert main(["rating_histogram", os.path.join(data_root, "sf0.001"), "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "rating" in out and "only showing top 3 rows" in out


def test_writes_a_job_result(spark, data_root, scratch):
    target = os.path.join(scratch, "histogram")
    assert main(["rating_histogram", os.path.join(data_root, "sf0.001"), "--write", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["rating", "n"] and written.count() > 0
