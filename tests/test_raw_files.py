"""Loaders of ``::`` text files, on invented lines."""

from tessera.sources.raw import load_movie_records, load_rating_records, load_user_records


def test_last_line_wins_however_files_are_cut(spark, scratch):
    lines = [f"{i % 50}::Film {i} (19{i % 90 + 10})::Drama||War::surplus" for i in range(1000)]
    for number, at in ((99_999, 0), (100_000, 500)):  # one part file each; the second holds the later lines
        part = spark.createDataFrame([(line,) for line in lines[at : at + 500]], "line string").coalesce(1)
        part.write.text(f"{scratch}/movies/part-{number}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = load_movie_records(spark, f"{scratch}/movies/*").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert {r.movie_id: r.title for r in rows} == {i % 50: f"Film {i} (19{i % 90 + 10})" for i in range(950, 1000)}
    assert all(r.genres == ["Drama", "War"] and r.release_year == int(r.title[-5:-1]) for r in rows)


def test_odd_lines(spark, scratch):
    def write(name, *lines):
        spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    ratings = load_rating_records(spark, write("r", "1::2::3::4", "1::2::3::4", "1::2::x::4", "1::2::3", "", "1::2::3::4::5"))
    assert [tuple(r) for r in ratings.accepted.collect()] == [(1, 2, 3, 4)] * 3
    assert [r.line for r in ratings.rejected.collect()] == ["1::2::x::4", "1::2::3", ""]
    users = load_user_records(spark, write("u", "1::F::20::3::01234", "2::::::::", "1:: M ::::7::x y", "no id"))
    assert sorted(map(tuple, users.collect())) == [(1, " M ", None, 7, "x y"), (2, "", None, None, "")]
