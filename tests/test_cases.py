"""Small hand-worked cases, built in the test, for each family of jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import aggregates, catalog, graph, maintenance, regression, text
from tessera.sources.catalog import catalog_snapshot, rating_rows
from tessera.sources.feed import parse_feed_lines
from tessera.sources.lines import parse_adjacency, parse_node_names, parse_orders, parse_weather
from tessera.operators.sales import file_totals

# Invented catalog lines (line 5 repeats id 1 and wins; line 6 lacks a title).
MOVIES = [
    (1, 1, "Old Draft (1980)", "Drama"),
    (2, 2, "9 Lanterns (2004)", "Comedy|Drama"),
    (3, 3, "harbor (Le Port) (2004)", "Drama|"),
    (4, 4, "Untitled", "Comedy"),
    (5, 1, "Harvest (1999)", "Drama|War"),
    (6, 4, None, "Horror"),
]
MOVIE_SCHEMA = "line_no long, movie_id long, title string, genres string"
RATED_IDS = [2, 2, 2, 99, 99, 1, 1, 3]


@pytest.fixture
def movies(spark):
    return spark.createDataFrame(MOVIES, MOVIE_SCHEMA)


@pytest.fixture
def rated(spark):
    rows = [(i + 1, 10 + i, m, 4, 1_000 + i) for i, m in enumerate(RATED_IDS)]
    rows.append((100, 50, 2, None, 5))  # no rating: set aside
    return rating_rows(spark.createDataFrame(rows, "line_no long, user_id long, movie_id long, rating int, ts long"))


def test_catalog_load(movies):
    got = {r["movie_id"]: r for r in catalog_snapshot(movies).collect()}
    assert len(got) == 4
    assert got[1]["title"] == "Harvest (1999)" and got[1]["genres"] == ["Drama", "War"]
    assert got[3]["release_year"] == 2004 and got[3]["genres"] == ["Drama"]
    assert got[4]["release_year"] == 0 and got[4]["title"] == "Untitled"


def test_genre_and_initial_counts(movies):
    cat = catalog_snapshot(movies)
    assert [tuple(r) for r in catalog.genre_counts(cat).collect()] == [("Drama", 3), ("Comedy", 2), ("War", 1)]
    assert [r["genre"] for r in catalog.distinct_genres(cat).collect()] == ["Comedy", "Drama", "War"]
    assert [tuple(r) for r in catalog.title_initial_counts(cat).collect()] == [("0-9", 1), ("H", 2), ("U", 1)]


def test_top_viewed_and_latest(movies, rated):
    cat = catalog_snapshot(movies)
    top = [tuple(r) for r in catalog.top_viewed(rated, cat, 3).collect()]
    assert top == [(1, 2, "9 Lanterns (2004)", 3), (2, 1, "Harvest (1999)", 2), (3, 99, "Unknown", 2)]
    latest = [r["movie_id"] for r in catalog.latest_releases(cat, 10).collect()]
    assert latest == [2, 3, 1, 4]
    assert catalog.latest_releases(cat, 0).count() == 0
    assert catalog.latest_releases(cat, -3).count() == 0


def test_summary_orphans_and_genre_views(spark, movies, rated):
    cat = catalog_snapshot(movies)
    viewers = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "line_no long, user_id long")
    summary = catalog.catalog_summary(cat, rated, viewers).first()
    assert tuple(summary) == (4, 8, 2, 3, 3)
    assert [tuple(r) for r in catalog.orphan_ratings(rated, cat).collect()] == [(99, 2, 2)]
    views = {r["genre"]: (r["views"], r["n_movies"]) for r in catalog.views_per_genre(rated, cat).collect()}
    assert views == {"Drama": (6, 3), "Comedy": (3, 2), "War": (2, 1)}
    per_genre = [tuple(r) for r in catalog.top_viewed_per_genre(rated, cat, 1).orderBy("genre").collect()]
    assert per_genre == [
        ("Comedy", 1, 2, "9 Lanterns (2004)", 3),
        ("Drama", 1, 2, "9 Lanterns (2004)", 3),
        ("War", 1, 1, "Harvest (1999)", 2),
    ]


def _changes(spark, rows):
    schema = "change_seq long, op string, movie_id long, title string, genres string, release_year int"
    return spark.createDataFrame(rows, schema)


def test_insert_update_delete(spark, movies, rated):
    cat = catalog_snapshot(movies)
    inserted = maintenance.apply_changes(
        cat, _changes(spark, [(1, "insert", 1, "Again (2000)", "X", 2000), (2, "insert", 5, "New", None, None)])
    )
    assert {r["movie_id"]: r["applied"] for r in inserted.outcomes.collect()} == {1: False, 5: True}
    row5 = inserted.snapshot.where("movie_id = 5").first()
    assert (row5["title"], row5["genres"], row5["release_year"]) == ("New", [], 0)

    updated = maintenance.apply_changes(cat, _changes(spark, [(1, "update", 4, "Named (2010)", None, -1)]))
    row4 = updated.snapshot.where("movie_id = 4").first()
    assert (row4["title"], row4["genres"], row4["release_year"]) == ("Named (2010)", ["Comedy"], 0)
    reloaded = maintenance.parse_export_lines(maintenance.export_lines(updated.snapshot), "line")
    assert reloaded.where("movie_id = 4").first()["release_year"] == 2010

    deleted = maintenance.apply_changes(
        cat, _changes(spark, [(1, "delete", 2, None, None, None), (2, "delete", 77, None, None, None)])
    )
    assert {r["movie_id"]: r["applied"] for r in deleted.outcomes.collect()} == {2: True, 77: False}
    top = catalog.top_viewed(rated, deleted.snapshot, 1).first()
    assert (top["movie_id"], top["title"], top["views"]) == (2, "Unknown", 3)


def test_export_keeps_odd_titles(spark):
    # Invented titles: a leading quote, '::' inside, empty genres.
    cat = catalog_snapshot(
        spark.createDataFrame(
            [(1, 1, '"Quoted" (1950)', ""), (2, 2, "A::B (1960)", "Drama||War|"), (3, 3, "", None)], MOVIE_SCHEMA
        )
    )
    lines = sorted(r["line"] for r in maintenance.export_lines(cat).collect())
    assert lines == ['1::"Quoted" (1950)::', "2::A::B (1960)::Drama|War", "3::::"]
    back = {r["movie_id"]: tuple(r)[1:] for r in maintenance.parse_export_lines(maintenance.export_lines(cat), "line").collect()}
    assert back[1] == ('"Quoted" (1950)', [], 1950)
    assert back[2] == ("A", ["B (1960)"], 0)
    assert back[3] == ("", [], 0)


def test_word_counts(spark):
    lines = spark.createDataFrame([("It's well-made.",), ("",), ("...",), (" it a_b",)], "line string")
    counts = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert counts == {"": 2, "it": 2, "s": 1, "well": 1, "made": 1, "a_b": 1}
    assert "" not in {r["word"] for r in text.word_count(lines, drop_empty=True).collect()}
    top = [tuple(r) for r in text.top_words(lines, 10).collect()]
    assert top == [("ab", 1), ("it", 1), ("its", 1), ("wellmade", 1)]


def test_graph(spark):
    adjacency_lines = spark.createDataFrame(
        [("1 2 3 ",), ("1 4 5",), ("2 1 3 3",), ("3",), ("9 1 2 3 4 5",), (" 4 1",), ("5 x",), ("6\t1  2",)], "line string"
    )
    adjacency = parse_adjacency(adjacency_lines)
    assert sorted(r["line"] for r in adjacency.rejected.collect()) == [" 4 1", "5 x"]
    degrees = sorted(tuple(r) for r in graph.node_degree(adjacency.accepted).collect())
    assert degrees == [(1, 2), (1, 2), (2, 3), (3, 0), (6, 2), (9, 5)]
    names = parse_node_names(
        spark.createDataFrame([('1 "ONE"',), ('  2   "TWO" ',), ("3",), ('x "BAD"',)], "line string")
    )
    assert sorted(tuple(r) for r in names.accepted.collect()) == [(1, "ONE"), (2, "TWO"), (3, "")]
    assert tuple(graph.most_connected(adjacency.accepted, names.accepted).first()) == (2, "TWO", 3)
    assert tuple(graph.most_connected(adjacency.accepted, names.accepted, merge_rows=True).first()) == (1, "ONE", 4)
    top = [tuple(r) for r in graph.top_connected(adjacency.accepted, names.accepted, 2).collect()]
    assert top == [(1, 1, "ONE", 4), (2, 2, "TWO", 3)]


def test_line_parsers_and_aggregates(spark):
    weather = parse_weather(
        spark.createDataFrame(
            [("A,1,TMIN,-5",), ("A,2,TMIN,3,x,y",), ("A,3,TMAX,-20",), ("B,4,tmin,1",), ("B,5, TMIN,2",),
             ("C,6,TMIN,1.5",), ("",), ("D,7,TMIN",)],
            "line string",
        )
    )
    assert weather.rejected.count() == 3
    assert [tuple(r) for r in aggregates.min_temperature(weather.accepted).collect()] == [("A", -5)]
    orders = parse_orders(
        spark.createDataFrame([("1,7,1.25",), ("1,8,2.5,web",), ("2,9,-1.0",), ("x,1,2",), ("3,1,n/a",), ("3,1",)], "line string"),
        exact=True,
    )
    assert orders.rejected.count() == 3
    assert sorted(tuple(r) for r in aggregates.customer_spend(orders.accepted).collect()) == [(1, 3.75), (2, -1.0)]
    ratings = spark.createDataFrame([(5,), (1,), (5,), (3,), (None,)], "rating int")
    assert [tuple(r) for r in aggregates.rating_histogram(ratings).collect()] == [(1, 1), (3, 1), (5, 2)]


def test_people_projections(spark):
    people = spark.createDataFrame(
        [(1, "Ann", 21), (2, "Ann ", 22), (3, None, None), (3, None, None)], "person_id long, name string, age int"
    )
    flags = sorted((r["name"] or "", r["over_21"]) for r in aggregates.age_flag(people).collect())
    assert flags == [("", None), ("", None), ("Ann", False), ("Ann ", True)]
    counts = {r["name"]: r["n"] for r in aggregates.count_by_name(people).collect()}
    assert counts == {"Ann": 1, "Ann ": 1, None: 2}


def test_feed_lines_and_totals(spark):
    lines = [
        ("a.csv", 1, "10,x,10,2,2024-05-03"),
        ("a.csv", 2, "11,y,5,1,2024-05-02"),
        ("a.csv", 3, "12,z,1,1,2024-05-01"),
        ("b.csv", 1, "Item_Id,Item_name,Item_price,Item_qty,date"),
        ("b.csv", 2, '13,"w, v",3,3,2024-06-02'),
        ("b.csv", 3, "14,u,bad,3,2024-06-01"),
        ("b.csv", 4, ""),
        ("c.csv", 1, "Item_Id,Item_name,Item_price,Item_qty,date"),
    ]
    feed = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    sales = parse_feed_lines(feed)
    assert sales.where("line_no = 2 and FName = 'b.csv'").first()["Item_name"] == "w, v"
    totals = {r["FName"]: (r["sDate"], r["Total_Cost"], r["n_rows"]) for r in file_totals(sales).collect()}
    assert totals == {
        "a.csv": (dt.date(2024, 5, 2), 6.0, 2),
        "b.csv": (dt.date(2024, 6, 2), 9.0, 2),
    }


def test_regression(spark):
    points = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 3.0), (3, 3.0, 7.0)], "obs_id long, x double, y double")
    rows = regression.assemble_features(points, ["x"])
    model = regression.fit_linear(rows, label="y")
    coef = regression.coefficient_row(rows, model).first()
    assert coef["coefficient"] == pytest.approx(2.5) and coef["intercept"] == pytest.approx(-1.0)
    assert coef["n_rows"] == 3
    predicted = [r["prediction"] for r in regression.predict_linear(model, rows).orderBy("obs_id").collect()]
    assert predicted == pytest.approx([1.5, 4.0, 6.5])


def test_ratings_tsv_round_trip(spark, scratch):
    from tessera.sources.files import load_ratings_tsv

    rows = [(1, 10, 5, 100), (2, 20, None, 200), (1, 30, 3, None)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, ts long")
    df.write.option("sep", "\t").csv(f"{scratch}/tsv")
    assert sorted(map(tuple, load_ratings_tsv(spark, f"{scratch}/tsv").collect()), key=str) == sorted(rows, key=str)


def test_number_fields_end_with_the_field(spark):
    readings = spark.createDataFrame([("s,20200101,TMIN,5\r",), ("s,20200101,TMIN,5",)], "line string")
    assert parse_weather(readings).accepted.count() == 1
    orders = spark.createDataFrame([("1,2,5\r",), ("1,2,0.1234567890120",), ("1,2,5",)], "line string")
    assert parse_orders(orders).accepted.count() == parse_orders(orders, exact=True).accepted.count() == 2


@pytest.mark.parametrize("amounts, total", [
    (["0.1234567890123"] * 3, 0.3703703670369),
    (["9" * 30, "-" + "9" * 30, "0.25"], 0.25),
    (["1" + "0" * 30, "0.5", "-1" + "0" * 30], 0.5),
    (["0." + "0" * 29 + "7", "1", "-1"], 7e-30),
    (["1" + "0" * 40, "0." + "0" * 40 + "1"], 1e40),
    (["-0.10", "0.20", "-007"], -6.9),
    ([f"{n % 7}.1" for n in range(1000)], 3097.0),
])
def test_money_sums_never_lose_digits(spark, amounts, total):
    orders = spark.createDataFrame([(f"1,2,{amount}",) for amount in amounts], "line string").repartition(3)
    assert aggregates.customer_spend(parse_orders(orders, exact=True).accepted).first().totalAmountSpent == pytest.approx(total, rel=1e-15)


def test_csv_without_lines_has_text_columns(spark, scratch):
    from tessera.sources.files import scan_csv_inferred, write_csv

    write_csv(spark.createDataFrame([], "a long, b string"), f"{scratch}/none", header=False)
    none = scan_csv_inferred(spark, f"{scratch}/none", ["a", "b c"])
    assert none.dtypes == [("a", "string"), ("b c", "string")] and none.count() == 0


def test_regression_far_from_zero_and_with_two_features(spark):
    rows = [(i, 1e8 + i, 3.0 * (1e8 + i) + 7, float(i % 7)) for i in range(200)]
    data = spark.createDataFrame(rows, "obs long, x double, y double, z double")
    assert all(r.rmse < 1e-3 for r in regression.kfold_linear_eval(data, "x", "y", "obs", 5).collect())
    small = data.select((F.col("x") - 1e8).alias("x"), "z", (2 * (F.col("x") - 1e8) - 4 * F.col("z")).alias("label"))
    model = regression.fit_linear(regression.assemble_features(small, ["x", "z"]))
    got = {r.feature: r.coefficient for r in regression.coefficient_table(small, model, ["x", "z"]).collect()}
    assert got == pytest.approx({"x": 2.0, "z": -4.0})


def test_titles_of_a_top_list_need_no_catalog_shuffle(spark, movies, rated):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        top = catalog.top_viewed(rated, movies.select("movie_id", "title"), 2)
        plan = top._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
