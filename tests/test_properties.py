"""Property tests on generated inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.text import ascii_words, word_tokens
from tessera.operators import maintenance
from tessera.sources.catalog import catalog_snapshot
from tessera.sources.lines import parse_adjacency
from tests.test_maintenance import SCHEMA, replay

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

titles = st.one_of(st.none(), st.sampled_from(["", "A (1999)", "B", "C (20)", "Ünder (2001)"]))
genres = st.one_of(st.none(), st.sampled_from(["", "X", "X|Y", "|Y|", "x|X"]))
years = st.one_of(st.none(), st.sampled_from([-1, 0, 1990, 2024]))
change = st.tuples(st.sampled_from(["insert", "update", "delete"]), st.integers(1, 6), titles, genres, years)


@SETTINGS
@given(
    catalog_ids=st.sets(st.integers(1, 6), max_size=5),
    changes=st.lists(change, max_size=25),
    block=st.sampled_from([1, 3, 1 << 20]),
)
def test_change_log_equals_sequential_replay(spark, catalog_ids, changes, block):
    movies = spark.createDataFrame(
        [(i, m, f"T{m}", "G") for i, m in enumerate(sorted(catalog_ids))],
        "line_no long, movie_id long, title string, genres string",
    )
    catalog = catalog_snapshot(movies)
    log = spark.createDataFrame([(seq + 1, *c) for seq, c in enumerate(changes)], SCHEMA)
    applied = maintenance.apply_changes(catalog, log, block)
    state, outcomes = replay(catalog.collect(), log.collect())
    assert {r["change_seq"]: r["applied"] for r in applied.outcomes.collect()} == outcomes
    got = {r["movie_id"]: (r["title"], list(r["genres"]), r["release_year"]) for r in applied.snapshot.collect()}
    assert got == state


def test_insert_then_delete_restores_catalog(spark):
    movies = spark.createDataFrame(
        [(1, 1, "One (2000)", "A|B"), (2, 2, "Two", None)], "line_no long, movie_id long, title string, genres string"
    )
    catalog = catalog_snapshot(movies)
    log = spark.createDataFrame(
        [(1, "insert", 9, "Nine", "C", 2001), (2, "delete", 9, None, None, None)], SCHEMA
    )
    after = maintenance.apply_changes(catalog, log).snapshot
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, catalog.collect()))


def jvm_split(text, pattern):
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet="aZ9_ -.'\t’éİKß", max_size=12), min_size=1, max_size=20)


@SETTINGS
@given(lines)
def test_tokenizers_match_python_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [(r[0], r[1]) for r in df.select(word_tokens(df.line), ascii_words(df.line)).collect()]
    for text, (tokens, words) in zip(texts, got):
        assert tokens == jvm_split(text, "[^A-Za-z0-9_]+")
        cleaned = re.sub("[^a-z0-9 ]", "", text.lower())
        assert words == [w for w in cleaned.split(" ") if w]


pieces = st.lists(st.sampled_from(["1", "22", "-3", "x", "", "4.5", "99999999999999999999"]), min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(pieces, st.sampled_from([" ", "  ", "\t"]), st.sampled_from(["", " ", "\t "])), max_size=10))
def test_adjacency_parse_matches_python_model(spark, specs):
    texts = [sep.join(p) + tail for p, sep, tail in specs]
    parsed = parse_adjacency(spark.createDataFrame([(t,) for t in texts], "line string"))
    expected = []
    for text in texts:
        items = re.split(r"\s+", re.sub(r"\s+$", "", text))
        if all(re.fullmatch(r"-?[0-9]+", i) and -(2**63) <= int(i) < 2**63 for i in items):
            numbers = [int(i) for i in items]
            expected.append((numbers[0], numbers[1:]))
    got = [(r["id"], list(r["connections"])) for r in parsed.accepted.collect()]
    assert sorted(got) == sorted(expected)
    assert parsed.rejected.count() == len(texts) - len(expected)


INT_TEXT = re.compile(r"-?[0-9]+")
DEC_TEXT = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _int(text, bits):
    if text is None or not INT_TEXT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


fragments = st.sampled_from(["", " ", "  ", "7", "-3", "12x", '"', "NAME", "a b", ",", "1.5", "99999999999", "\t"])
raw_lines = st.lists(st.lists(fragments, max_size=8).map("".join), min_size=1, max_size=25)


@SETTINGS
@given(raw_lines)
def test_node_names_match_python_model(spark, texts):
    from tessera.sources.lines import parse_node_names

    expected = []
    for text in texts:
        parts = text.split('"')
        node = _int(parts[0].strip("".join(chr(c) for c in range(33))), 64)
        if node is not None:
            expected.append((node, parts[1] if len(parts) > 1 else ""))
    got = parse_node_names(spark.createDataFrame([(t,) for t in texts], "line string")).accepted.collect()
    assert sorted(map(tuple, got)) == sorted(expected)


@SETTINGS
@given(raw_lines)
def test_weather_and_order_lines_match_python_model(spark, texts):
    from tessera.sources.lines import parse_orders, parse_weather

    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    weather, orders = [], []
    for text in texts:
        parts = text.split(",")
        if len(parts) >= 4 and _int(parts[3], 32) is not None:
            weather.append((parts[0], parts[1], parts[2], int(parts[3])))
        if len(parts) >= 3 and _int(parts[0], 64) is not None and _int(parts[1], 64) is not None:
            if DEC_TEXT.fullmatch(parts[2]):
                orders.append((int(parts[0]), int(parts[1]), parts[2]))
    got_weather = [tuple(r) for r in parse_weather(lines).accepted.collect()]
    got_orders = [tuple(r) for r in parse_orders(lines, exact=True).accepted.collect()]
    assert sorted(got_weather) == sorted(weather)
    assert sorted(got_orders) == sorted(orders)


title_text = st.lists(
    st.sampled_from(["", " ", "(", ")", "1999", "20", "Ab", "é", "東", "'", "2", "(2001)", "ß", "x"]), max_size=6
).map("".join)


@SETTINGS
@given(st.lists(title_text, min_size=1, max_size=25))
def test_title_rules_match_python_model(spark, titles):
    from pyspark.sql import functions as F

    from tessera.functions.titles import release_year, title_initial

    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [(r[0], r[1]) for r in df.select(release_year(F.col("title")), title_initial(F.col("title"))).collect()]
    for title, (year, initial) in zip(titles, got):
        match = re.search(r"\(([0-9]{4})\)\Z", title)
        assert year == (int(match.group(1)) if match else 0)
        first = title[:1]
        assert initial == (None if first == "" else "0-9" if first in "0123456789" else first.upper())
