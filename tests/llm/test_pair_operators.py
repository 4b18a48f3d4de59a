"""Near duplicates and benchmark leaks against brute force, on invented texts."""

import re

import numpy as np
import pytest

from tessera.llm.contamination import find_benchmark
from tessera.llm.similarity import shingle_set, similar_documents


def texts():
    """Random word lists, copies, near copies around a common origin, and odd rows."""
    rng = np.random.default_rng(5)
    word = lambda: f"w{rng.integers(5000)}"
    origin = [word() for _ in range(300)]
    found = [" ".join(word() for _ in range(rng.integers(20, 200))) for _ in range(60)]
    for at in range(90):  # one word differs from the origin: any two are about 0.93 alike
        found.append(" ".join([*origin[: 3 * at], "x", *origin[3 * at + 1 :]]))
    return [*found, *found[:5] * 3, "two words", "two words", None, None, "", " . "]


def test_similar_documents_match_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in similar_documents(spark, docs, bucket_limit=8, block=16).collect()}
    sets = [set(shingle_set(t, 5).tolist()) for t in rows]
    near = [[j for j in range(len(rows)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    classes = list(range(len(rows)))
    for _ in range(5):
        classes = [min([classes[i], *(classes[j] for j in near[i])]) for i in range(len(rows))]
    assert len(got) == len(rows)
    assert [got[i].class_id for i in range(len(rows))] == classes
    wanted = sum(map(len, near))
    assert 0.99 * wanted <= sum(r.n_links for r in got.values()) <= wanted


def test_links_near_the_threshold_are_exact(spark):
    """Pairs from 0.72 to 0.88 alike: none below 0.8 may link, those above must."""
    rows, wanted = [], []
    for pair in range(60):
        size, cut = 400, 26 + pair
        base = [f"p{pair}w{i}" for i in range(size)]
        rows += [" ".join(base), " ".join(base[: size - cut] + [f"p{pair}x{i}" for i in range(cut)])]
        a, b = (set(shingle_set(t, 5).tolist()) for t in rows[-2:])
        wanted += [int(len(a & b) >= 0.8 * len(a | b))] * 2
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in similar_documents(spark, docs, recall=0.99999).collect()}
    assert 0 < sum(wanted) < len(wanted)
    assert [got[i] for i in range(len(rows))] == wanted


def test_texts_without_words_cost_no_links(spark):
    """Invented pairs near 0.8 that share their batch with null and word-free texts; ids beyond 2**53."""
    first, rows = (1 << 60) + 1, []
    for pair in range(40):
        base = [f"p{pair}w{i}" for i in range(300)]
        rows += [" ".join(base), " ".join(base[: 285 - pair % 3] + [f"p{pair}x{i}" for i in range(15 + pair % 3)])]
    kind, numbered = "doc_id long, text string", [(first + i, t) for i, t in enumerate(rows)]
    plain = similar_documents(spark, spark.createDataFrame(numbered, kind), recall=0.99999).collect()
    odd = [(None, None), (7, None), (8, ""), (9, "..."), (None, "just some words")]
    mixed = spark.createDataFrame([*odd, *numbered, *odd], kind).coalesce(1)
    got = [r for r in similar_documents(spark, mixed, recall=0.99999).collect() if (r.doc_id or 0) >= first]
    assert sorted(got) == sorted(plain) and sum(r.n_links for r in plain) == 80
    assert {(r.doc_id - first) // 2 == (r.class_id - first) // 2 for r in got} == {True}


def contained_by_hand(text, item):
    """Share of the item's five-word runs that the text holds, by plain Python."""
    runs = lambda t: (w := re.findall(r"[^\W_]+", (t or "").lower())) and {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    own = runs(item)
    return len(own & (runs(text) or set())) / len(own) if own else 0


def test_benchmark_shares_match_brute_force(spark):
    rng = np.random.default_rng(12)
    words = lambda n: [f"w{i}" for i in rng.integers(0, 500, n)]
    items = [words(int(n)) for n in rng.integers(5, 90, 40)]
    documents = []
    for item in items * 3:  # a part of an item, between 60 and 100 percent, inside other words
        kept = item[: int(len(item) * rng.uniform(0.6, 1)) + 1]
        documents.append(" ".join([*words(20), *kept, *words(int(rng.integers(200)))]))
    docs = spark.createDataFrame([*enumerate(documents), (None, documents[0]), (1, None), (3, documents[3])], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_benchmark(docs, bench).collect() if r.doc_id is not None}
    shares = {(d, i): contained_by_hand(text, " ".join(item)) for d, text in enumerate(documents) for i, item in enumerate(items)}
    assert got == pytest.approx({pair: share for pair, share in shares.items() if share >= 0.8})


def test_similar_documents_of_empty_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    assert similar_documents(spark, spark.createDataFrame([], kind)).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)], kind)
    got = sorted(map(tuple, similar_documents(spark, rows).collect()), key=str)
    assert got == [(1, 1, 2), (1, 1, 2), (None, 1, 2), (None, None, 0)]


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = np.random.default_rng(6)
    words = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 300, n))
    items = [words(n) for n in (5, 9, 40, 40, 200)]
    documents = [words(3000), f"{words(5000)} {items[2].upper()}. {words(100)}", f"{items[0]}, {items[4]}"]
    documents += [" ".join(items[3].split()[:20]), None, "", items[1]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(documents)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark(docs, bench).collect()}
    assert found == {(1, 2), (2, 0), (2, 4), (6, 1)}
    assert find_benchmark(docs, bench.limit(0)).count() == 0


def test_python_gets_few_rows_at_once(spark):
    from tessera.llm.tables import BATCH_ROWS, small_batches

    def sizes(batches):
        for batch in batches:
            yield batch.assign(id=len(batch)).head(1)

    before, rows = spark.conf.get(BATCH_ROWS), spark.range(0, 5000, 1, 1)
    with small_batches(spark, 700):
        assert max(r.id for r in rows.mapInPandas(sizes, "id long").collect()) == 700
    assert spark.conf.get(BATCH_ROWS) == before
