"""Hard negatives, ranked text search and URL rules against brute force, on invented rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.lexical import rank_documents
from tessera.llm.negatives import mine_negatives
from tessera.llm.urls import judge_urls


def negatives_by_hand(rows, anchors, positives=5, negatives=10):
    rows = sorted({(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)})
    score = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    out = []
    for i, label, v in rows:
        if i not in anchors:
            continue
        near = sorted((-score(v, w), j) for j, other, w in rows if j != i and other == label)[:positives]
        far = sorted((-score(v, w), j) for j, other, w in rows if other != label)
        for p, j in near:
            fits = [(-s, n) for s, n in far if 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            out += [(i, j, rank, n, -p, s) for rank, (s, n) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, tile", [(8192, 1024), (3, 7)])
def test_hard_negatives_match_brute_force(spark, block, tile):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(i, i % 4, (centres[i % 5] + rng.normal(size=6) / 2).tolist()) for i in range(150)]
    rows += [(200 + i, i % 2, rows[3][2]) for i in range(30)]  # one vector many times: ties
    rows += [rows[10], rows[0], (300, None, rows[1][2]), (301, 1, None), (302, 1, [1.0, None] * 3), (303, 1, [math.nan] * 6)]
    rows += [(304, 1, [math.inf] * 6), (305, 1, [1.0]), (None, 1, rows[1][2]), (310, 99, rows[1][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<float>, anchor string").repartition(5)
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    got = mine_negatives(spark, table, table.id % 10 == 0, block=block, tile=tile)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(rows, range(0, 400, 10))
    assert mine_negatives(spark, table.limit(0), table.id % 10 == 0).count() == 0


def ranking_by_hand(docs, items, k=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(words(t))) for i, t in docs]
    count, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            size = 100 - 90 + 90 * c.total() * count // length
            parts = [
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * size))
                for w in set(words(text)) if c[w]
            ]
            if i is not None and sum(parts) > 0:
                scores.append((-sum(parts), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(set(scores))[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_chars, piece", [(100_000, 512), (300, 9)])
def test_ranked_search_matches_brute_force(spark, block_chars, piece):
    rng = np.random.default_rng(6)
    word = lambda: f"{'wé'[rng.integers(2)]}{int(rng.pareto(0.6)) % 900}"
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(rng.integers(1, 60))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(25)] + [(500, None), (501, ""), (502, "..."), (None, docs[7][1]), docs[9], (503, text(8000))]
    items = [(i, text(12)) for i in range(20)] + [(30, docs[7][1]), (31, None), (32, "?"), (33, "É W1 w1"), (34, "unseen")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, (None, "w1"), (0, items[0][1] + " zz")], "item_id long, text string")
    got = rank_documents(spark, table, asked, block_chars=block_chars, piece=piece)
    assert sorted(map(tuple, got.collect())) == ranking_by_hand(docs, items)
    assert rank_documents(spark, table.limit(0), asked).count() == 0
    assert rank_documents(spark, table, asked.limit(0)).count() == 0


RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("A.net", "/en/x", "block"), ("b.com", "", "block"), ("b.com", "", "allow"), ("c", "/", None)]


def verdict_by_hand(url):
    at = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), at[1]), at[2]) if at else ("", "")
    fits = [
        (len(h + p), len(h), v, h.lower() + p) for h, p, v in RULES
        if v and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_url_verdicts_match_brute_force(spark):
    hosts = ["a.net", "X.a.net", "xa.net", "net", "b.com", "ab.com", "www.b.com", "c", "é.net", ".net", "a.net:80", "", "1." * 3000 + "net"]
    urls = [f"{s}{h}{p}" for s in ("https://", "x") for h in hosts for p in ("", "/", "/en", "/en/", "/en/x?q=/", "?a=://b.com/", "#/en/", "/\n/de")]
    urls += [None, "", "://", "http://a.net/en/" + "y" * 100_000, *["http://a.net/en/1"] * 50]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: verdict_by_hand(u) for i, u in enumerate(urls)}
    assert got.count() == len(urls)
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).collect()} == {"allow"}
