"""Operators that look at one text at a time, on small invented rows."""

import os
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import scoring
from tessera.llm.boosting import fit_trees
from tessera.llm.extraction import extract_text, main_text
from tessera.llm.language import fit_languages, predict_language
from tessera.llm.licenses import scan_licenses
from tessera.llm.mixing import prefix_code
from tessera.llm.packing import best_fit, pack_documents
from tessera.llm.quality import fit_quality, quality_rules, quality_score
from tessera.llm.scoring import score_documents, tokens
from tessera.llm.stats import COUNTS, document_counts
from tessera.llm.warc import archive_pages, members, parse, record

PROSE = "The river ran past the old mill and on to the sea, and no one in the town knew how far it went."


def test_main_text_drops_furniture_and_keeps_short_article_blocks():
    page = (
        "<html><head><title>x</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use "
        f"cookies on this site and we ask you to accept all of them now.</div><article><h1>Mill</h1><p>{PROSE}<p>Of "
        f"it.<br>Yes &amp; no<script>var a='</p>';</script></p></article><div id=comments><p>{PROSE}</p></div>"
        "<aside>More</aside><form><p>Your mail</p></form><footer>&copy; us</footer><p cut"
    )
    assert main_text(page) == f"Mill\n{PROSE}\nOf it. Yes & no"


def test_main_text_without_article_uses_neighbours():
    page = f"<div>Go</div><ul><li><a href=a>One</a></li></ul><div>{PROSE}</div><div>Short one.</div><div>{PROSE}</div>"
    assert main_text(page) == f"{PROSE}\nShort one.\n{PROSE}"


def test_main_text_survives_wrappers_named_like_furniture():
    page = f"<div class='content has-sidebar'><article><p>{PROSE}</p></article><div id=comments><p>{PROSE * 3}</p></div></div>"
    assert main_text(page) == PROSE
    assert main_text(f"<div class='search-results'><div>{PROSE}</div><div class=share>{PROSE[:50]}</div></div>") == PROSE


@pytest.mark.parametrize("text", [
    "Река текла мимо старой мельницы к морю, и никто в городе не знал, как далеко она уходит.",
    "河水流过古老的磨坊，一直流向大海，镇上没有人知道它究竟流到多远的地方。",
])
def test_main_text_in_languages_without_listed_words(text):
    assert main_text(f"<ul><li><a href=a>Один</a></li></ul><div>{text}</div>") == text


@pytest.mark.parametrize("body, text", [
    ("<h1><a href=x>The old mill</a></h1><p>{}</p>", "The old mill\n{}"),
    ("<p>{}</p><p><a href=x>It still turns today</a>.</p><ul><li><a href=y>More mills</a></li></ul>", "{}\nIt still turns today."),
    ("<p data-t=it's>{}</p><p>{}</p><p title=\"a>b\">{}</p>", "{}\n{}\n{}"),
    ("<p>{} <span class='ad'>Buy <span>now</span></span>Yes.</p>", "{} Yes."),
    ("<script>if (a<b && c) x('<p>');</script><p>{}</p><style>p>a{}</style ><p>{}</p>", "{}\n{}"),
    ("<p>{} 1 < 2 <b id=adage>old</b></p>", "{} 1 < 2 old"),
])
def test_main_text_of_articles(body, text):
    assert main_text(f"<html><body><article>{body.replace('{}', PROSE)}</article></body></html>") == text.replace("{}", PROSE)


@pytest.mark.parametrize("piece", [
    "<a title='", '<a b=">"', "<div class=ad>x", "<div></p>", "<", "<!-", "<b class=ad>", "<script", "<p>a", "<a b='\"", "</", "&lt;", "<li><ul>",
])
def test_main_text_of_long_broken_pages_is_fast(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize("page", [None, "", "<p", "<!-- open", "<script>x", "<" * 50_000])
def test_main_text_of_broken_pages_is_defined(page):
    assert isinstance(main_text(page), str)


def test_extract_text_is_never_null(spark):
    rows = spark.createDataFrame([(1, None), (2, "<p>" + PROSE)], "page_id long, html string")
    assert [r.t for r in rows.select(extract_text(F.col("html")).alias("t")).collect()] == ["", PROSE]


def repeated_by_hand(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_document_counts_match_their_definitions():
    rng = np.random.default_rng(1)
    for _ in range(50):
        text = "".join(rng.choice(list("ab#É \n "), 60))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = dict(zip(COUNTS, document_counts(text)))
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == text.count("#") and got["n_repeat_words"] == repeated_by_hand(words)
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
    assert document_counts(None) == (0,) * len(COUNTS)


def test_trees_learn_and_keep_monotone_features():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] + 0.3 * rng.random(3000) > 0.5)).astype(float)
    model = fit_trees(x[:2000], y[:2000], {0: 1})
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.7), np.full(200, 0.5)])
    assert (np.diff(model.score(grid)) >= -1e-12).all()
    assert 0 < fit_trees(np.zeros((0, 3)), np.zeros(0)).score(x[:1])[0] < 1


def corpus(spark):
    """Invented documents: prose, symbol junk, and odd rows."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(240):
        words = rng.choice(PROSE.split(), 80)
        rows.append((i, " ".join(f"{w}###" if i % 2 else w for w in words), 0 if i % 2 else 1))
    rows += [(900, None, None), (901, "", 1), (None, "no id here", None), (5, "again", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("row", F.lit("clash"))


def test_quality_model_and_rules(spark):
    docs = corpus(spark)
    model = fit_quality(docs, docs.select("doc_id", "quality"), monotone=True)
    rules = quality_rules(F.col("text"), model)
    rows = docs.select("doc_id", quality_score(F.col("text"), model).alias("s"), rules.alias("r")).collect()
    assert len(rows) == 244 and all(0 <= r.s <= 1 for r in rows)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].r.kept and not by_id[3].r.kept and by_id[900].r.base_failed and not by_id[901].r.kept
    untrained = fit_quality(docs.limit(0), docs.select("doc_id", "quality").limit(0))
    assert docs.select(quality_score(F.col("text"), untrained)).count() == 244


def test_languages(spark):
    texts = {"en": "the house of the man and a dog", "fr": "la maison de la femme et un chien", "de": "das haus und der hund"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate([*texts] * 10)]
    model = fit_languages(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    odd = [("the dogs",), ("la maisonette",), ("hundhaus",), (None,), ("12 - 3",), ("",), ("\u00bd \u00b2",)]
    got = spark.createDataFrame(odd, "text string").select(predict_language(F.col("text"), model).alias("p")).collect()
    assert [r.p.lang_pred for r in got] == ["en", "fr", "de", "und", "und", "und", "und"]
    assert all(0 <= r.p.score <= 1 for r in got)


def test_languages_keep_the_words_of_rare_ones(spark):
    """Invented words: 400 frequent ones of a common language and one short text of a rare one."""
    common = " ".join(f"{a}{b}{c}" for a in "bdfgklmprt" for b in ("an", "er", "il", "os") for c in "bdfgklmprt")
    rows = [*((i, common, "aa") for i in range(20)), (99, "zuvo wyxu quzy", "zz")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), vocabulary=100)
    assert model.languages == ["aa", "zz"] and {"zuvo", "wyxu", "quzy"} < set(model.words) and 50 < len(model.words) < 160
    got = spark.createDataFrame([("wyxu zuvo",)], "text string").select(predict_language(F.col("text"), model).alias("p")).first()
    assert got.p.lang_pred == "zz"


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = corpus(spark).union(spark.createDataFrame([(777, "a\x1cb Ça va " * 300, 0, "x")], "a long, b string, c int, d string"))
    rows = pack_documents(spark, docs, path, capacity=256, merge=20).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in {777: "a\x1cb Ça va " * 300, 900: "", 2: docs.filter("doc_id = 2").first().text}.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 256].tobytes()) for i in range(0, len(ids), 256)]
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    central = len(best_fit(rows.length.to_numpy(), 256)[2])
    assert rows.sequence_id.nunique() <= 1.03 * central + 1
    assert pack_documents(spark, docs.limit(0), path).count() == 0


def test_scoring_counts_and_probabilities(spark):
    docs = corpus(spark)
    rows = score_documents(spark, docs, F.col("doc_id") % 3 != 0, frequent=7).toPandas()
    train = docs.filter("doc_id % 3 != 0").toPandas().text
    counts = pd.Series([w for t in train for w in tokens(t)]).value_counts()
    total, distinct = counts.sum() + len(train), len(counts) + 1
    own = docs.toPandas().set_index("doc_id").text
    for row in rows[rows.doc_id.isin([2, 3, 900])].itertuples():
        c = [*(counts.get(w, 0) for w in tokens(own[row.doc_id])), len(train)]
        assert row.n_tokens == len(c) and row.n_known == sum(n > 0 for n in c) and row.train_tokens == total
        assert row.base_score == pytest.approx(sum(np.log10((n + 1) / (total + distinct + 1)) for n in c))
    assert (rows.score <= 0).all() and np.isfinite(rows.score).all()
    prose = rows[rows.doc_id.isin(range(0, 240, 6))]
    assert prose.score.sum() > 1.2 * prose.base_score.sum()
    assert len(score_documents(spark, docs, F.lit(False)).collect()) == 244


def test_scoring_profits_from_groups_of_documents(spark):
    """Two invented languages of 300 words each: knowing them gains about one bit a word."""
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(f"{'uv'[i % 2]}{n}" for n in rng.integers(300, size=40)), "uv"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, "u1 v1 u2", None), (201, None, "u")], "doc_id long, text string, name string")
    train = F.col("doc_id") % 5 != 0
    plain = score_documents(spark, docs, train).toPandas().set_index("doc_id").score
    grouped = score_documents(spark, docs, train, F.col("name")).toPandas().set_index("doc_id").score
    held_out = range(0, 200, 5)
    assert (grouped[held_out] - plain[held_out]).mean() > 0.6 * 40 * np.log10(2)
    assert len(grouped) == 202 and np.isfinite(grouped).all()
    one = score_documents(spark, docs, train, F.col("name"), most_groups=1)
    assert one.filter("score > 0 OR score IS NULL").count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "u", "é"), (1, "u\r\nx: y", "same"), (2, None, "same"), (4, "u", None), (5, "u", ""), (None, "u", "same")]
    rows = archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    assert got[1] == (4, "response", None) and got[2] == (4, "revisit", 1) and got[3] == (2, "response", None)
    assert got[4] == (0, "response", None) and got[5] == (0, "revisit", 4) and len(rows) == 6


def test_archive_reader_rejects_damage():
    import io

    member = record(1, "u", b"payload", None)
    data = next(members(io.BytesIO(member)))
    assert parse(data)[1] == b"payload"
    with pytest.raises(ValueError):
        parse(data.replace(b"payload\r\n", b"pAyload\r\n"))
    with pytest.raises(ValueError):
        list(members(io.BytesIO(member[:-4])))


def test_license_scan(spark):
    texts = [
        "Some words. Released under the MIT License.", "a licensed under CC BY-NC 4.0", None, "", "the mit, license",
        "Redistribution and use in source and extra binary forms, with or without modification, are permitted provided "
        "that the following conditions are met", "of the and or the license",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    got = {r.doc_id: r for r in scan_licenses(spark, docs).collect()}
    assert [got[i].labels for i in range(7)] == ["mit", "cc-by-nc", "", "", "mit", "bsd", ""]
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (7, 1, 5, 5)
    assert got[2].n_words == 0 and got[1].base_labels == "" and got[1].score == 1.0 and got[6].score == 0.0


def test_license_phrases_of_long_texts(spark):
    """An invented text of nothing but a phrase: every place counts, in time that grows with the text."""
    from tessera.llm.licenses import phrase_places, words_of

    places = phrase_places(words_of("so mit license " * 60_000))
    assert [p for p, _ in places] == list(range(1, 180_000, 3))


def test_scoring_reads_words_in_order(spark):
    """Invented texts that count through 40 words in a fixed order, and the same words shuffled."""
    rng = np.random.default_rng(9)
    ring = [f"{a}{b}" for a in "bdfgklmp" for b in ("an", "er", "il", "os", "ut")]
    rows = [(i, " ".join(ring[(i + k) % 40] for k in range(60))) for i in range(200)]
    rows += [(1000 + i, " ".join(rng.permutation(text.split()))) for i, text in rows[::5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = score_documents(spark, docs, F.expr("doc_id < 1000 AND doc_id % 5 != 0")).toPandas().set_index("doc_id").score
    held_out = np.arange(0, 200, 5)
    assert (score[held_out].to_numpy() - score[1000 + held_out].to_numpy()).min() > 20


def test_scoring_weights_learn_from_every_text(spark, monkeypatch):
    """600 invented texts: each yes/no decision of their words teaches the weights once."""
    words, rng = [b"ba", b"do", b"fi", b"gu"], np.random.default_rng(10)
    rows = [(" ".join(w.decode() for w in rng.choice(words, 12)), 0) for _ in range(600)]
    code, seen = prefix_code(np.array([4, 3, 2, 1]), 0, np.zeros(256)), []

    def kept(*args, read=scoring.read_half, **options):
        table, trust = read(*args, **options)
        seen.append(trust.seen.sum())
        return table, trust

    monkeypatch.setattr(scoring, "read_half", kept)
    scoring.learn_mixer(spark, spark.createDataFrame(rows, "text string, group int"), words, code, 1 << 16)
    assert seen[-1] == sum(code.size[words.index(w)] for text, _ in rows for w in tokens(text))


def test_scoring_hands_python_few_texts_at_once(spark, monkeypatch):
    """Invented one-word texts; a worker holds every text of a batch in several forms."""

    def checked(batches):
        for batch in batches:
            assert len(batch) <= 1000
            yield batch

    monkeypatch.setattr(scoring, "slices", checked)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "concat('w', id % 7) AS text")
    assert score_documents(spark, docs, F.lit(True)).count() == 3000
