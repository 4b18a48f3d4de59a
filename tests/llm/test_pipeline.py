"""Every stage of the corpus pipeline on invented documents: what must go goes, all else stays."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

PROSE = "the river ran past the old mill and on to the sea and no one in the town knew how far it went".split()
KIND = "doc_id long, text string, lang string, source string, n_chars long, rules string, guess string, row int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """80 good documents, 40 full of symbols, a near copy, a leak and odd rows; columns named like the stages' own."""
    rng, folder = np.random.default_rng(8), str(tmp_path_factory.mktemp("tables"))
    text = lambda n: " ".join(f"{w}{rng.integers(40)}" if rng.random() < 0.4 else w for w in rng.choice(PROSE, n))
    texts = {i: text(120) for i in range(80)}
    texts |= {100 + i: " ".join(f"{w}### |" for w in text(100).split()) for i in range(40)}
    item = text(30)
    texts |= {200: texts[3] + " end", 201: f"{text(60)} {item} {text(60)}", 300: None, 301: "", 302: "12 34 " * 80}
    rows = [(i, t, "en" if t else None, "s", len(t or ""), "r", "g", 7) for i, t in texts.items()]
    spark.createDataFrame([*rows, (None, text(120), "en", None, None, None, None, None)], KIND).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


GOOD = {*range(80), 200, 201, None}


@pytest.mark.parametrize("stage, gone", [
    ("quality rules", {*range(100, 140), 300, 301, 302}),
    ("language", {300, 301, 302}),
    ("near duplicates", {200}),
    ("benchmark leaks", {201}),
])
def test_filtering_stage_drops_only_its_own(spark, tables, stage, gone):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = dict(pipeline.STAGES)[stage](spark, docs, tables)
    assert kept.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in kept.collect()}
    assert not gone & rows.keys() and GOOD - gone <= rows.keys()
    assert rows[5] == docs.where("doc_id = 5").first()
    assert dict(pipeline.STAGES)[stage](spark, docs.limit(0), tables).count() == 0


def test_whole_pipeline_packs_what_is_left(spark, tables):
    packed = pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == GOOD - {200, 201}
    assert len({r.sequence_id for r in packed}) < len(packed) and all(0 < r.length <= 4096 for r in packed)
