"""Find license notices in documents by diagonal voting against known notices.

A document's rolling word k-grams are joined to the notices' k-grams.  Every
match votes for a diagonal (position in the document minus position in the
notice); neighbouring diagonals are merged, since an inserted or lost word
shifts the rest, and a span counts once it covers enough of its notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import exact_id

#: Phrases that name a license on their own.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wordings of common notices, lower-case words only, with their labels.
NOTICES = [
    ("released under the mit license", "mit"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction", "mit",
    ),
    ("licensed under the apache license version 2 0", "apache"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("licensed under the gnu general public license version 3", "gpl"),
    (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation", "gpl",
    ),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met", "bsd",
    ),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]
#: Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """(word position, label) of every place of a phrase in ``PHRASES``."""
    if b"license" not in words:
        return []
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in PHRASES.items():
        place, counted = 0, 0  # words before the byte ``counted``
        at = line.find(b" %s " % phrase.encode())
        while at >= 0:
            place, counted = place + line.count(b" ", counted, at), at
            found.append((place, label))
            at = line.find(b" %s " % phrase.encode(), at + 1)
    return found


def gram_hashes(ids: np.ndarray, k: int, base: int) -> np.ndarray:
    """Rolling hash of every k-gram of word numbers; 0 where a word has none."""
    if len(ids) < k:
        return np.zeros(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(ids, k)
    return np.where(runs.all(axis=1), runs @ (base ** np.arange(k, dtype=np.int64)), 0)


def scan_licenses(
    spark: SparkSession, documents: DataFrame, k: int = 3, shift: int = 2, coverage: float = 0.75
) -> DataFrame:
    """One row per document: word count, base phrases, labels and the best span.

    ``score`` is 1 where a base phrase stands, else the largest share of a
    notice that a span covers (0 if none reaches ``coverage``).  ``spans``
    lists the verified notices with their first and last word.  A null or
    empty text has no words and no labels; repeated rows stay apart.
    """
    numbers = {w: i + 1 for i, w in enumerate(dict.fromkeys(w.encode() for n, _ in NOTICES for w in n.split()))}
    base = len(numbers) + 1
    notices = []
    for notice, (text, label) in enumerate(NOTICES):
        grams = gram_hashes(np.array([numbers[w.encode()] for w in text.split()], dtype=np.int64), k, base)
        notices += [(int(g), notice, label, at, len(grams)) for at, g in enumerate(grams)]
    templates = spark.createDataFrame(notices, "gram long, notice int, label string, at int, grams int")
    known = sorted({n[0] for n in notices})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = np.array(known, dtype=np.int64)
        for batch in batches:
            out = []
            for row, doc_id, text in zip(batch.row, batch.doc_id, batch.text):
                words = words_of(text)
                places = phrase_places(words)
                ids = np.fromiter(map(numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
                grams = gram_hashes(ids, k, base)
                at = np.flatnonzero(grams)
                at = at[np.isin(grams[at], wanted)]
                starts = [p for p, _ in places]
                out.append((
                    row, doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                    sorted({label for _, label in places}), [{"pos": int(p), "gram": int(grams[p])} for p in at],
                ))
            names = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base", "grams"]
            yield pd.DataFrame(out, columns=names).astype({c: "Int64" for c in ("first_word", "last_word")})

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), exact_id().alias("doc_id"), "text"
    )
    own = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    scanned = rows.mapInPandas(
        scan,
        "row long, doc_id string, n_words long, n_base long, first_word long, last_word long, base array<string>, "
        "grams array<struct<pos: long, gram: long>>",
    )
    votes = (
        scanned.select(*own, F.explode_outer("grams").alias("g"))
        .select(*own, F.col("g.pos").alias("pos"), F.col("g.gram").alias("gram"))
        .join(F.broadcast(templates), "gram", "left")
        .withColumn("diagonal", F.col("pos") - F.col("at"))
        .groupBy(*own, "notice", "label", "grams", "diagonal")
        .agg(F.count("at").alias("votes"), F.min("pos").alias("start"), F.max("pos").alias("end"))
    )
    line = Window.partitionBy("row", "notice").orderBy("diagonal")
    jump = F.col("diagonal") - F.lag("diagonal").over(line) > shift
    spans = (
        votes.withColumn("jump", F.coalesce(jump.cast("int"), F.lit(0)))
        .withColumn("band", F.sum("jump").over(line))
        .groupBy(*own, "notice", "label", "grams", "band")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("grams")))
        .withColumn(
            "span",
            F.when(
                (F.col("share") >= coverage) & (F.col("end") - F.col("start") < 2 * F.col("grams")),
                F.struct("label", (F.col("end") + k - 1).alias("last"), F.col("start").alias("first"), "share"),
            ),
        )
    )
    best = spans.groupBy(*own).agg(F.collect_list("span").alias("spans"))
    return best.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("spans.label"))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0))).alias("score"),
        "spans",
    )
