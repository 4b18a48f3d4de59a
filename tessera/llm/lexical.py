"""Rank documents for text queries by rare shared terms.

Every task indexes its documents piece by piece.  Documents are grouped around
similar ones, so that each term's posting list falls into blocks of similar
documents.  A block is summarised by the largest weight of every term in it,
which bounds the score of all its documents.  A query visits only posting lists
that can still lift a document into its best results, and in them only blocks
whose bound is high enough; these are scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.licenses import words_of
from tessera.llm.negatives import Best
from tessera.session import workspace


@dataclass
class Queries:
    """``terms`` maps a term to its number; ``items`` holds each query's distinct term numbers."""

    ids: np.ndarray
    terms: dict[bytes, int]
    items: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Queries:
        words = [list(dict.fromkeys(words_of(text))) for text in texts]
        terms = {w: at for at, w in enumerate(dict.fromkeys(w for own in words for w in own))}
        return cls(np.array(ids, dtype=np.int64), terms, [np.array([terms[w] for w in own], dtype=np.int64) for own in words])


@dataclass
class Statistics:
    """Of all documents with a term: their number, their terms, and the documents that hold each query term."""

    documents: int
    length: int
    held_by: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.held_by + 1))).astype(np.int64)


def term_statistics(documents: DataFrame, queries: Queries) -> Statistics:
    """Count in Spark; every task sends one number per query term that it met."""
    terms = queries.terms

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.text:
                words = words_of(text)
                if words:
                    found[-1] += 1
                    found[-2] += len(words)
                    found.update(map(terms.get, terms.keys() & set(words)))
        yield pd.DataFrame({"term": list(found), "n": list(found.values())}, dtype="int64")

    rows = documents.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = {r.term: r.n for r in rows}
    return Statistics(total.get(-1, 0), total.get(-2, 0), np.array([total.get(t, 0) for t in range(len(terms))], dtype=np.int64))


def document_weights(texts: list[str], queries: Queries, stats: Statistics) -> np.ndarray:
    """Share of every query term (column) in the score of every document (row), as exact whole numbers."""
    out = np.zeros((len(texts), len(queries.terms)))
    weights = stats.weights()
    for row, text in enumerate(texts):
        words = words_of(text)
        found = Counter(map(queries.terms.get, words))
        found.pop(None, None)
        if found:
            at, tf = np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))
            size = 10 + 90 * len(words) * stats.documents // stats.length
            out[row, at] = weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * size))
    return out


def similar_order(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by their group, and the groups: each row joins the most similar of some evenly spread rows."""
    pivots = weights[:: max(1, int(len(weights) ** 0.5))].astype(np.float32)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True) + 1
    group = (weights.astype(np.float32) @ pivots.T).argmax(axis=1)
    order = np.argsort(group, kind="stable")
    return order, group[order]


def search_piece(weights: np.ndarray, ids: np.ndarray, queries: Queries, best: Best) -> None:
    """Offer ``best`` every document that may belong to a query's results."""
    order, group = similar_order(weights)
    weights, ids = weights[order], ids[order]
    peaks = weights.max(axis=0)
    visits: dict[int, list[int]] = {}  # posting list to the queries that must visit it
    for query, terms in enumerate(queries.items):
        terms = terms[peaks[terms] > 0]
        if len(terms):
            terms = terms[np.argsort(peaks[terms], kind="stable")]
            # documents that hold only the weakest lists' terms can't reach the bar
            for term in terms[np.cumsum(peaks[terms]) >= best.bar[query]].tolist():
                visits.setdefault(term, []).append(query)
    found = []
    for term, asking in visits.items():
        rows = np.flatnonzero(weights[:, term])
        columns = np.unique(np.concatenate([queries.items[q] for q in asking]))
        asked = np.zeros((len(columns), len(asking)))
        for place, query in enumerate(asking):
            asked[np.searchsorted(columns, queries.items[query]), place] = 1
        held = weights[np.ix_(rows, columns)]
        starts = np.flatnonzero(np.diff(group[rows], prepend=-1))
        bounds = np.maximum.reduceat(held, starts, axis=0) @ asked
        is_open = bounds >= best.bar[asking]
        sizes = np.diff(starts, append=len(rows))
        some = np.repeat(is_open.any(axis=1), sizes)
        if some.any():
            score = held[some] @ asked
            row, place = np.nonzero(np.repeat(is_open, sizes, axis=0)[some] & (score >= best.bar[asking]))
            found.append((np.array(asking)[place], score[row, place].astype(np.int64), ids[rows[some][row]]))
    if found:
        best.offer(*(np.concatenate(part) for part in zip(*found)))


def rank_documents(
    spark: SparkSession, documents: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 100_000, piece: int = 512
) -> DataFrame:
    """The ``k`` best documents (doc_id, text) of every query (item_id, text): ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits (all characters beyond ASCII count),
    A-Z lower-cased.  A shared term adds more the rarer it is, the more often
    the document holds it and the shorter the document is.  Only scores above
    0 count; equal ones are ranked by ascending doc_id.

    Queries are taken in blocks of about ``block_chars`` characters.  Null and
    term-free texts match nothing.  Of queries that share an item_id, the
    smallest text counts; rows without an item_id are left out.  Documents
    without a doc_id count in the statistics but can't be ranked.  Rows that
    repeat a doc_id and its score are ranked once.
    """
    folder = workspace(spark, "rank_documents")
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("text IS NOT NULL")
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect()
        queries = Queries.of([r.item_id for r in rows], [r.text for r in rows])
        shared = spark.sparkContext.broadcast((queries, term_statistics(texts, queries)))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            queries, stats = shared.value
            best = Best(np.ones(len(queries.ids), dtype=np.int64), k)
            most, rows = max(1, min(piece, 4_000_000 // (len(queries.terms) + 1))), 16
            for batch in batches:
                at = 0 if queries.terms else len(batch)
                while at < len(batch):
                    some = batch.iloc[at : at + rows]
                    search_piece(document_weights(some.text.tolist(), queries, stats), some.doc_id.to_numpy(np.int64), queries, best)
                    at, rows = at + rows, min(2 * rows, most)  # small pieces first: they raise the bar cheaply
            yield pd.DataFrame({"item_id": queries.ids[best.query], "score": best.score, "doc_id": best.ids})

        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        (
            texts.filter("doc_id IS NOT NULL").mapInPandas(search, "item_id long, score long, doc_id long")
            .withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score").distinct()
            .write.parquet(f"{folder}/part={part}")
        )
    return spark.read.parquet(folder).drop("part")
