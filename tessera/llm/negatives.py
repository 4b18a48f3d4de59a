"""Mine hard negatives: near vectors of other labels, but not too near.

Vectors are cut into segments, and each segment keeps its mean and deviation.
The products of two vectors' means, plus or minus the products of their
deviations, bound their inner product.  A tile of anchors and rows is filtered
with long segments first, then with short ones, and only what is left is scored
exactly.  The best rows found so far raise the bar for the tiles that follow.

Anchors are taken in blocks of bounded size.  Each block travels to all tasks
and is held against the whole table, so no row is ever copied or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import workspace

#: Segment lengths of the summaries, the coarsest first.
SEGMENTS = (16, 4)
LOWEST = np.iinfo(np.int64).min


@dataclass
class Vectors:
    """Whole-number vectors with their segment summaries, one (means, deviations) per entry of ``SEGMENTS``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    def part(self, at: slice) -> Vectors:
        return Vectors(self.ids[at], self.labels[at], self.values[at], [(m[at], d[at]) for m, d in self.summaries])


def summarise(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment, both times the root of its length,
    so that plain products of them add up to parts of an inner product."""
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % width)))
    padded = padded.reshape(len(values), padded.shape[1] // width, width)
    mean = padded.mean(axis=2)
    return mean * width**0.5, np.sqrt(((padded - mean[:, :, None]) ** 2).sum(axis=2))


def vectors(rows: pd.DataFrame, scale: int) -> Vectors:
    """Vectors of ``rows`` (id, label, vector); every component x becomes floor(scale * x)."""
    values = np.floor(np.stack(rows.vector.tolist()).astype(np.float64) * scale) if len(rows) else np.zeros((0, 1))
    ids, labels = rows.id.to_numpy(np.int64), rows.label.to_numpy(np.int64)
    return Vectors(ids, labels, values, [summarise(values, width) for width in SEGMENTS])


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; floats are used where they hold every partial sum exactly."""
    most = np.sqrt((anchors**2).sum(axis=1).max() * (rows**2).sum(axis=1).max())
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
    return anchors.astype(kind) @ rows.astype(kind).T


def scored_pairs(
    anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs with equal (or different) labels whose score is in ``low`` to ``high``."""
    a, r = np.flatnonzero(low <= high), np.arange(len(rows.ids))
    for (means, spreads), (row_means, row_spreads) in zip(anchors.summaries, rows.summaries):
        if len(a) and len(r):
            middle, spread = means[a] @ row_means[r].T, spreads[a] @ row_spreads[r].T
            slack = 1e-9 * (np.abs(middle).max() + spread.max()) + 1e-6  # rounding never drops a pair
            is_open = (middle + spread >= low[a, None] - slack) & (middle - spread <= high[a, None] + slack)
            a, r = a[is_open.any(axis=1)], r[is_open.any(axis=0)]
    if not len(a) or not len(r):
        return (np.zeros(0, np.int64),) * 3
    score = exact_scores(anchors.values[a], rows.values[r])
    wanted = (score >= low[a, None]) & (score <= high[a, None])
    wanted &= (anchors.labels[a, None] == rows.labels[None, r]) == same_label
    i, j = np.nonzero(wanted)
    return a[i], r[j], score[i, j].astype(np.int64)


class Best:
    """The ``k`` best entries of every query so far: highest score first, then
    smallest id.  An entry offered twice counts once.  ``bar`` holds the score
    that a query's next entry must reach."""

    def __init__(self, bar: np.ndarray, k: int):
        self.bar, self.k = bar.copy(), k
        self.query = self.score = self.ids = np.zeros(0, dtype=np.int64)

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        query, score, ids = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        query, score, ids = query[new], score[new], ids[new]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.bar[query[last]] = np.maximum(self.bar[query[last]], score[last])
        self.query, self.score, self.ids = (part[place < self.k] for part in (query, score, ids))


def best_positives(anchors: Vectors, tiles: Iterator[Vectors], k: int) -> pd.DataFrame:
    """(anchor, score, id) of the ``k`` best rows with each anchor's label."""
    best = Best(np.full(len(anchors.ids), LOWEST), k)
    high = np.full(len(anchors.ids), np.iinfo(np.int64).max)
    for tile in tiles:
        a, r, score = scored_pairs(anchors, tile, best.bar, high, True)
        other = anchors.ids[a] != tile.ids[r]
        best.offer(a[other], score[other], tile.ids[r[other]])
    return pd.DataFrame({"query": best.query, "score": best.score, "id": best.ids})


def best_negatives(
    anchors: Vectors, tiles: Iterator[Vectors], owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> pd.DataFrame:
    """(query, score, id) of the ``k`` best rows of other labels for queries
    that each belong to the anchor ``owner`` and accept scores from ``low`` to ``high``."""
    best = Best(low, k)
    turn = np.arange(len(owner)) - np.searchsorted(owner, owner)  # the anchor's first, second, ... query
    for tile in tiles:
        least, most = np.full(len(anchors.ids), np.iinfo(np.int64).max), np.full(len(anchors.ids), LOWEST)
        np.minimum.at(least, owner, best.bar)
        np.maximum.at(most, owner, high)
        a, r, score = scored_pairs(anchors, tile, least, most, False)
        found = []
        for number in range(int(turn.max(initial=-1)) + 1):
            query = np.full(len(anchors.ids), -1)
            query[owner[turn == number]] = np.flatnonzero(turn == number)
            mine = query[a]
            fits = (mine >= 0) & (score >= best.bar[mine]) & (score <= high[mine])
            found.append((mine[fits], score[fits], tile.ids[r[fits]]))
        if found:
            best.offer(*(np.concatenate(part) for part in zip(*found)))
    return pd.DataFrame({"query": best.query, "score": best.score, "id": best.ids})


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers, as long as most vectors are."""
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~broken)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("vector") == (sizes["size"] if sizes else 0))


def top_of(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best distinct (score, id) of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k).distinct()


def mine_negatives(
    spark: SparkSession,
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    block: int = 8192,
    tile: int = 1024,
) -> DataFrame:
    """Hard negatives of the ``rows`` (id, label, vector) where ``anchor`` holds.

    An anchor's positives are the ``positives`` best-scoring other rows with its
    label.  For each of them, the ``negatives`` best rows of other labels are
    returned whose score is ``low`` to ``high`` percent of the positive's.  The
    score is the inner product of the vectors times ``scale``, rounded down by
    component; ties go to the smaller id.  Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector take no part, nor do those with a
    null or non-finite component or with an unusual number of components.  A
    row that repeats id and vector counts once; of anchors that share an id,
    one counts.  An anchor without positives has no result.
    """
    folder = workspace(spark, "mine_negatives")
    rows = usable(rows.select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector",
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ))
    chosen = rows.filter("anchor").select("id", "label", "vector")
    parts = max(1, -(-chosen.count() // block))
    # few large pieces: every task sends the best rows of all anchors of a block
    table = rows.select("id", "label", "vector").coalesce(spark.sparkContext.defaultParallelism)

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[Vectors]:
        for batch in batches:
            held = vectors(batch, scale)
            for at in range(0, len(batch), tile):
                yield held.part(slice(at, at + tile))

    for part in range(parts):
        # a block of about ``block`` anchors, whatever the size of the table
        mine = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        mine = mine.assign(key=[tuple(v) for v in mine.vector]).sort_values(["id", "label", "key"]).drop_duplicates("id")
        shared = spark.sparkContext.broadcast(vectors(mine, scale))

        def find_positives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield best_positives(shared.value, tiles(batches), positives)

        kind = "query int, score long, id long"
        near = top_of(table.mapInPandas(find_positives, kind), ["query"], positives).toPandas()
        near = near.sort_values(["query", "rank"], ignore_index=True)  # at most ``positives`` rows per anchor
        owner, score = near["query"].to_numpy(np.int64), near.score.to_numpy(np.int64)
        bounds = spark.sparkContext.broadcast((owner, -(-low * score // 100), high * score // 100))

        def find_negatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield best_negatives(shared.value, tiles(batches), *bounds.value, negatives)

        near = near.assign(anchor_id=shared.value.ids[owner], query=near.index)[["query", "anchor_id", "id", "score"]]
        pairs = spark.createDataFrame(
            list(near.itertuples(index=False, name=None)), "query int, anchor_id long, positive_id long, positive_score long"
        )
        found = top_of(table.mapInPandas(find_negatives, kind), ["query"], negatives)
        found.join(F.broadcast(pairs), "query").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.parquet(f"{folder}/part={part}")
    return spark.read.parquet(folder).drop("part")
