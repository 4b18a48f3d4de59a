"""Near-duplicate join on word shingles by chosen paths.

Every text becomes a set of hashed shingles and a MinHash sketch of it.  Each
run splits the sets on sampled sketch tokens that the members of a bucket
share: a bucket above a size limit is split on one more token, up to a depth.
What is left is compared within its bucket, in blocks of bounded size.  One
run finds a pair of the wanted similarity with a known chance, which sets the
number of runs for the target recall.  Sketches settle the clear pairs; pairs
near the wanted similarity are then compared on their whole shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.licenses import words_of
from tessera.llm.tables import exact_id, small_batches
from tessera.session import workspace

SKETCH = 256
START, DEPTH = 2, 4  # tokens on a path at its start and at most
MARGIN = 0.1  # sketches decide beyond this distance, four standard errors
BLOCK = ["run", "bucket", "low", "high"]
MEMBER = "run int, bucket long, low long, high long, node long, cell long, copies long, tokens binary, buckets array<long>"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter
    text is one shingle, a text without words has none."""
    found = words_of(text)
    if not found:
        return np.zeros(0, dtype=np.uint64)
    codes = np.fromiter(map(crc32, found), dtype=np.uint64, count=len(found))
    width = min(words, len(codes))
    total = np.full(len(codes) - width + 1, width, dtype=np.uint64)
    for at in range(width):
        total = (total ^ codes[at : len(codes) - width + 1 + at]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH`` MinHash values of 16 bits; the equal share of two sketches
    estimates the sets' Jaccard similarity (standard error 0.025 at 0.8)."""
    rng = np.random.default_rng(7)
    scale = (rng.integers(0, 1 << 32, (SKETCH, 1), dtype=np.uint32) | np.uint32(1))
    offset = rng.integers(0, 1 << 32, (SKETCH, 1), dtype=np.uint32)
    low = np.full(SKETCH, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (short[at : at + 2048] * scale + offset).min(axis=1), out=low)
    return low.astype(np.uint16)


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair of ``similarity`` was together at least once
    with probability ``recall``, even where every bucket was split to the end."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def paths(tokens: np.ndarray, runs: int) -> list[list[int]]:
    """Per run, the bucket number after ``START`` to ``DEPTH`` sampled tokens."""
    picks = np.random.default_rng(11).permuted(np.tile(np.arange(SKETCH), (runs, 1)), axis=1)[:, :DEPTH]
    return [
        [int.from_bytes(hashlib.blake2b(tokens[pick[:d]].tobytes(), digest_size=8).digest(), "little", signed=True)
         for d in range(START, DEPTH + 1)]
        for pick in picks
    ]


def node_of(shingles: np.ndarray) -> int:
    """Number of a shingle set; texts with equal sets are copies and share it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def roots(node: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The smallest node that the pairs in the matrix ``near`` connect each node to."""
    root = node.copy()
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


def shared_shingles(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Matrix of the number of shingles that each two different sets share."""
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = found > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[a:b], column[a:b] - first] = 1
        total += part @ part.T
    return total


def confirm(node: np.ndarray, unsure: np.ndarray, shingles: list[bytes], similarity: float) -> np.ndarray:
    """The pairs in the matrix ``unsure`` whose whole sets are similar enough."""
    near, group = np.zeros_like(unsure), roots(node, unsure)
    for root in np.unique(group[unsure.any(axis=1)]):
        at = np.flatnonzero(group == root)
        sets = [np.frombuffer(shingles[i], dtype=np.uint32) for i in at]
        size, both = np.array([len(s) for s in sets]), shared_shingles(sets)
        near[np.ix_(at, at)] = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
    return near & unsure


def link_block(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within one block: (node, root, links) for every node that has any.

    ``root`` is the smallest node that the block's links connect it to.  A
    pair that already shared a bucket in an earlier run is not counted again.
    Rows without ``shingles`` get the links that sketches settle, and ``open``
    marks the nodes of unsettled pairs, which keep their columns; rows with
    ``shingles`` get the links of these pairs.
    """
    rows = rows.reset_index(drop=True)
    tokens = np.frombuffer(b"".join(rows.tokens), dtype=np.uint16).reshape(len(rows), SKETCH)
    buckets = np.array(rows.buckets.tolist(), dtype=np.int64).reshape(len(rows), -1)
    node, copies, cell = rows.node.to_numpy(), rows.copies.to_numpy(), rows.cell.to_numpy()
    run, cross = int(rows.run[0]), rows.low[0] != rows.high[0]
    share = np.zeros((len(rows), len(rows)), dtype=np.int16)
    for at in range(len(rows)):
        share[at] = (tokens == tokens[at]).sum(axis=1)
        share[at, ((buckets[:, :run] == buckets[at, :run]) & (buckets[at, :run] != 0)).any(axis=1)] = 0
        share[at, at] = 0
    if cross:
        share[cell[:, None] == cell[None, :]] = 0
    near = share >= min(similarity + MARGIN, 1) * SKETCH
    unsure = (share >= max(similarity - MARGIN, 1 / SKETCH) * SKETCH) & ~near
    if "shingles" in rows:
        near, unsure = confirm(node, unsure, rows.shingles.tolist(), similarity), np.zeros_like(unsure)
    linked, opened = near.any(axis=1), unsure.any(axis=1)
    out = rows.drop(columns="shingles", errors="ignore").assign(root=roots(node, near), links=near @ copies, open=opened)
    for name in ("tokens", "buckets"):
        out[name] = out[name].where(opened, None)
    return out[linked | opened]


def compare_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """Apply ``link_block`` to every block of every bucket."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            at = held[BLOCK].to_numpy()
            cuts = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1).tolist()]
            found = [link_block(held.iloc[a:b], similarity) for a, b in zip(cuts, cuts[1:])]
            held = held.iloc[cuts[-1] :]  # the last block may go on in the next batch
            if found:
                yield pd.concat(found, ignore_index=True)
        if held is not None and len(held):
            yield link_block(held, similarity)

    return members.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInPandas(
        compare, f"{MEMBER}, root long, links long, open boolean"
    )


def row_key() -> Column:
    """Key that finds a document again: its doc_id, or a hash of its text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def whole_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the wanted (node, key) rows, read from the texts again."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch.text]
            same = [len(s) > 0 and node_of(s) == node for s, node in zip(sets, batch.node)]
            yield pd.DataFrame({
                "node": batch.node[same],
                "shingles": [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s, ok in zip(sets, same) if ok],
            })

    found = documents.select(row_key().alias("key"), "text").join(wanted, "key").select("node", "text")
    return found.mapInPandas(read, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))


def connect(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """(node, label): the smallest node of each node's connected component.

    Labels spread over the edges and jump to their label's label; every round
    is written to ``folder``, so that a lost executor never repeats them.
    """
    both = edges.select("node", "root").union(edges.select(F.col("root").alias("node"), F.col("node").alias("root"))).distinct()
    both.write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    labels, step = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("label")), 0
    while True:
        labels.write.parquet(f"{folder}/labels={step}")
        labels = spark.read.parquet(f"{folder}/labels={step}").select("node", "label")
        near = both.join(labels.withColumnRenamed("node", "root"), "root").groupBy("node").agg(F.min("label").alias("near"))
        spread = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = spread.join(jump, "next").select("node", "label", F.least("next", "far").alias("to"))
        moved.write.parquet(f"{folder}/moved={step}")
        moved = spark.read.parquet(f"{folder}/moved={step}")
        if not moved.filter(F.col("to") < F.col("label")).take(1):
            return labels
        labels, step = moved.select("node", F.col("to").alias("label")), step + 1


def similar_documents(
    spark: SparkSession,
    documents: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
    bucket_limit: int = 64,
    block: int = 512,
) -> DataFrame:
    """(doc_id, class_id, n_links) of every document row.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``; texts under ``words`` words link only to equal ones,
    and null or word-free texts to none.  ``class_id`` is the smallest doc_id
    of all documents that links connect.  ``n_links`` counts the linked rows:
    copies are counted, never paired up.  Large groups of different near
    copies are compared in blocks of ``block``, all of them.
    """
    folder, runs = workspace(spark, "similar_documents"), runs_for(similarity, recall)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, sketches, chosen = [], [], []
            for text in batch.text:
                found = shingle_set(text, words)
                tokens = sketch(found) if len(found) else None
                nodes.append(None if tokens is None else node_of(found))
                sketches.append(None if tokens is None else tokens.tobytes())
                chosen.append(None if tokens is None else paths(tokens, runs))
            # nullable integers: a missing node must not turn the others into rounded floats
            yield batch[["doc_id", "key"]].assign(node=pd.array(nodes, dtype="Int64"), tokens=sketches, paths=chosen)

    found = documents.select(exact_id().alias("doc_id"), row_key().alias("key"), "text").mapInPandas(
        read, "doc_id string, key long, node long, tokens binary, paths array<array<long>>"
    )
    with small_batches(spark):
        found.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    rows = sets.select("doc_id", "node")
    nodes = sets.filter("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("key"), F.first("tokens").alias("tokens"), F.first("paths").alias("paths")
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # one more token for the members of every bucket above the limit
    open_rows = nodes.select("node", F.posexplode("paths").alias("run", "path"))
    settled = None
    for depth in range(DEPTH - START + 1):
        at = open_rows.withColumn("bucket", F.col("path")[depth])
        sizes = at.groupBy("run", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
        at = at.join(sizes, ["run", "bucket"])
        last = depth == DEPTH - START
        done = (at if last else at.filter(F.col("size") <= bucket_limit)).select("node", "run", "bucket", "size")
        settled = done if settled is None else settled.union(done)
        open_rows = at.filter(F.col("size") > bucket_limit).select("node", "run", "path")
    settled = settled.groupBy("node").agg(F.collect_list(F.struct("run", "bucket", "size")).alias("found"))
    by_run = F.map_from_entries(F.transform("found", lambda x: F.struct(x["run"], x["bucket"])))
    cells = F.ceil(F.col("f.size") / block)
    members = (
        settled.withColumn("by_run", by_run)
        .withColumn("buckets", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("by_run")[r], F.lit(0))))
        .join(nodes.select("node", "copies", "tokens"), "node")
        .select("node", "copies", "tokens", "buckets", F.explode("found").alias("f"))
        .withColumn("cell", F.pmod(F.xxhash64("node"), cells))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), cells - 1)))
        .select(
            "node", "copies", "tokens", "buckets", "cell", F.col("f.run").alias("run"), F.col("f.bucket").alias("bucket"),
            F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"),
        )
    )
    with small_batches(spark):
        compare_buckets(members, similarity).write.parquet(f"{folder}/settled")
    links = spark.read.parquet(f"{folder}/settled")
    unsettled = links.filter("open").drop("root", "links", "open")
    wanted = nodes.select("node", "key").join(unsettled.select("node").distinct(), "node")
    rest = compare_buckets(unsettled.join(whole_sets(documents, wanted, words), "node"), similarity)
    with small_batches(spark):
        rest.write.parquet(f"{folder}/confirmed")
    links = links.union(spark.read.parquet(f"{folder}/confirmed")).filter("links > 0").select("node", "root", "links")
    labels = connect(spark, links.filter("node != root").select("node", "root"), folder)
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        nodes.select("node", "copies").join(linked, "node", "left").join(labels, "node", "left")
        .select(
            "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("label", "node").alias("label"),
        )
    )
    own = rows.join(groups, "node", "left")
    first = own.filter("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return own.join(first, "label", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
