"""Find benchmark items inside documents with DataFrame functions only.

Items are partitioned by size.  A partition sets how many MinHash seeds its
items get: each seed names the item's shingle with the smallest hash, and a
document that contains a share ``t`` of the item holds each of them with
probability ``t``.  So the search doesn't depend on the document's length,
which plain Jaccard estimates do.  Found pairs are checked on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shingles(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` words, in order; null for shorter or null texts."""
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    hashed = F.transform(
        F.filter(F.array(tokens), lambda t: F.size(t) >= words),
        lambda t: F.transform(F.sequence(F.lit(1), F.size(t) - words + 1), lambda i: F.xxhash64(F.slice(t, i, words))),
    )
    return F.get(hashed, F.lit(0))


def smallest(hashes: Column, seeds: Column) -> Column:
    """For each seed, the shingle whose seeded hash is smallest."""
    return F.transform(
        F.sequence(F.lit(1), seeds),
        lambda seed: F.array_min(F.transform(hashes, lambda h: F.struct(F.xxhash64(h, seed).alias("m"), h.alias("h"))))["h"],
    )


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8, seeds: int = 8
) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least the share
    ``containment`` of the item's distinct ``words``-word shingles.

    Items of up to ``2 * seeds`` shingles are looked up by all of them, larger
    size classes by ``seeds`` and one more per doubling; at 0.8 eight seeds
    miss a pair once in 400,000.  Items and documents under ``words`` words
    have no shingle and never match.  Repeated rows give repeated pairs once.
    """
    items = (
        benchmark.select("item_id", F.array_distinct(shingles(F.col("text"), words)).alias("item"))
        .filter(F.size("item") > 0).distinct()
    )
    size_class = F.floor(F.log2(F.size("item")))
    looked_up = items.select(
        "item_id", "item",
        F.explode(
            F.when(F.size("item") <= 2 * seeds, F.col("item"))
            .otherwise(F.array_distinct(smallest(F.col("item"), (seeds + size_class).cast("int"))))
        ).alias("h"),
    )
    # first pass: documents that hold one of an item's looked-up shingles
    key = F.xxhash64(F.col("doc_id").cast("string"), "text")
    candidates = (
        documents.select(key.alias("key"), F.explode(F.array_distinct(shingles(F.col("text"), words))).alias("h"))
        .join(looked_up.select("h", "item_id", "item"), "h")
        .groupBy("key").agg(F.collect_set(F.struct("item_id", "item")).alias("found"))
    )
    # second pass: their whole shingle sets against the items found, and no others
    checked = (
        documents.select("doc_id", key.alias("key"), "text").join(candidates, "key")
        .select("doc_id", shingles(F.col("text"), words).alias("all"), "found")
        .select("doc_id", "all", F.explode("found").alias("f"))
        .withColumn("share", F.size(F.array_intersect("all", "f.item")) / F.size("f.item"))
        .filter(F.col("share") >= containment)
    )
    return checked.groupBy("doc_id", F.col("f.item_id").alias("item_id")).agg(F.max("share").alias("containment"))
