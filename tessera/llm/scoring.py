"""Score documents with a context-mixing language model learned from the corpus.

Spark counts the words of all training documents, per group of documents (one
language, for instance), for a unigram baseline and to tell the groups apart.
It also counts the bit contexts of the whole texts for the context mixer
(``mixing``).  A document is scored as a member of the group that its frequent
words fit best, times the group's share.  Its words are coded in order, and
their probabilities are refined by what the document has held so far; several
strengths of that memory are averaged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import VALUES, Code, Mixer, Trust, count_bits, levels, portions, prefix_code
from tessera.llm.tables import exact_id, small_batches
from tessera.session import workspace

#: Words that the mixer's own prediction weighs against a document's earlier words.
MEMORY = np.array([50.0, 250.0, 1500.0, 20000.0])
BLOCK = 4096
TAUGHT = -1  # in place of a block's number: what the texts taught about the weights


def tokens(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(documents: DataFrame, groups: int, room: int = 400_000) -> DataFrame:
    """(word, c, own): occurrences in all documents and in each of the
    ``groups`` groups; each task counts before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[Counter] = [Counter() for _ in range(groups)]

        def frames() -> Iterator[pd.DataFrame]:
            for group, words in enumerate(found):
                if words:
                    yield pd.DataFrame({"word": [w.decode() for w in words], "group": group, "c": list(words.values())})
                    words.clear()

        for batch in batches:
            for text, group in zip(batch.text, batch.group):
                found[group].update(tokens(text))
                if sum(map(len, found)) > room:
                    yield from frames()
        yield from frames()

    own = [F.sum(F.when(F.col("group") == group, F.col("c")).otherwise(0)) for group in range(groups)]
    counted = documents.select("text", "group").mapInPandas(count, "word string, group int, c long")
    return counted.groupBy("word").agg(F.sum("c").alias("c"), F.array(*own).alias("own"))


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in small pieces, so that few texts are split into words at once.

    Texts of like length come together: the mixer reads them side by side.
    """
    for batch in batches:
        batch = batch.iloc[np.argsort([len(text or "") for text in batch.text], kind="stable")]
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def numbers_of(known: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """Number of each word, -1 for unknown ones."""
    return np.fromiter(map(known.get, words, repeat(-1)), dtype=np.int64, count=len(words))


def read_half(
    spark: SparkSession, texts: DataFrame, common: list[bytes], code: Code, slots: int,
    trust: Trust, other: np.ndarray | None = None, counting: bool = True,
) -> tuple[np.ndarray, Trust]:
    """Table of the bits of ``texts`` (text, group), and ``trust`` with what they
    teach when predicted from the table of ``other`` texts."""
    shared = spark.sparkContext.broadcast((common, code, other, trust.weights))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, code, other, weights = shared.value
        known = {w: at for at, w in enumerate(common)}
        table = np.zeros(slots * 2 if counting else 0, dtype=np.uint32)
        taught = Trust.start(weights)
        for batch in slices(batches):
            held = [(words, group) for words, group in zip(map(tokens, batch.text), batch.group) if words]
            if held:
                words, groups = [words for words, _ in held], np.array([group for _, group in held])
                numbers = np.concatenate([numbers_of(known, text) for text in words])
                if other is not None:
                    taught.learn(code, other, words, groups, numbers)
                if counting:
                    count_bits(code, words, groups, numbers, table)
        parts = table.reshape(-1, BLOCK)
        full = np.flatnonzero(parts.any(axis=1))
        for at in range(0, len(full), 64):
            chosen = full[at : at + 64]
            # the high bytes, mostly zero, lie together and compress well
            counts = [zlib.compress(parts[b].view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for b in chosen]
            yield pd.DataFrame({"block": chosen, "counts": counts})
        yield pd.DataFrame({"block": [TAUGHT], "counts": [taught.sums().tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        if parts.block.iloc[0] == TAUGHT:
            sums = np.sum([np.frombuffer(part) for part in parts.counts], axis=0)
            return pd.DataFrame({"block": [TAUGHT], "counts": [sums.tobytes()]})
        total = np.zeros(BLOCK, dtype=np.int64)
        for counts in parts.counts:
            planes = np.frombuffer(zlib.decompress(counts), dtype=np.uint8).reshape(4, -1)
            total += np.ascontiguousarray(planes.T).view(np.uint32)[:, 0]
        return pd.DataFrame({"block": parts.block[:1], "counts": [levels(total).tobytes()]})

    table = np.zeros((slots * 2 // BLOCK, BLOCK // 2), dtype=np.uint16)
    kind = "block long, counts binary"
    # every task fills a table of its own, so there are no more tasks than run at once
    done = texts.coalesce(spark.sparkContext.defaultParallelism).mapInPandas(read, kind)
    with small_batches(spark):
        for row in done.groupBy("block").applyInPandas(add, kind).toLocalIterator():
            if row.block == TAUGHT:
                trust = trust.joined(np.frombuffer(row.counts))
            else:
                table[row.block] = np.frombuffer(row.counts, dtype="<u2")
    shared.destroy()
    return table.reshape(-1), trust


def learn_mixer(spark: SparkSession, texts: DataFrame, common: list[bytes], code: Code, slots: int) -> Mixer:
    """Count the bits of all ``texts`` (text, group) in Spark, and learn the weights from all of them.

    Each half of the texts is predicted from the counts of the other half, so that it
    teaches how to treat unseen texts; copies of a text are in the same half.
    ``common`` are the words of the code.
    """
    first, second = texts.filter(F.xxhash64("text") % 2 == 0), texts.filter(F.xxhash64("text") % 2 != 0)
    table, trust = read_half(spark, first, common, code, slots, Trust.start())
    other, trust = read_half(spark, second, common, code, slots, trust, table)
    _, trust = read_half(spark, first, common, code, slots, trust, other, counting=False)
    for at in range(0, len(table), BLOCK):
        both = [VALUES[part[at : at + BLOCK].view(np.uint8)] for part in (table, other)]
        table[at : at + BLOCK] = levels(both[0] + both[1]).view(np.uint16)
    return Mixer(code, table, trust.weights, trust.refined())


def with_own_counts(costs: np.ndarray, own: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Costs after mixing in ``own``, the words' shares in their group.

    ``texts`` holds the place of each word's text's first word.  Several shares
    of the two are tried, and each counts by how well it did earlier in the text.
    """
    other, trust = np.exp(-costs), np.array([0.02, 0.3, 0.8])
    # a word without own counts may be too improbable for exp; its cost is kept as it is
    logs = [np.where(own > 0, np.log(t * own + (1 - t) * other + 1e-300), np.log(1 - t) - costs) for t in trust]
    before = np.stack([np.cumsum(log) - log for log in logs])
    before -= before[:, texts]
    before -= before.max(axis=0)
    best = np.max(logs, axis=0)
    weights = np.exp(before)
    return -best - np.log((weights * np.exp(logs - best)).sum(axis=0) / weights.sum(axis=0))


def document_cost(costs: np.ndarray, ids: np.ndarray, end: float) -> float:
    """Natural-log probability of a document from the costs and ids of its words in order.

    With memory strength k, the i-th word has probability
    (k * mixer + earlier places of the word) / (k + i); the end has k * end / (k + n).
    """
    size = len(ids)
    order = np.argsort(ids, kind="stable")
    sorted_ids = ids[order]
    new = np.concatenate([[True], sorted_ids[1:] != sorted_ids[:-1]]) if size else np.zeros(0, dtype=bool)
    place = np.arange(size)
    earlier = np.empty(size)
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    p = np.exp(-costs) * (1 - end)
    totals = []
    for k in MEMORY:
        # a new word's probability may be too small for exp; its cost is kept as it is
        logs = np.where(earlier > 0, np.log(k * p + np.maximum(earlier, 1)), np.log(k * (1 - end)) - costs)
        totals.append(logs.sum() - np.log(k + place).sum() + np.log(k * end / (k + size)))
    best = max(totals)
    return float(best + np.log(np.exp(np.array(totals) - best).mean()))


@dataclass
class Model:
    """What every task needs.  ``common`` words have ``logs`` (of their counts)
    and ``evidence``: their log probability in each group.  ``prior`` holds the
    groups' shares."""

    mixer: Mixer
    common: list[bytes]
    logs: np.ndarray
    evidence: np.ndarray
    prior: np.ndarray

    def group(self, ids: np.ndarray) -> int:
        """The group that a document with these common words fits best."""
        return int((self.evidence[ids].sum(axis=0, dtype=float) + self.prior).argmax())


def table_slots(size: int, least: int = 1 << 16, most: int = 1 << 24) -> int:
    """Slots for the contexts of ``size`` bytes of text: a power of two."""
    return min(max(1 << int(size).bit_length(), least), most)


def learn_model(spark: SparkSession, texts: DataFrame, words: DataFrame, frequent: int, documents: np.ndarray) -> Model:
    """Model of the training ``texts`` and their counted ``words``; ``documents`` holds the number of each group."""
    top = words.orderBy(F.desc("c"), "word").limit(frequent).toPandas()
    common = [w.encode() for w in top.word]
    own = np.array(top.own.tolist(), dtype=float).reshape(len(top), len(documents))
    sums = [F.coalesce(F.sum(F.col("own")[g]), F.lit(0)) for g in range(len(documents))]
    *totals, size = words.agg(*sums, F.coalesce(F.sum(F.col("c") * (F.octet_length("word") + 1)), F.lit(0))).first()
    letters = np.zeros(256)
    for word, count in zip(common, top.c):
        np.add.at(letters, np.frombuffer(word + b" ", dtype=np.uint8), count)
    share = (top.c.to_numpy(dtype=float) / max(1, sum(totals)))[:, None]
    evidence = np.log((own + share) / (np.array(totals, dtype=float) + 1))
    prior = np.log((documents + 1) / (documents + 1).sum())
    logs = np.log10(top.c.to_numpy() + 1.0)
    code = prefix_code(top.c.to_numpy(), max(0, sum(totals) - int(top.c.sum())), letters)
    return Model(learn_mixer(spark, texts, common, code, table_slots(size)), common, logs, evidence.astype(np.float32), prior)


def score_documents(
    spark: SparkSession,
    documents: DataFrame,
    train: Column,
    group: Column | None = None,
    frequent: int = 100_000,
    most_groups: int = 15,
) -> DataFrame:
    """Score every document row, learning from the rows where ``train`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``; scores are log10 probabilities.  A null text counts as
    empty: its end is its only token.  Counts of the ``frequent`` commonest
    words travel with the model, those of all others are joined.

    ``group`` names a training document's group and is never read when a
    document is scored.  The ``most_groups`` largest groups are learned one by
    one; the others, and documents without a group, form one more.
    """
    folder = workspace(spark, "score_documents")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"),
        (F.lit(None) if group is None else group).cast("string").alias("name"),
    )
    sizes = rows.filter("train AND name IS NOT NULL").groupBy("name").count()
    largest = sizes.orderBy(F.desc("count"), "name").limit(most_groups).collect()
    number = F.coalesce(F.array_position(F.array(*[F.lit(r.name) for r in largest]).cast("array<string>"), F.col("name")), F.lit(0))
    ends = rows.filter("train").count()
    texts = rows.filter("train").select("text", number.cast("int").alias("group"))
    with small_batches(spark):
        count_words(texts, len(largest) + 1).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    end = (ends + 1) / (total + 2)
    members = [r["count"] for r in largest]
    shared = spark.sparkContext.broadcast(learn_model(spark, texts, words, frequent, np.array([ends - sum(members), *members])))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = {w: i for i, w in enumerate(model.common)}
        for batch in slices(batches):
            out = []
            split = [tokens(text) for text in batch.text]
            for start, stop in portions(split):
                part, texts = batch.iloc[start:stop], split[start:stop]
                common = [numbers_of(known, text) for text in texts]
                groups = np.array([model.group(ids[ids >= 0]) for ids in common])
                values = np.array([document_cost(np.zeros(0), np.zeros(0), end)] * len(texts)) + model.prior[groups]
                if len(full := np.flatnonzero([len(text) > 0 for text in texts])):
                    sizes = np.array([len(texts[i]) for i in full])
                    ends, often = sizes.cumsum(), np.concatenate([common[i] for i in full])
                    costs, ids = model.mixer.word_costs([texts[i] for i in full], groups[full], often)
                    own = np.where(often >= 0, np.exp(model.evidence[often, np.repeat(groups[full], sizes)]), 0) if len(known) else 0 * costs
                    costs = with_own_counts(costs, own, np.repeat(ends - sizes, sizes))
                    for i, at, to in zip(full, [0, *ends[:-1]], ends):
                        values[i] = document_cost(costs[at:to], ids[at:to], end) + model.prior[groups[i]]
                for doc_id, text, own, ids, value in zip(part.doc_id, part.text, texts, common, values / np.log(10)):
                    often = ids >= 0
                    out.append((
                        doc_id, len(own) + 1, int(often.sum()), float(model.logs[ids[often]].sum()), value,
                        -value / np.log10(2) / max(1, len((text or "").encode("utf-8", "replace"))),
                        [own[i].decode() for i in np.flatnonzero(~often)],
                    ))
            names = ["doc_id", "n_tokens", "often", "logs", "score", "bits_per_byte", "rare"]
            yield pd.DataFrame(out, columns=names)

    scored = rows.select(exact_id().alias("doc_id"), "text").mapInPandas(
        score, "doc_id string, n_tokens long, often long, logs double, score double, bits_per_byte double, rare array<string>"
    )
    with small_batches(spark):
        scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = (
        scores.select("row", F.explode("rare").alias("word")).join(words, "word")
        .groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("c") + 1.0)).alias("more"))
    )
    zero = F.lit(0)
    return scores.drop("rare").join(rare, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens",
        (F.col("often") + F.coalesce("n", zero) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("logs") + F.coalesce("more", F.lit(0.0)) + F.lit(float(np.log10(ends + 1)))
            - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))
        ).alias("base_score"),
        "score", "bits_per_byte",
    )
