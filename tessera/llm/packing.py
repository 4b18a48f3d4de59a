"""Pack tokenised documents into fixed-length sequences by hierarchical best fit.

Every partition packs its own pieces by best fit, longest first.  Nearly full
bins are final; the underfull ones become items of a next round, in which
several partitions' leftovers meet.  Rounds repeat until one partition is
left or a round merges hardly any bin; only a small row per leftover moves.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import exact_id
from tessera.session import workspace

PIECE = "doc_id string, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Ids of whole texts, encoding each distinct chunk once.

    The vocabulary ignores case, and its pre-tokenizer never joins text across
    white space or beyond the end of a run of letters.  So a text's ids are
    its lower-case chunks' ids in a row.
    """

    LETTERS_END = re.compile(rb"(?<=[a-z])(?=[^a-z\s\x80-\xff])")

    def __init__(self, path: str, room: int = 60_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.room, self.held, self.known = room, 0, {}

    def learn(self, chunks: list[bytes]) -> None:
        """Encode new chunks, many as one text whose ids are cut at the chunks' places."""
        for at in range(0, len(chunks), 100):
            group = chunks[at : at + 100]
            texts = [chunk.decode() for chunk in group]
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            data, places = np.array(found.ids, dtype="<u4").tobytes(), [start for start, _ in found.offsets]
            start = end = 0
            for chunk, text in zip(group, texts):
                end += len(text) + 1
                cut = 4 * bisect_left(places, end, start // 4)
                self.known[chunk] = data[start:cut]
                start = cut
            self.held += 100 * len(group) + end + len(data)

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if self.held > self.room:
            self.known.clear()
            self.held = 0
        split = [self.LETTERS_END.sub(b" ", text.encode().lower()).split() for text in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        for chunks in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype="<u4")


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process; later tasks find its chunks known."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, an end id closing each document."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            out = []
            found = (ids for at in range(0, len(batch), 200) for ids in words.ids(batch.text[at : at + 200].tolist()))
            for doc_id, ids in zip(batch.doc_id, found):
                ids = np.concatenate([ids, end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    out.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(exact_id().alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and each bin's fill; longest items first,
    each into the fullest bin that still has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free space
    free, fills = 0, []  # bit i of free: room[i] has a bin
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        above = free >> length
        if above:
            space = length + (above & -above).bit_length() - 1
            at = room[space].pop()
            if not room[space]:
                free &= ~(1 << space)
        else:
            space, at = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = at, fills[at]
        fills[at] += length
        if space > length:
            room[space - length].append(at)
            free |= 1 << (space - length)
    return bins, offsets, np.array(fills, dtype=np.int64)


def _pack(items: DataFrame, capacity: int, round_no: int, group: int = 500_000) -> DataFrame:
    """Add ``bin`` (unique over all rounds), ``offset`` and the bin's ``fill`` to rows with a ``length``."""
    names = items.columns

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        base = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal base
            rows = pd.concat(held, ignore_index=True)
            bins, offsets, fills = best_fit(rows["length"].to_numpy(np.int64), capacity)
            out = rows.assign(bin=bins + base, offset=offsets, fill=fills[bins])
            base += len(fills)
            held.clear()
            return out[[*names, "bin", "offset", "fill"]]

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= group:
                yield packed()
        if sum(map(len, held)):
            yield packed()

    kind = ", ".join(f"{name} {dtype}" for name, dtype in items.dtypes)
    return items.mapInPandas(pack, f"{kind}, bin long, offset long, fill long")


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    full: float = 0.995,
    merge: int = 100_000,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` ids.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A null or empty text is its end id alone.
    Repeated rows are packed as often as they occur.  Bins filled to
    ``full`` are final; each round brings about ``merge`` of the others together.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    base = workspace(spark, "pack_documents")
    _pack(token_pieces(documents, tokenizer, capacity, end_id), capacity, 0).write.parquet(f"{base}/pieces")
    pieces = spark.read.parquet(f"{base}/pieces")

    def underfull(rows: DataFrame, key: Column) -> DataFrame:
        return (
            rows.filter(F.col("fill") < full * capacity)
            .groupBy(key.alias("item")).agg(F.first("fill").alias("length"))
        )

    left, moved, round_no = underfull(pieces, F.col("bin")), None, 0
    count, parts = left.count(), 1 << 20
    while True:
        round_no += 1
        parts = max(1, min(-(-count // merge), parts // 2))
        _pack(left.repartition(parts, "item"), capacity, round_no).write.parquet(f"{base}/round={round_no}")
        placed = spark.read.parquet(f"{base}/round={round_no}").select("item", "bin", "offset", "fill")
        if moved is None:
            moved = placed.select("item", F.col("bin").alias("seq"), F.col("offset").alias("shift"))
        else:  # follow earlier leftovers into the bins that now hold them
            step = placed.select(F.col("item").alias("seq"), "bin", F.col("offset").alias("more"))
            moved = moved.join(step, "seq", "left").select(
                "item", F.coalesce("bin", "seq").alias("seq"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
        left = underfull(placed, F.col("bin"))
        before, count = count, left.count()
        if parts == 1 or count > 0.99 * before:
            break
    return pieces.join(moved.withColumnRenamed("item", "bin"), "bin", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "piece", "start", "length", "ids_crc32",
        F.coalesce("seq", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
