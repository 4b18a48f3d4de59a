"""Triangles of a graph, counted per node without sending a list along every link.

Every link is stored once, in the list of one of its ends.  The lists are dealt
into blocks that a task can hold.  A node's own list travels once to each block
that holds a list of its neighbours, however many of them lie there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Links that a task holds at once.
BLOCK_LINKS = 1 << 22


class Block:
    """Lists of some nodes, and the triangles found with them so far."""

    def __init__(self, lists: list[pd.DataFrame]):
        rows = pd.concat(lists, ignore_index=True)
        self.ids = rows.id.to_numpy(np.int64)  # ascending
        self.size = rows.above.map(len).to_numpy(np.int64)
        self.first = self.size.cumsum() - self.size
        self.ends, self.at = np.unique(np.concatenate(rows.above.to_numpy()), return_inverse=True)
        self.of_ids, self.of_ends = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ends), np.int64)
        self.marked = np.zeros(len(self.ends), bool)

    def meet(self, rows: pd.DataFrame) -> pd.DataFrame:
        """``id, n``: triangles of the nodes of ``rows``, whose neighbours' lists are looked up here."""
        size = rows.above.map(len).to_numpy(np.int64)
        others = np.concatenate(rows.above.to_numpy())
        lists, own = (np.minimum(np.searchsorted(held, others), len(held) - 1) for held in (self.ids, self.ends))
        is_list, is_end = self.ids[lists] == others, self.ends[own] == others
        found = np.zeros(len(rows), np.int64)
        for row, (start, end) in enumerate(zip(size.cumsum() - size, size.cumsum())):
            near = lists[start:end][is_list[start:end]]
            if not len(near):
                continue
            marks = own[start:end][is_end[start:end]]
            self.marked[marks] = True
            lengths = self.size[near]
            starts = lengths.cumsum() - lengths
            far = self.at[np.repeat(self.first[near] - starts, lengths) + np.arange(lengths.sum())]
            shared = self.marked[far]
            self.marked[marks] = False
            found[row] = np.count_nonzero(shared)
            self.of_ids[near] += np.add.reduceat(shared, starts, dtype=np.int64)
            np.add.at(self.of_ends, far[shared], 1)
        return pd.DataFrame({"id": rows.id, "n": found})

    def counts(self) -> pd.DataFrame:
        """``id, n``: triangles of the nodes that lie in the block or at the far ends of its lists."""
        return pd.DataFrame({"id": np.concatenate([self.ids, self.ends]), "n": np.concatenate([self.of_ids, self.of_ends])})


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come by ``cell``; in each, the lists of its block lie before those that travel to it."""
    cell, lists, block = None, [], None
    for batch in batches:
        for (number, travels), rows in batch.groupby(["cell", "travels"]):
            if number != cell:
                if block:
                    yield block.counts()
                cell, lists, block = number, [], None
            if not travels:
                lists.append(rows)
            elif lists or block:
                if not block:
                    block, lists = Block(lists), []
                yield block.meet(rows)
    if block:
        yield block.counts()


def count_triangles(above: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """``id, n_triangles`` of every node in a triangle.

    ``above`` has one row per node with links: ``id, above``.  Each link stands
    in the list of its end that comes first in some order of all nodes."""
    links = above.agg(F.coalesce(F.sum(F.size("above")), F.lit(0))).first()[0]
    blocks = max(1, -(-links // block_links))
    # few blocks are copied, so that every core has one to work on
    copies = max(1, -(-above.sparkSession.sparkContext.defaultParallelism // blocks))

    def block(node: Column) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(blocks))

    def cells(number: Column, travels: bool) -> DataFrame:
        return above.select(F.explode(number).alias("cell"), F.lit(travels).alias("travels"), "id", "above")

    held = cells(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda copy: block(F.col("id")) * copies + copy), False)
    copy = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(copies))
    sent = cells(F.array_distinct(F.transform("above", lambda node: block(node) * copies + copy)), True)
    # with more partitions than cells, few cells share one
    dealt = held.union(sent).repartition(4 * blocks * copies, "cell").sortWithinPartitions("cell", "travels", "id")
    found = dealt.mapInPandas(_count, "id long, n long").where("n > 0")
    return found.groupBy("id").agg(F.sum("n").alias("n_triangles"))
