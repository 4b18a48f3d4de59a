"""Logistic context mixing over the bits of texts.

A text is its words in order.  A prefix code splits a known word into about ten
yes/no decisions; any other word is announced by an escape and then spelled byte by
byte.  For each decision, several predictors look up how it went before in their
own hashed context: for words none, the word before and the two words before; for
letters the last two, the last four and the whole beginning of the word; each within
the text's group (its language, for instance).  Their log odds are mixed with
weights that a gate picks by how well the two longest contexts are known; an
adaptive map refines the result.  The weights go on learning while a text is read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np

KINDS, STEPS = 3, 24
SHARE = 0.4  # added to both counts of a context
#: Words of a text that are coded before its own weights take their next step.
ROUND = 32
#: Counts are kept as levels of one byte: exact up to 16, then in steps of 8%.
VALUES = np.concatenate([np.arange(16), 16 * np.exp(np.arange(240) / 12)])
_ZEROS, _ONES = np.tile(VALUES, 256), np.repeat(VALUES, 256)
ODDS = np.log((_ONES + SHARE) / (_ZEROS + SHARE)).astype(np.float32)
_SEEN = np.log2(_ZEROS + _ONES + 1)
WORD_GATE = np.minimum(_SEEN, 7).astype(np.uint8)
PAIR_GATE = (np.minimum(_SEEN, 3).astype(np.uint8) * 8).astype(np.uint8)
LETTER_GATE = 32  # added where a letter is decided, not a word
GATES = 64


def levels(counts: np.ndarray) -> np.ndarray:
    high = 16 + np.rint(np.log(np.maximum(counts, 16) / 16) * 12)
    return np.where(counts < 16, counts, np.minimum(high, 255)).astype(np.uint8)


@dataclass
class Code:
    """Prefix code of symbols.  The decisions of symbol s are the entries
    ``first[s]`` to ``first[s] + size[s]`` of ``nodes`` and ``bits``.  Symbols are
    the known words, the ``escape``, one that is never used, and 256 bytes."""

    first: np.ndarray
    size: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    escape: int


def huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decisions per symbol, and their nodes and bits one after another, for at
    least two symbols that occur ``counts`` times."""
    leaves = len(counts)
    heap = [(float(c) + 1e-3, at) for at, c in enumerate(counts)]
    heapq.heapify(heap)
    above, side = np.full(2 * leaves - 1, -1), np.zeros(2 * leaves - 1, dtype=np.uint8)
    for node in range(leaves, 2 * leaves - 1):
        (a, low), (b, high) = heapq.heappop(heap), heapq.heappop(heap)
        above[[low, high]], side[high] = node, 1
        heapq.heappush(heap, (a + b, node))
    at, steps = np.arange(leaves), []
    while (above[at] >= 0).any():
        steps.append((above[at], side[at]))
        at = np.where(above[at] >= 0, above[at], at)
    size = sum((parent >= 0).astype(np.int64) for parent, _ in steps)
    nodes, bits = np.full((leaves, len(steps)), -1), np.zeros((leaves, len(steps)), dtype=np.uint8)
    for back, (parent, bit) in enumerate(steps, 1):  # from the leaf up; stored from the root down
        live = np.flatnonzero(parent >= 0)
        nodes[live, size[live] - back], bits[live, size[live] - back] = parent[live], bit[live]
    # four levels of decisions lie side by side in the table: one look-up in memory serves them all
    slots = np.zeros(nodes.shape, dtype=np.uint32)
    for level in range(len(steps)):
        if level % 4:
            within = 2 * within + bits[:, level - 1]
        else:
            within, base = np.ones(leaves, dtype=np.int64), (2 * leaves - 2 - nodes[:, level]) * 0x9E3779B0 & 0xFFFFFFF0
        slots[:, level] = base | within
    return size, slots[nodes >= 0], bits[nodes >= 0]


def prefix_code(words: np.ndarray, others: int, letters: np.ndarray) -> Code:
    """Code of known words that occur ``words`` times, ``others`` words and their ``letters``."""
    parts = [huffman(np.append(words, [others, 0])), huffman(letters)]
    size, nodes, bits = (np.concatenate(part) for part in zip(*parts))
    return Code(size.cumsum() - size, size, nodes, bits, len(words))


@dataclass
class Contexts:
    """``keys``: KINDS hashes per symbol of the texts; also each symbol's word, and
    each word's text, place in the text and identity."""

    symbols: np.ndarray
    keys: list[np.ndarray]
    word: np.ndarray
    text: np.ndarray
    place: np.ndarray
    ids: np.ndarray


def letter_keys(letters: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Per letter of words of ``sizes``: the last two, the last four and all letters before it in its word."""
    starts = np.repeat(sizes.cumsum() - sizes, sizes)
    place = np.arange(len(letters)) - starts
    recent = [np.zeros(len(letters), dtype=np.uint64) for _ in range(2)]
    for back in range(1, min(4, len(letters) - 1) + 1):
        shifted = np.where(place[back:] >= back, letters[:-back].astype(np.uint64) << np.uint64(8 * back - 8), np.uint64(0))
        for kind in range(back > 2, 2):
            recent[kind][back:] |= shifted
    power = np.cumprod(np.full(int(sizes.max(initial=1)), 0x100000001B3, dtype=np.uint64))
    running = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power[place], out=running[1:])
    return [*recent, running[:-1] - running[starts]]


def contexts(code: Code, texts: list[list[bytes]], groups: np.ndarray, numbers: np.ndarray) -> Contexts:
    """Contexts of texts with at least one word each; ``numbers`` holds each
    word's number in the code, -1 for a word that has to be spelled."""
    held = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text, opening = np.repeat(np.arange(len(texts)), held), held.cumsum() - held
    place = np.arange(len(numbers)) - opening[text]
    spelled = numbers < 0
    words = [w for t in texts for w in t]
    rare = [words[at] for at in np.flatnonzero(spelled)]
    ids = numbers.copy()
    ids[spelled] = np.fromiter(map(crc32, rare), dtype=np.int64, count=len(rare)) + (1 << 32)
    sizes = np.fromiter(map(len, rare), dtype=np.int64, count=len(rare)) + 1  # with the closing space
    letters = np.frombuffer(b" ".join(rare) + b" ", dtype=np.uint8)[: sizes.sum()]

    size = np.ones(len(numbers), dtype=np.int64)
    size[spelled] += sizes
    starts = size.cumsum() - size
    is_letter = np.ones(size.sum(), dtype=bool)
    is_letter[starts] = False
    symbols = np.empty(len(is_letter), dtype=np.int64)
    symbols[starts] = np.where(spelled, code.escape, numbers)
    symbols[is_letter] = letters.astype(np.int64) + (code.escape + 2)
    word = np.repeat(np.arange(len(numbers)), size)

    before = [np.where(place >= back, np.roll(ids, back) + 1, 0).astype(np.uint64) for back in (1, 2)]
    pair = (before[0] ^ (before[0] >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + before[1]
    group = ((groups.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))[text][word]
    keys = []
    for kind, (own, of_letters) in enumerate(zip((np.zeros_like(pair), before[0], pair), letter_keys(letters, sizes))):
        mixed = np.empty(len(symbols), dtype=np.uint64)
        mixed[starts] = own * np.uint64(2)
        mixed[is_letter] = of_letters * np.uint64(2) + np.uint64(1)
        mixed = (mixed + group + np.uint64(kind + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        keys.append((mixed >> np.uint64(32)).astype(np.int64))
    return Contexts(symbols, keys, word, text, place, ids)


def pick(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values[at]`` for places that are known to exist: without the check it is twice as fast."""
    return values.take(at, mode="wrap")


def decisions(code: Code, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decisions per symbol; then each decision's node and bit, one after another."""
    size = code.size[symbols]
    at = np.repeat(code.first[symbols] - (size.cumsum() - size), size)
    at += np.arange(len(at))
    return size, pick(code.nodes, at).astype(np.int64), pick(code.bits, at)


def portions(texts: list[list[bytes]], most: int = 60_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` words together."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def count_bits(code: Code, texts: list[list[bytes]], groups: np.ndarray, numbers: np.ndarray, table: np.ndarray) -> None:
    """Add the decisions of texts to ``table``: two counts per slot, one after the other.

    The shortest contexts see the same symbols again and again; these are
    counted together before they are taken apart.
    """
    mask, at, width = len(table) // 2 - 1, 0, len(code.size).bit_length()
    for start, end in portions(texts):
        words = sum(map(len, texts[start:end]))
        found = contexts(code, texts[start:end], groups[start:end], numbers[at : at + words])
        at += words
        shortest, *longer = found.keys
        held, times = np.unique((shortest & mask) << width | found.symbols, return_counts=True)
        size, nodes, bits = decisions(code, held & ((1 << width) - 1))
        places = np.repeat((held >> width) * 2, size) ^ ((nodes & mask) * 2 + bits)
        np.add.at(table, places, np.repeat(times.astype(np.uint32), size))
        size, nodes, bits = decisions(code, found.symbols)
        places = (nodes & mask) * 2 + bits
        for key in longer:
            np.add.at(table, np.repeat((key & mask) * 2, size) ^ places, np.uint32(1))


def steps(odds: np.ndarray) -> np.ndarray:
    return np.clip((odds + 12) * (STEPS / 24), 0, STEPS - 1).astype(np.uint8)


def gates(states: list[np.ndarray], is_letter: np.ndarray) -> np.ndarray:
    """Number of the weights that each decision uses."""
    return (pick(WORD_GATE, states[1]) + pick(PAIR_GATE, states[2]) + is_letter * np.uint8(LETTER_GATE)).astype(np.int64)


@dataclass
class Trust:
    """How much each context counts: ``weights`` (KINDS, GATES) of the log odds, and
    how often the answer was one (``hits``) among the decisions ``seen`` per gate and
    step of the mixed log odds."""

    weights: np.ndarray
    hits: np.ndarray
    seen: np.ndarray

    @classmethod
    def start(cls, weights: np.ndarray | None = None) -> Trust:
        weights = np.full((KINDS, GATES), 1 / KINDS) if weights is None else weights
        return cls(weights.astype(np.float32), np.zeros((GATES, STEPS)), np.zeros((GATES, STEPS)))

    def sums(self) -> np.ndarray:
        """One row of numbers that may be added to those of other texts."""
        return np.concatenate([(self.weights * self.seen.sum(axis=1)).reshape(-1), self.hits.reshape(-1), self.seen.reshape(-1)])

    def joined(self, sums: np.ndarray) -> Trust:
        """With what all texts behind ``sums`` taught; a gate's weights are their mean over the decisions."""
        weights, hits, seen = np.split(sums, [KINDS * GATES, (KINDS + STEPS) * GATES])
        hits, seen = hits.reshape(GATES, STEPS), seen.reshape(GATES, STEPS)
        weights = (weights.reshape(KINDS, GATES) + self.weights) / (seen.sum(axis=1) + 1)
        return Trust(weights.astype(np.float32), self.hits + hits, self.seen + seen)

    def refined(self) -> np.ndarray:
        """Probability of a one per gate and step."""
        middle = 1 / (1 + np.exp(-((np.arange(STEPS) + 0.5) * 24 / STEPS - 12)))
        return np.clip((self.hits + middle * 8) / (self.seen + 8), 1e-6, 1 - 1e-6).astype(np.float32).reshape(-1)

    def learn(
        self, code: Code, table: np.ndarray, texts: list[list[bytes]], groups: np.ndarray, numbers: np.ndarray,
        rate: float = 0.3, batch: int = 8192,
    ) -> None:
        """Learn online from texts that are not counted in ``table``."""
        mask, start_word = len(table) - 1, 0
        for start, end in portions(texts, 4000):
            words = sum(map(len, texts[start:end]))
            found = contexts(code, texts[start:end], groups[start:end], numbers[start_word : start_word + words])
            start_word += words
            size, nodes, bits = decisions(code, found.symbols)
            nodes &= mask
            states = [pick(table, np.repeat(key & mask, size) ^ nodes).astype(np.int64) for key in found.keys]
            gate = gates(states, np.repeat(found.symbols > code.escape, size))
            odds = [pick(ODDS, state) for state in states]
            for at in range(0, len(bits), batch):
                g, y = gate[at : at + batch], bits[at : at + batch]
                inputs = [x[at : at + batch] for x in odds]
                mixed = np.clip(sum(x * pick(w, g) for x, w in zip(inputs, self.weights)), -20, 20)
                error, held = y - 1 / (1 + np.exp(-mixed)), np.maximum(np.bincount(g, minlength=GATES), 32)
                for x, w in zip(inputs, self.weights):
                    w += rate * np.bincount(g, error * x, GATES) / held
                cell = g * STEPS + steps(mixed)
                self.hits += np.bincount(cell, y, GATES * STEPS).reshape(GATES, STEPS)
                self.seen += np.bincount(cell, minlength=GATES * STEPS).reshape(GATES, STEPS)


@dataclass
class Mixer:
    code: Code
    table: np.ndarray  # per slot: the levels of both counts
    weights: np.ndarray  # KINDS, GATES
    refined: np.ndarray  # GATES * STEPS: adaptive map of the mixed log odds

    def word_costs(
        self, texts: list[list[bytes]], groups: np.ndarray, numbers: np.ndarray, rate: float = 0.05
    ) -> tuple[np.ndarray, np.ndarray]:
        """(natural-log cost, identity) of every word in the order of the texts.

        After every ``ROUND`` words, a text's own share of the weights moves
        towards what would have predicted these words better.
        """
        found = contexts(self.code, texts, groups, numbers)
        costs = np.zeros(len(found.place))
        own = np.zeros((KINDS, len(texts)), dtype=np.float32)
        mask = len(self.table) - 1
        keys = [key & mask for key in found.keys]
        rounds = (found.place // ROUND)[found.word]
        order = np.argsort(rounds, kind="stable")
        bounds = np.bincount(rounds).cumsum()
        for start, end in zip([0, *bounds[:-1]], bounds):
            at = order[start:end]
            size, nodes, bits = decisions(self.code, found.symbols[at])
            nodes &= mask
            word, first = found.word[at], size.cumsum() - size
            new_word = np.flatnonzero(np.diff(word, prepend=-1))
            text = found.text[word[new_word]]
            new_text = np.flatnonzero(np.diff(text, prepend=-1))
            members, opening = text[new_text], first[new_word[new_text]]
            lengths = np.diff(opening, append=len(bits))
            states = [pick(self.table, np.repeat(key[at], size) ^ nodes).astype(np.int64) for key in keys]
            gate = gates(states, np.repeat(found.symbols[at] > self.code.escape, size))
            text_gate = gate + np.repeat(np.arange(len(members)) * GATES, lengths)
            odds = [pick(ODDS, state) for state in states]
            mixed = np.zeros(len(bits), dtype=np.float32)
            for kind, x in enumerate(odds):
                mixed += x * pick((self.weights[kind] + own[kind, members, None]).reshape(-1), text_gate)
            np.clip(mixed, -20, 20, out=mixed)
            p = 1 / (1 + np.exp(-mixed))
            fine = (p + pick(self.refined, gate * STEPS + steps(mixed))) / 2
            bits = bits.astype(np.float32)
            cost = -np.log(np.maximum(np.abs(fine - (1 - bits)), np.float32(1e-9)))
            costs[word[new_word]] = np.add.reduceat(cost, first[new_word], dtype=float)
            error = bits - p
            for kind, x in enumerate(odds):
                own[kind, members] += rate * np.add.reduceat(error * x, opening) / np.sqrt(lengths)
        return costs, found.ids
