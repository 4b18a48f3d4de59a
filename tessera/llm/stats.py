"""Statistics of one document's whole text, the inputs of the quality models."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

#: Words are runs of anything but these six ASCII white-space bytes.
SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b"!?|{}[]=_~^\\/"
STOPS = b".,;:"

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct", "n_upper", "n_digits", "n_marks", "n_stops", "n_lines", "longest_word",
]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered[at : at + 3] = b"\1\1\1"
    return covered.count(1)


def document_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS``; a null or blank text has zeros only."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0, 0, len(data) - len(data.translate(None, SYMBOLS))) + (0,) * (len(COUNTS) - 3)
    lines = [line for line in data.split(b"\n") if line.strip()]
    size = len(data)
    of = lambda chars: size - len(data.translate(None, chars))
    return (
        len(words), len(text) - of(SPACE), of(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
        len(set(words)), of(UPPER), of(DIGITS), of(MARKS), of(STOPS), len(lines), max(map(len, words)),
    )


def counts_frame(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([document_counts(t) for t in texts], columns=COUNTS, dtype="int64")


#: Columns of ``features``.
FEATURES = [
    "log_words", "word_length", "symbols", "dup_lines", "repeats", "distinct",
    "upper", "digits", "marks", "stops", "line_words", "log_longest",
]


def features(counts: pd.DataFrame) -> np.ndarray:
    """Size-free ratios of the counts, one column per entry of ``FEATURES``."""
    c = counts.astype(float)
    words, chars, lines = c.n_words.clip(lower=1), c.word_chars.clip(lower=1), c.n_lines.clip(lower=1)
    return np.column_stack([
        np.log1p(c.n_words), c.word_chars / words, c.n_symbols / words, c.n_dup_lines / lines,
        c.n_repeat_words / words, c.n_distinct / words, c.n_upper / chars, c.n_digits / chars,
        c.n_marks / words, c.n_stops / words, c.n_words / lines, np.log1p(c.longest_word),
    ])
