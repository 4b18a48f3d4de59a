"""Quality classifier and quality rules: boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.boosting import Trees, fit_trees
from tessera.llm.stats import COUNTS, FEATURES, counts_frame, features
from tessera.llm.tables import labelled_sample

#: More of these never makes a document more acceptable.
FALLING = ("symbols", "dup_lines", "repeats", "upper", "marks")


def text_counts(text: Column) -> Column:
    """Struct of the whole text's statistics (``stats.COUNTS``)."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield counts_frame(texts)

    return count(text)


def fit_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, monotone: bool = False
) -> Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents.

    Spark computes the statistics; only those numbers reach the driver.
    ``monotone`` holds the score to fall, never rise, with ``FALLING``.
    """
    sample = labelled_sample(documents, labels, "quality", sample_rows)
    rows = sample.select(text_counts(F.col("text")).alias("c"), "y").select("c.*", "y").toPandas()
    signs = {FEATURES.index(name): -1 for name in FALLING} if monotone else None
    return fit_trees(features(rows[COUNTS]), rows["y"].to_numpy(), signs)


def quality_score(text: Column, model: Trees) -> Column:
    """Probability (0 to 1) that the text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(features(counts_frame(texts))))

    return score(text)


def quality_rules(
    text: Column, model: Trees, min_words: int = 50, max_repeats: float = 0.5, threshold: float = 0.5
) -> Column:
    """Struct of the statistics, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules if it has under ``min_words`` words or more
    than ``max_repeats`` of them lie in repeated three-word windows.  The
    others are kept if the trees score them ``threshold`` or more.
    """
    kind = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, score double, kept boolean"

    @F.pandas_udf(kind)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = counts_frame(texts)
            failed = (rows.n_words < min_words) | (rows.n_repeat_words > max_repeats * rows.n_words)
            score = model.score(features(rows))
            yield rows.assign(base_failed=failed, score=score, kept=np.logical_and(~failed, score >= threshold))

    return judge.asNondeterministic()(text)  # else a filter on the verdict computes it twice
