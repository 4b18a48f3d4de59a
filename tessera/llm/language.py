"""Language identification: word frequencies first, character n-grams for unseen words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import workspace

#: Runs of letters with their combining marks; numbers such as a half or a raised two are no letters.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST = 5


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map a string to its row of log frequencies per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray


def fit_languages(documents: DataFrame, vocabulary: int = 60_000) -> LanguageModel:
    """Learn from the text and ``lang`` of all documents.

    Spark counts the words per language; about the ``vocabulary`` most frequent
    ones of each language reach the driver, where their character n-grams are
    derived.  Rows whose text or language is null are left out.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.lang, batch.text):
                found.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            for lang, words in found.items():
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    spark = documents.sparkSession
    counted = known.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(base := workspace(spark, "fit_languages"))
    words = spark.read.schema("lang string, word string, n long").parquet(base)
    # per language, the lowest count that has room, and the share of its words that fits
    least = (
        words.groupBy("lang", "n").count()
        .withColumn("upto", F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("n"))))
        .filter(F.col("upto") - F.col("count") < vocabulary)
        .groupBy("lang").agg(F.min_by(F.struct("n", ((vocabulary - F.col("upto")) / F.col("count") + 1).alias("share")), "n").alias("least"))
    )
    chosen = (F.col("n") > F.col("least.n")) | (
        (F.col("n") == F.col("least.n")) & (F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < F.col("least.share") * 1_000_000)
    )
    rows = words.join(F.broadcast(least), "lang").filter(chosen).select("lang", "word", "n").toPandas()
    return language_model(rows.sort_values(["n", "lang", "word"], ascending=[False, True, True], ignore_index=True))


def language_model(rows: pd.DataFrame) -> LanguageModel:
    """Model of word counts ``(lang, word, n)``; n-grams are marked with the word's ends."""
    languages = sorted(rows.lang.unique())
    grams: dict[str, Counter] = {lang: Counter() for lang in languages}
    for lang, word, n in zip(rows.lang, rows.word, rows.n):
        marked = f" {word} "
        for size in range(1, LONGEST + 1):
            for at in range(len(marked) - size + 1):
                grams[lang][marked[at : at + size]] += n
    words: dict[str, int] = {w: i for i, w in enumerate(dict.fromkeys(rows.word))}
    every = {g: len(words) + i for i, g in enumerate(dict.fromkeys(g for c in grams.values() for g in c))}
    table = np.zeros((len(words) + len(every), max(1, len(languages))))
    for k, lang in enumerate(languages):
        own = rows[rows.lang == lang]
        table[[words[w] for w in own.word], k] = own.n
        table[[every[g] for g in grams[lang]], k] = list(grams[lang].values())
    for part in (slice(0, len(words)), slice(len(words), None)):
        if len(table[part]):
            table[part] = np.log((table[part] + 0.5) / (table[part].sum(axis=0) + 0.5 * len(table[part])))
    return LanguageModel(languages, words, every, table)


class _Rows(dict):
    """Row numbers of words; an unseen word gets a row by backing off to n-grams."""

    def __init__(self, model: LanguageModel, room: int = 200_000):
        super().__init__(model.words)
        self.model, self.first = model, len(model.table)
        self.used = self.first
        self.table = np.vstack([model.table, np.zeros((room, model.table.shape[1]))])

    def fresh(self) -> None:
        """Forget the unseen words, so that memory stays bounded."""
        self.clear()
        self.update(self.model.words)
        self.used = self.first

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.vstack([self.table, np.zeros_like(self.table)])
        marked, grams = f" {word} ", self.model.grams
        for size in range(LONGEST, 0, -1):
            hits = [grams[g] for at in range(len(marked) - size + 1) if (g := marked[at : at + size]) in grams]
            if hits:
                self.table[self.used] = self.model.table[hits].mean(axis=0)
                break
        self[word] = self.used
        self.used += 1
        return self.used - 1


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and its posterior ``score`` (0 to 1).

    ``und`` with score 0 where the text is null or has no letter, or where
    the model has learned no language.  Ties go to the first language in
    alphabetical order.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows = _Rows(model)
        for texts in batches:
            out = []
            for text in texts:
                words = LETTERS.findall(text.lower()) if text and model.languages else []
                if not words:
                    out.append(("und", 0.0))
                    continue
                at = np.fromiter(map(rows.__getitem__, words), dtype=np.int64, count=len(words))
                total = rows.table[at].sum(axis=0)
                best = int(total.argmax())
                out.append((model.languages[best], float(1 / np.exp(np.clip(total - total[best], -700, 0)).sum())))
                if rows.used - rows.first > 180_000:
                    rows.fresh()
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)
