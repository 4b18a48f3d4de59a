"""Word counts over text lines.  Lines are tokenized independently, so words
never join across lines, and counts are map-side combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_words, word_runs, word_tokens


def word_count(lines: DataFrame, column: str = "line", drop_empty: bool = False) -> DataFrame:
    """``word, n`` over tokens split at runs of non-word characters and
    lower-cased.  The empty token is counted unless ``drop_empty``."""
    split = word_runs if drop_empty else word_tokens
    tokens = lines.select(F.explode(split(F.col(column))).alias("token")).select(F.lower("token").alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, n: int = 10, column: str = "line") -> DataFrame:
    """The ``n`` most frequent words after keeping only ASCII letters, digits
    and spaces; ties by ascending word."""
    words = lines.select(F.explode(ascii_words(F.col(column))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(max(int(n), 0))


def keywords(lines: DataFrame, book: str = "book_id", column: str = "line", k: int = 10) -> DataFrame:
    """``book, rank, word, n, score``: the ``k`` words that set each book apart.

    ``score = n * ln(books / books with the word)`` favours words that a book
    uses often and others don't use.  Scores are compared after rounding to 6
    decimals, ties by ascending word; words that all books hold are left out."""
    tokens = lines.select(book, F.explode(word_runs(F.col(column))).alias("token")).select(book, F.lower("token").alias("word"))
    counts = tokens.groupBy(book, "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    books = counts.agg(F.count_distinct(book).alias("books"))  # one row
    scored = (
        counts.join(spread, "word").join(F.broadcast(books), F.col("df") < F.col("books"))
        .withColumn("score", F.col("n") * F.log(F.col("books") / F.col("df")))
    )
    order = Window.partitionBy(book).orderBy(F.desc(F.floor(F.col("score") * 1e6 + 0.5)), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(book, "rank", "word", "n", "score")
