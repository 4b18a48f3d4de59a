"""Word counts over the book lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as ops
from tessera.sources.tables import read_table

TOP_N = 10

# Tokens with trailing empties dropped, as in the word-count rules.
_TOKENS_CTE = r"""
WITH stripped AS (
  SELECT line, regexp_replace(line, '[^A-Za-z0-9_]+$', '') AS s FROM book_lines
), tokens AS (
  SELECT lower(unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                           ELSE regexp_split_to_array(s, '[^A-Za-z0-9_]+') END)) AS word
  FROM stripped
)
"""

WORD_COUNT_SQL = _TOKENS_CTE + "SELECT word, count(*) AS n FROM tokens GROUP BY word"
WORD_COUNT_NONEMPTY_SQL = _TOKENS_CTE + "SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word"
TOP_WORDS_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(regexp_replace(lower(line), '[^a-z0-9 ]', '', 'g'), ' ')) AS word FROM book_lines)
WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT {TOP_N}
"""

BOOK_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT book_id, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM book_lines
), counts AS (
  SELECT book_id, word, count(*) AS n FROM words GROUP BY ALL
), scored AS (
  SELECT book_id, word, n,
    n * ln((SELECT count(DISTINCT book_id) FROM counts) / CAST(count(*) OVER (PARTITION BY word) AS DOUBLE)) AS score FROM counts
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY floor(score * 1e6 + 0.5) DESC, word) AS rank
  FROM scored WHERE score > 0
)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n, score FROM ranked WHERE rank <= 10
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word token, the empty token included."""
    return ops.word_count(read_table(spark, data_dir, "book_lines"))


def word_count_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-empty word token."""
    return ops.word_count(read_table(spark, data_dir, "book_lines"), drop_empty=True)


def top_words(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent ASCII words."""
    return ops.top_words(read_table(spark, data_dir, "book_lines"), n)


def book_keywords(spark: SparkSession, data_dir: str, k: int = TOP_N) -> DataFrame:
    """The ``k`` words that set each book apart from the others."""
    return ops.keywords(read_table(spark, data_dir, "book_lines"), k=k)
