"""Text jobs over the ``text_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import table
from streamlens.operators import words
from streamlens.sources.files import read_text_lines


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its line's batch_no."""
    return words.tokenize(table(spark, data_dir, "text_lines").select("value", "batch_no"))


TOKENIZE_SQL = """
SELECT unnest(string_split(value, ' ')) AS word, batch_no FROM text_lines
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent non-empty tokens, ties at the cut kept."""
    return words.top_words(table(spark, data_dir, "text_lines"), 20)


TOP_WORDS_SQL = """
WITH c AS (
  SELECT word, CAST(count(*) AS BIGINT) AS count
  FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word
), r AS (SELECT word, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT word, count, rank FROM r
WHERE count >= (SELECT min(count) FROM (SELECT count FROM c ORDER BY count DESC LIMIT 20))
ORDER BY count DESC, word ASC
"""


def word_count_files(spark: SparkSession, text_path: str) -> DataFrame:
    """Word count over plain text files (a file, folder or glob), line by line."""
    return words.word_count(read_text_lines(spark, text_path))
