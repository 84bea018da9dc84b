"""Word frequencies over text lines.

Tokens come from splitting on every single space and nothing else, so case,
punctuation and tabs stay inside tokens and doubled or outer spaces give empty
tokens. The same functions run on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.parsing import split_on_spaces


def tokenize(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per token occurrence; other columns (such as ``batch_no``) are kept."""
    others = [c for c in lines.columns if c != value_col]
    return lines.select(F.explode(split_on_spaces(value_col)).alias("word"), *others)


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each distinct token, the empty token included.

    ``groupBy().count()`` combines map-side, so each task ships one row per
    distinct token it saw, and skewed words cost no more than rare ones.
    """
    return (tokenize(lines.select(value_col), value_col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def top_words(lines: DataFrame, k: int = 20, value_col: str = "value") -> DataFrame:
    """The ``k`` most frequent non-empty tokens, every tie at the cut kept.

    The cut is the ``k``-th largest count, found by a distributed top-k and used
    as a scalar subquery. At most ``k`` distinct counts reach it, so ranks are
    computed on that tiny table and joined back.
    """
    counts = word_count(lines, value_col).where(F.col("word") != F.lit(""))
    cut = (counts.orderBy(F.desc("count")).limit(k)
           .agg(F.min("count").alias("cut")).scalar())
    kept = counts.where(F.col("count") >= cut)
    by_count = kept.groupBy("count").agg(F.count(F.lit(1)).alias("tokens"))
    ranks = by_count.select(
        "count",
        (F.lit(1) + F.coalesce(F.sum("tokens").over(
            Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).cast("int").alias("rank"))
    return (kept.join(F.broadcast(ranks), "count")
            .select("word", "count", "rank")
            .orderBy(F.desc("count"), F.asc("word")))
