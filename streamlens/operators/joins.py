"""Equi-joins with explicit strategies.

Keys are SQL keys: NULL never matches. Outer joins peel NULL-key rows off
before the shuffle, because Spark hashes every NULL key to the same reducer;
those rows can never match, so they are unioned back unchanged. Columns whose
names collide are renamed by side (``author_name``, ``book_name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_names(accounts: DataFrame) -> DataFrame:
    """Accounts as ``(user_id, name)`` pairs."""
    return accounts.select(F.col("uid").alias("user_id"), F.col("login").alias("name"))


def _null_padded(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` with the non-key columns of ``other`` added as NULLs."""
    pads = [F.lit(None).cast(other.schema[c].dataType).alias(c)
            for c in other.columns if c != key]
    return df.select("*", *pads)


def keyed_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on one shared key column, returned once: ``key``, left columns, right columns.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``. In a full join the key
    is whichever side's value is present.
    """
    if how == "inner":
        return left.join(right, key, "inner")
    out_cols = [key] + [c for c in left.columns if c != key] + [c for c in right.columns if c != key]
    present = F.col(key).isNotNull()
    joined = left.where(present).join(right.where(present), key, how)
    parts = [joined]
    if how in ("left", "full"):
        parts.append(_null_padded(left.where(F.col(key).isNull()), right, key))
    if how in ("right", "full"):
        padded = _null_padded(right.where(F.col(key).isNull()), left, key)
        parts.append(padded)
    out = parts[0].select(out_cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(out_cols))
    return out


def lookup_by_name(names: DataFrame, visits: DataFrame, name: str) -> DataFrame:
    """Visits of the users called ``name`` (exact text), ordered by user_id."""
    return (names.where(F.col("name") == F.lit(name))
            .join(visits, "user_id", "inner")
            .select("user_id", "name", "visits")
            .orderBy("user_id"))


def authors_with_books(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Authors joined to their books on ``authors.book_id = books.id``."""
    a, b = authors.alias("a"), books.alias("b")
    return a.join(b, F.col("a.book_id") == F.col("b.id"), "inner").select(
        F.col("a.id").alias("author_id"), F.col("a.name").alias("author_name"),
        F.col("b.id").alias("book_id"), F.col("b.name").alias("book_name"),
        F.col("b.year").alias("year"))


def enrich_with_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join of a large side to a dimension, which Spark broadcasts if its bytes allow.

    Output: the fact columns, then the dimension's other columns.
    """
    cols = facts.columns + [c for c in dimension.columns if c != key]
    return facts.join(dimension, key, "inner").select(*cols)


def sort_merge_join(left: DataFrame, right: DataFrame, key: str,
                    right_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Inner join forced to sort-merge: both sides partitioned and sorted by ``key``.

    Adaptive execution still splits skewed partitions of a hot key.
    """
    keep = [c for c in (right_columns or right.columns) if c != key]
    return (left.hint("merge").join(right.select(key, *keep), key, "inner")
            .select(*left.columns, *keep))


def hot_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, and the ``salts`` that bring each below that."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.where(F.col("rows") > rows_per_task)
            .select(key, F.ceil(F.col("rows") / rows_per_task).cast("int").alias("salts")))


def salted_join(big: DataFrame, small: DataFrame, key: str, salt_by: str,
                rows_per_task: int = 1_000_000,
                small_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Inner join that spreads each hot key of ``big`` over tasks of about ``rows_per_task`` rows.

    Rows of a hot key (see :func:`hot_keys`) get a salt from a hash of their
    ``salt_by`` column (deterministic, so a recomputed task sends every row to
    the same place); the matching ``small`` rows are copied once per salt. Other
    keys get salt 0 and are not copied. The sort-merge join runs on ``(key, salt)``,
    so no single task receives all rows of a hot key. Output: ``big``'s columns,
    then ``small``'s other columns.
    """
    keep = [c for c in (small_columns or small.columns) if c != key]
    # One row per ``rows_per_task`` rows at most, so the list can be broadcast.
    hot = F.broadcast(hot_keys(big, key, rows_per_task).withColumnRenamed("salts", "_salts"))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.pmod(F.xxhash64(salt_by), salts).cast("int"))
                  .drop("_salts"))
    salted_small = (small.select(key, *keep).join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
                    .drop("_salts"))
    return (salted_big.hint("merge").join(salted_small, [key, "_salt"], "inner")
            .select(*big.columns, *keep))
