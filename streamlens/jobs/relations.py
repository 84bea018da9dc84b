"""Jobs on how records relate: product recommendations and an audit of references between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import table
from streamlens.operators import relations as r

#: Columns that refer to another table's column.
REFERENCES = (
    ("purchases", "uid", "accounts", "uid"),
    ("visit_counts", "user_id", "accounts", "uid"),
    ("authors", "book_id", "books", "id"),
    ("request_log", "endpoint", "endpoint_catalog", "endpoint"),
)


def products_bought_together(spark: SparkSession, data_dir: str, wide_from: int = 1_000) -> DataFrame:
    """Recommendations: for each product, the five others whose buyers overlap most with its own."""
    return r.similar_products(table(spark, data_dir, "purchases"), 5, wide_from)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT uid, sku FROM purchases WHERE uid IS NOT NULL AND sku IS NOT NULL),
buyers AS (SELECT sku, count(*) AS n FROM bought GROUP BY sku),
common AS (
  SELECT a.sku, b.sku AS other_sku, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.uid = b.uid AND a.sku <> b.sku GROUP BY ALL
),
scored AS (
  SELECT c.*, c.common_buyers / (a.n + b.n - c.common_buyers) AS similarity
  FROM common c JOIN buyers a ON a.sku = c.sku JOIN buyers b ON b.sku = c.other_sku
)
SELECT sku, CAST(row_number() OVER (PARTITION BY sku ORDER BY similarity DESC, other_sku) AS INTEGER) AS rank,
       other_sku, common_buyers, similarity
FROM scored QUALIFY rank <= 5
"""


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference between tables: rows that point nowhere, and entries that nothing points to."""
    return reduce(DataFrame.unionByName, [
        r.audit_reference(f"{source}.{column}", table(spark, data_dir, source), column, table(spark, data_dir, target), key)
        for source, column, target, key in REFERENCES])


REFERENCE_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{source}.{column}' AS reference, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
  count(*) FILTER ({column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_rows,
  count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_values,
  (SELECT count(*) FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE s.{column} = t.{key})) AS unused_targets
FROM {source}""" for source, column, target, key in REFERENCES)
