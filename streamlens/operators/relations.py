"""How records relate: products with the same buyers, and references between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def similar_products(purchases: DataFrame, k: int = 5, wide_from: int = 1_000) -> DataFrame:
    """Each product's ``k`` others with the most similar buyers (shared by both, over buyers of either).

    Only buyers of at most ``wide_from`` products are joined with themselves, so one
    buyer never costs more than the square of that. For the few wide buyers, products
    are grouped by which of them bought it. Seen from any product, all of such a group
    share the same wide buyers with it, so those with the fewest buyers are the most
    similar, and ``k`` of them (one more, as a product skips itself) are enough. The
    result is exact. Rows without a buyer or product are left out.
    """
    bought = purchases.where("uid IS NOT NULL AND sku IS NOT NULL").select("uid", "sku").distinct()
    wide = bought.groupBy("uid").count().where(F.col("count") > wide_from).select("uid", F.lit(True).alias("wide"))
    bought = bought.join(wide, "uid", "left")
    products = bought.groupBy("sku").agg(
        F.count(F.lit(1)).alias("buyers"), F.sort_array(F.collect_list(F.when(F.col("wide"), F.col("uid")))).alias("wide"))

    narrow = bought.where("wide IS NULL").select("uid", "sku")
    pairs = (narrow.join(narrow.withColumnRenamed("sku", "other_sku"), "uid").where("sku < other_sku")
             .groupBy("sku", "other_sku").agg(F.count(F.lit(1)).alias("narrow")))

    grouped = products.where(F.size("wide") > 0)
    fewest = F.row_number().over(Window.partitionBy("wide").orderBy("buyers", "sku"))
    first = grouped.withColumn("_place", fewest).where(F.col("_place") <= k + 1).select(F.col("wide").alias("other_wide"), F.col("sku").alias("other_sku"))
    by_buyer = grouped.select("wide").distinct().select("wide", F.explode("wide").alias("uid"))
    meeting = by_buyer.join(by_buyer.withColumnRenamed("wide", "other_wide"), "uid").select("wide", "other_wide").distinct()
    listed = (grouped.join(meeting, "wide").join(first, "other_wide").where("sku != other_sku")
              .select(F.least("sku", "other_sku").alias("sku"), F.greatest("sku", "other_sku").alias("other_sku"), F.lit(0).alias("narrow")))

    side = lambda sku, name: products.select(F.col("sku").alias(sku), F.struct("buyers", "wide").alias(name))
    common = F.col("narrow") + F.size(F.array_intersect("a.wide", "b.wide"))
    both = F.array(F.struct("sku", "other_sku"), F.struct(F.col("other_sku").alias("sku"), F.col("sku").alias("other_sku")))
    scored = (pairs.unionByName(listed).groupBy("sku", "other_sku").agg(F.sum("narrow").alias("narrow"))
              .join(side("sku", "a"), "sku").join(side("other_sku", "b"), "other_sku")
              .withColumn("common_buyers", common)
              .select(F.inline(both), "common_buyers", (F.col("common_buyers") / (F.col("a.buyers") + F.col("b.buyers") - F.col("common_buyers"))).alias("similarity")))
    rank = F.row_number().over(Window.partitionBy("sku").orderBy(F.desc("similarity"), "other_sku"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("sku", "rank", "other_sku", "common_buyers", "similarity")


def audit_reference(name: str, referring: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """One row on how well ``referring.column`` points to ``target.target_column``.

    Both sides are counted per value in one grouped step, so a common value costs a
    row per task and nothing is joined. A null points nowhere, and nothing points to it.
    """
    refers = referring.select(F.col(column).alias("value"), F.lit(1).alias("rows"), F.lit(0).alias("targets"))
    offers = target.select(F.col(target_column).alias("value"), F.lit(0).alias("rows"), F.lit(1).alias("targets"))
    values = refers.unionByName(offers).groupBy("value").agg(F.sum("rows").alias("rows"), F.sum("targets").alias("targets"))
    absent, orphan = F.col("value").isNull(), F.expr("value IS NOT NULL AND targets = 0")
    total = lambda rows, when: F.coalesce(F.sum(F.when(when, F.col(rows))), F.lit(0))
    return values.agg(
        total("rows", F.lit(True)).alias("total_rows"), total("rows", absent).alias("null_rows"),
        total("rows", orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"),
        total("targets", absent | (F.col("rows") == 0)).alias("unused_targets"),
    ).select(F.lit(name).alias("reference"), "*")
