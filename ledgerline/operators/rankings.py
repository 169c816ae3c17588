"""Top-N rankings that need window functions: revenue share and best regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import MONEY_SUM


def revenue_share(flat: DataFrame, n: int = 5) -> DataFrame:
    """Top n products by revenue with each one's share of all revenue.

    The grand total is an uncorrelated scalar subquery (one value), so the
    product totals are never gathered into one task; the top n is a bounded
    TakeOrderedAndProject and the rank window only sees those n rows.
    """
    total = flat.agg(F.sum("amount").cast("double").alias("t"))
    top = (
        flat.groupBy("product")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product"))
        .limit(int(n))
    )
    w = Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), total.scalar()).alias("share"),
    )


def top_products_best_regions(flat: DataFrame, n: int = 3) -> DataFrame:
    """Products with dense revenue rank <= n and, for each, its best region.

    One aggregate by (product, region) feeds both answers: product totals are
    a second, much smaller aggregate of it.  The dense-rank cut is found from
    the n largest distinct totals (a bounded top-n), so only the kept products
    ever meet in one window.
    """
    by_pr = flat.groupBy("product", "region").agg(F.sum("amount").cast(MONEY_SUM).alias("region_revenue"))
    by_p = by_pr.groupBy("product").agg(F.sum("region_revenue").cast(MONEY_SUM).alias("product_revenue"))
    levels = (
        by_p.select("product_revenue").distinct()
        .orderBy(F.desc_nulls_last("product_revenue")).limit(int(n))
    )
    kept = by_p.join(levels, by_p["product_revenue"].eqNullSafe(levels["product_revenue"]), "left_semi")
    ranked = kept.select(
        "product",
        "product_revenue",
        F.dense_rank().over(Window.orderBy(F.desc_nulls_last("product_revenue"))).cast("int").alias("product_rank"),
    )
    best = (
        by_pr.join(kept.select("product"), by_pr["product"].eqNullSafe(kept["product"]), "left_semi")
        .withColumn(
            "_rn",
            F.row_number().over(
                Window.partitionBy("product").orderBy(F.desc_nulls_last("region_revenue"), F.asc_nulls_last("region"))
            ),
        )
        .where(F.col("_rn") == 1)
        .select(F.col("product").alias("_p"), F.col("region").alias("best_region"), "region_revenue")
    )
    return ranked.join(best, ranked["product"].eqNullSafe(best["_p"]), "left").select(
        "product", "product_rank", "product_revenue", "best_region", "region_revenue"
    )
