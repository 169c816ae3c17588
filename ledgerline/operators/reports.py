"""Batch reports over flat transactions.

Every report is one hash aggregate (partial aggregation map-side, final after
the shuffle on the grouping keys), so a hot key such as the web store is
combined inside each task before it is shuffled.  Group values are used as
stored and NULL is its own group.  Money sums stay decimal; means are the
decimal sum over the count of non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import mean, mean_2dp
from ..schemas import MONEY_SUM


def _money_sum(col: str = "amount"):
    return F.sum(col).cast(MONEY_SUM)


def revenue_by_region(flat: DataFrame) -> DataFrame:
    """Per region: transactions, total_revenue and avg_transaction (2 dp), highest revenue first."""
    agg = flat.groupBy("region").agg(
        F.count(F.lit(1)).alias("transactions"),
        _money_sum().alias("_total"),
        F.count("amount").alias("_n"),
    )
    return agg.select(
        "region",
        "transactions",
        F.round("_total", 2).cast(MONEY_SUM).alias("total_revenue"),
        mean_2dp(F.col("_total"), F.col("_n")).alias("avg_transaction"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("region"))


def product_by_channel(flat: DataFrame) -> DataFrame:
    """Per (product, channel): transactions and revenue; product asc, revenue desc."""
    return (
        flat.groupBy("product", "channel")
        .agg(F.count(F.lit(1)).alias("transactions"), _money_sum().alias("revenue"))
        .orderBy(F.asc_nulls_last("product"), F.desc_nulls_last("revenue"), F.asc_nulls_last("channel"))
    )


def promotion_impact(flat: DataFrame) -> DataFrame:
    """Per promotion flag (true, false, NULL): transactions, avg_amount, total_revenue."""
    agg = flat.groupBy("promotion_applied").agg(
        F.count(F.lit(1)).alias("transactions"), _money_sum().alias("_total"), F.count("amount").alias("_n")
    )
    return agg.select(
        "promotion_applied",
        "transactions",
        mean_2dp(F.col("_total"), F.col("_n")).alias("avg_amount"),
        F.round("_total", 2).cast(MONEY_SUM).alias("total_revenue"),
    )


def top_stores(flat: DataFrame, n: int = 10) -> DataFrame:
    """The n stores with most revenue (NULL revenue last, then store_id, NULL last).

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top n and only those are merged, so no global sort happens.
    """
    return (
        flat.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("transactions"), _money_sum().alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("store_id"))
        .limit(int(n))
    )


def product_totals(flat: DataFrame) -> DataFrame:
    """Per product: total_amount (sum of non-NULL amounts) and transaction_count (rows)."""
    return flat.groupBy("product").agg(
        _money_sum().alias("total_amount"), F.count(F.lit(1)).alias("transaction_count")
    )


def daily_sums(enriched: DataFrame) -> DataFrame:
    """What :func:`merged_daily_summary` needs of some rows, per (transaction_date, region, product)."""
    return enriched.groupBy("transaction_date", "region", "product").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum().alias("daily_revenue"),
        F.count("amount").alias("_n"),
        F.count_if(F.col("promotion_applied")).alias("promo_transactions"),
    )


def _daily_means(sums: DataFrame) -> DataFrame:
    return sums.select(
        "transaction_date",
        "region",
        "product",
        "transaction_count",
        "daily_revenue",
        mean(F.col("daily_revenue"), F.col("_n")).alias("avg_transaction_value"),
        "promo_transactions",
    )


def daily_summary(enriched: DataFrame) -> DataFrame:
    """Per (transaction_date, region, product): count, revenue, mean and promoted count, unrounded."""
    return _daily_means(daily_sums(enriched))


def merged_daily_summary(sums: DataFrame) -> DataFrame:
    """The daily summary of all rows whose :func:`daily_sums` are in ``sums``."""
    return _daily_means(sums.groupBy("transaction_date", "region", "product").agg(
        F.sum("transaction_count").alias("transaction_count"),
        _money_sum("daily_revenue").alias("daily_revenue"),
        F.sum("_n").alias("_n"),
        F.sum("promo_transactions").alias("promo_transactions"),
    ))


def value_counts(flat: DataFrame, dimensions=("product", "region")) -> DataFrame:
    """Row counts per value of each dimension, in one pass over the data.

    One aggregate over GROUPING SETS; ``grouping_id`` tells which dimension a
    row belongs to, so a NULL value stays distinct from "not this dimension".
    """
    dims = list(dimensions)
    full = (1 << len(dims)) - 1
    return (
        flat.groupingSets([[d] for d in dims], *dims)
        .agg(F.grouping_id(*dims).alias("_gid"), F.count(F.lit(1)).alias("n"))
        .select(
            _label(dims, "_gid", full, as_value=False).alias("dimension"),
            _label(dims, "_gid", full, as_value=True).alias("value"),
            "n",
        )
    )


def _label(dims, gid_col, full, as_value):
    out = None
    for i, d in enumerate(dims):
        code = full - (1 << (len(dims) - 1 - i))
        val = F.col(d).cast("string") if as_value else F.lit(d)
        out = F.when(F.col(gid_col) == code, val) if out is None else out.when(F.col(gid_col) == code, val)
    return out


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def summary_stats(flat: DataFrame) -> DataFrame:
    """Overall total (0 when no amounts), mean, row count, min and max."""
    agg = flat.agg(
        _money_sum().alias("_total"),
        F.count("amount").alias("_n"),
        F.count(F.lit(1)).alias("count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return agg.select(
        F.coalesce(F.col("_total"), F.lit(0).cast(MONEY_SUM)).alias("total_amount"),
        mean(F.col("_total"), F.col("_n")).alias("avg_amount"),
        "count",
        "min_amount",
        "max_amount",
    )


def region_stats(flat: DataFrame) -> DataFrame:
    """Per region: revenue, mean, count of amounts and promotion rate, all 2 dp half up."""
    agg = flat.groupBy("region").agg(
        _money_sum().alias("_total"),
        F.count("amount").alias("transaction_count"),
        F.count("promotion_applied").alias("_flags"),
        F.count_if(F.col("promotion_applied")).alias("_promoted"),
    )
    return agg.select(
        "region",
        F.round("_total", 2).cast(MONEY_SUM).alias("total_revenue"),
        mean_2dp(F.col("_total"), F.col("transaction_count")).alias("avg_transaction"),
        "transaction_count",
        mean_2dp(F.col("_promoted").cast("decimal(20,0)"), F.col("_flags")).alias("promotion_rate"),
    )


def product_stats(flat: DataFrame) -> DataFrame:
    """Per product: revenue, average sale price (2 dp half up) and units sold."""
    agg = flat.groupBy("product").agg(_money_sum().alias("_total"), F.count("amount").alias("units_sold"))
    return agg.select(
        "product",
        F.round("_total", 2).cast(MONEY_SUM).alias("total_revenue"),
        mean_2dp(F.col("_total"), F.col("units_sold")).alias("avg_sale_price"),
        "units_sold",
    )


# ---- DuckDB SQL stating what each report returns over the stored tables (used in tests) ----

# Flat rows: amount through its shortest decimal text, rounded half up to 2 places.
FLAT_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, product,
       CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount,
       "timestamp", store_id, payment_method,
       metadata.region AS region, metadata.channel AS channel, metadata.promotion_applied AS promotion_applied
FROM txn_records
"""

# Half-up mean to 2 places in exact integer arithmetic (for non-negative sums).
_MEAN_2DP = "CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(amount)) // (2 * count(amount)) AS DOUBLE) / 100"

REVENUE_BY_REGION_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT region, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN count(amount) > 0 THEN {_MEAN_2DP} END AS avg_transaction
FROM flat GROUP BY region ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""

PRODUCT_BY_CHANNEL_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT product, channel, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM flat GROUP BY product, channel
"""

PROMOTION_IMPACT_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT promotion_applied, count(*) AS transactions,
       CASE WHEN count(amount) > 0 THEN {_MEAN_2DP} END AS avg_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue
FROM flat GROUP BY promotion_applied
"""

TOP_STORES_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT store_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM flat GROUP BY store_id ORDER BY revenue DESC NULLS LAST, store_id ASC NULLS LAST LIMIT 10
"""

VALUE_COUNTS_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT 'product' AS dimension, product AS value, count(*) AS n FROM flat GROUP BY product
UNION ALL
SELECT 'region' AS dimension, region AS value, count(*) AS n FROM flat GROUP BY region
"""

ROW_COUNT_SQL = "SELECT count(*) AS n FROM txn_records"

SUMMARY_STATS_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       count(*) AS "count", min(amount) AS min_amount, max(amount) AS max_amount
FROM flat
"""

PRODUCT_STATS_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL})
SELECT product, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN count(amount) > 0 THEN {_MEAN_2DP} END AS avg_sale_price,
       count(amount) AS units_sold
FROM flat GROUP BY product
"""

# Event date: ISO-8601 text (date, optional T or space and time, optional Z or offset) in UTC.
EVENT_DATE_SQL = r"""
CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?')
     THEN CAST(timezone('UTC', TRY_CAST(
          CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}') THEN "timestamp" || 'T00:00:00+00:00'
               WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
               ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ)) AS DATE)
END
"""

DAILY_SUMMARY_SQL = f"""
WITH flat AS ({FLAT_TRANSACTIONS_SQL}),
dated AS (SELECT *, {EVENT_DATE_SQL} AS transaction_date FROM flat)
SELECT transaction_date, region, product, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS daily_revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_value,
       count(*) FILTER (WHERE promotion_applied) AS promo_transactions
FROM dated GROUP BY transaction_date, region, product
"""
