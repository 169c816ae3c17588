"""Reports, trends and query-tool answers over the records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import query_tool, rankings, reports, trends
from ..operators.filters import filter_amount_range, filter_date_range, filter_equals
from ..operators.retention import customer_retention
from ..operators.transforms import dedupe_transactions, with_event_date
from ..schemas import FLAT_COLUMNS
from ..sources.records import flat_records, raw_records


def flatten_transactions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_records(spark, tables_dir)


def transactions_view(spark: SparkSession, tables_dir: str, name: str = "transactions") -> DataFrame:
    """Registers the flat rows as a temp view and selects everything from it through SQL."""
    flat_records(spark, tables_dir).createOrReplaceTempView(name)
    return spark.sql(f"SELECT {', '.join(FLAT_COLUMNS)} FROM {name}")


def dedupe_transactions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_transactions(raw_records(spark, tables_dir))


def row_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.row_count(raw_records(spark, tables_dir))


def revenue_by_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_region(flat_records(spark, tables_dir))


def product_by_channel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_by_channel(flat_records(spark, tables_dir))


def promotion_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promotion_impact(flat_records(spark, tables_dir))


def top_stores_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.top_stores(flat_records(spark, tables_dir), n)


def daily_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_summary(with_event_date(flat_records(spark, tables_dir)))


def value_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.value_counts(flat_records(spark, tables_dir))


def summary_stats_report(spark: SparkSession, tables_dir: str, filters: dict | None = None) -> DataFrame:
    return query_tool.summary_stats(flat_records(spark, tables_dir), filters)


def region_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_stats(flat_records(spark, tables_dir))


def product_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_stats(flat_records(spark, tables_dir))


def grouped_aggregate_report(
    spark: SparkSession, tables_dir: str, group_by=("region",), aggregation: str = "sum", filters=None
) -> DataFrame:
    return query_tool.grouped_aggregate(flat_records(spark, tables_dir), group_by, aggregation, filters)


def trend_revenue_report(spark: SparkSession, tables_dir: str, dimension: str = "none") -> DataFrame:
    return trends.trend(flat_records(spark, tables_dir), "revenue", dimension)


def trend_transaction_count_report(spark: SparkSession, tables_dir: str, dimension: str = "none") -> DataFrame:
    return trends.trend(flat_records(spark, tables_dir), "transaction_count", dimension)


def trend_avg_transaction_report(spark: SparkSession, tables_dir: str, dimension: str = "none") -> DataFrame:
    return trends.trend(flat_records(spark, tables_dir), "avg_transaction", dimension)


def trend_promotion_rate_report(spark: SparkSession, tables_dir: str, dimension: str = "none") -> DataFrame:
    return trends.trend(flat_records(spark, tables_dir), "promotion_rate", dimension)


def trend_by_period_report(
    spark: SparkSession, tables_dir: str, metric: str = "revenue", time_period: str = "monthly", dimension: str = "none"
) -> DataFrame:
    return trends.trend_by_period(flat_records(spark, tables_dir), metric, time_period, dimension)


def period_over_period_report(
    spark: SparkSession, tables_dir: str, metric: str = "revenue", time_period: str = "monthly", dimension: str = "none"
) -> DataFrame:
    return trends.period_over_period(flat_records(spark, tables_dir), metric, time_period, dimension)


def compare_segments_report(
    spark: SparkSession, tables_dir: str, dimension: str = "product", a: str | None = None, b: str | None = None
) -> DataFrame:
    """Compares two values of a dimension; by default the two with most rows.

    Picking the default pair is a bounded top-2 over the grouped counts.
    """
    flat = flat_records(spark, tables_dir)
    if a is None or b is None:
        top2 = (
            flat.where(F.col(dimension).isNotNull())
            .groupBy(dimension).count()
            .orderBy(F.desc("count"), F.asc(dimension))
            .limit(2)
            .collect()
        )
        names = [r[0] for r in top2] + [None, None]
        a = a if a is not None else names[0]
        b = b if b is not None else names[1]
    return trends.compare_segments(flat, dimension, a, b)


def revenue_share_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return rankings.revenue_share(flat_records(spark, tables_dir), n)


def top_products_best_regions_report(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return rankings.top_products_best_regions(flat_records(spark, tables_dir), n)


def top_transactions_report(spark: SparkSession, tables_dir: str, limit: int = 10, filters=None) -> DataFrame:
    return query_tool.top_transactions(flat_records(spark, tables_dir), limit, filters)


def filter_head_report(spark: SparkSession, tables_dir: str, limit: int = 100, filters=None) -> DataFrame:
    return query_tool.filter_head(flat_records(spark, tables_dir), limit, filters)


def results_to_json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return query_tool.results_to_json(flat_records(spark, tables_dir))


def filter_equals_report(spark: SparkSession, tables_dir: str, product=None, region=None, store_id=None) -> DataFrame:
    return filter_equals(flat_records(spark, tables_dir), product, region, store_id)


def filter_amount_range_report(spark: SparkSession, tables_dir: str, min_amount=None, max_amount=None) -> DataFrame:
    return filter_amount_range(flat_records(spark, tables_dir), min_amount, max_amount)


def filter_date_range_report(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    return filter_date_range(with_event_date(flat_records(spark, tables_dir)), date_from, date_to)


def validate_tool_requests_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..session import read_table

    return query_tool.validate_tool_requests(read_table(spark, tables_dir, "tool_requests"))


def answer_tool_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON answer per valid logged tool call, computed in bulk."""
    from ..operators.tool_answers import answer_tool_requests
    from ..session import read_table

    return answer_tool_requests(
        read_table(spark, tables_dir, "tool_requests"), flat_records(spark, tables_dir),
        read_table(spark, tables_dir, "doc_vectors"),
    )


def customer_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(raw_records(spark, tables_dir))
