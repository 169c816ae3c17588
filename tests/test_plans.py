"""Physical plan shapes that matter at scale."""

from ledgerline.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_stores_is_bounded_top_n(spark, sf001):
    plan = _plan(reports.top_stores_report(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for fn in (reports.revenue_by_region_report, reports.daily_summary_report, reports.trend_by_period_report):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.value_counts_report(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_id" not in scan and "amount" not in scan
