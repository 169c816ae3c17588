"""Results that must not change with the size of the input or the layout of its files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import  rankings
from ledgerline.plans import batch_jobs
from ledgerline.session import work_location


def test_share_is_null_when_refunds_cancel_all_revenue(spark):
    flat = spark.createDataFrame([("A", 5), ("B", -5)], "product string, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    assert [r.share for r in rankings.revenue_share(flat).collect()] == [None, None]


def test_enrichment_takes_any_target_and_can_run_again(spark, data_root):
    target, tables = work_location(spark, "any") + "/new.place", f"{data_root}/sf0.001"
    assert batch_jobs.etl_enrich_job(spark, tables, target_path=target).count() == batch_jobs.etl_enrich_job(spark, tables, target_path=target).count() > 0
