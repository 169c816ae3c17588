"""How many customers come back after the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import event_time, utc_date


def customer_retention(records: DataFrame) -> DataFrame:
    """(cohort_month, months_since, cohort_size, active_customers, retention), one row per month with a purchase.

    A cohort is the customers whose first purchase was in that month.  Rows without a customer or an event time are no
    purchases.  Each customer's months are collected in one aggregate, combined inside each task first, so one who
    buys very often takes no more room than any other.
    """
    month = F.trunc(utc_date(event_time(F.col("timestamp"))), "month")
    purchases = records.select("customer_id", month.alias("month")).where("customer_id is not null and month is not null")
    customers = purchases.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_customers"))
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention"))
