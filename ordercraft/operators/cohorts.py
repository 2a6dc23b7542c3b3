"""Customers grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy in that and every later month.

    Each customer is reduced to the set of months with a purchase, partly before the shuffle, so
    an account with a third of all lines is one short list. Lines without a customer are
    left out. Months in which nobody of a cohort buys have no row.
    """
    month = F.year("order_ts") * 12 + F.month("order_ts") - 1
    active = lines.where("customer_id is not null").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    bought = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counted = bought.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Everybody buys in the first month, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counted.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"))
