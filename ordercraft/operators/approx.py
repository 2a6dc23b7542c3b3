"""Approximate reports built on mergeable sketches.

Each sketch is built per task and merged in the final aggregation, so a hot
day, country or SKU costs one small sketch per task, never one task holding
every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.reports import completed_lines, ranked

# HLL sketch size: 2^16 buckets, about 0.4% relative standard error, and exact
# coupon counting while a group holds few distinct values.
HLL_LG_K = 16
# Rank accuracy of percentile sketches: rank error about 1 / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(clean: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct buying customers per order day (HLL sketches)."""
    src = completed_lines(clean).where(F.col("customer_id").isNotNull())
    return src.groupBy(F.col("order_ts").cast("date").alias("order_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers")
    )


def approx_line_quantiles(converted: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact line count and approximate median, p90 and p99 of completed EUR
    line amounts per country."""
    src = completed_lines(converted).where(F.col("line_total_eur").isNotNull())
    q = F.percentile_approx(F.col("line_total_eur").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = src.groupBy("country").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select(
        "country", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def top_skus_by_lines(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs on the most completed lines, with their line counts.

    Counting per SKU is a partially aggregated shuffle whose size is bounded
    by the number of SKUs, so the counts are exact (within any tolerance).
    """
    counts = (
        completed_lines(clean).where(F.col("sku").isNotNull())
        .groupBy("sku").agg(F.count(F.lit(1)).cast("double").alias("lines"))
    )
    return ranked(counts, [F.desc("lines"), F.asc("sku")], k).select("sku", "lines")
