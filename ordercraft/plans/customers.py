"""Customer-level jobs over a folder of tables: identities and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import approx as A
from ordercraft.operators import identity as I
from ordercraft.operators.cohorts import retention_by_cohort
from ordercraft.operators.reports import completed_lines
from ordercraft.plans.common import clean_from, converted_from, raw_lines
from ordercraft.plans.reports import CLEAN_LINES_SQL


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer id variants grouped through shared orders or e-mail addresses."""
    return I.identity_groups(raw_lines(spark, root))


def email_customer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses used by more than one customer id."""
    return I.email_conflicts(raw_lines(spark, root))


EMAIL_CUSTOMER_CONFLICTS_SQL = """
SELECT lower(trim(customer_email)) AS email, count(DISTINCT customer_id) AS customers
FROM order_lines_raw
WHERE customer_email IS NOT NULL AND lower(trim(customer_email)) <> ''
  AND customer_id IS NOT NULL AND customer_id <> ''
GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buying customers per order day."""
    return A.approx_distinct_customers_daily(clean_from(spark, root))


def approx_eur_line_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed EUR line amounts per country."""
    return A.approx_line_quantiles(converted_from(spark, root))


def approx_top_skus(spark: SparkSession, root: str) -> DataFrame:
    """The 20 SKUs on the most completed clean lines, with line counts."""
    return A.top_skus_by_lines(clean_from(spark, root), 20)


def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers who first bought in a month that buys again in each later month."""
    return retention_by_cohort(completed_lines(clean_from(spark, root)))


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customer_id, year(order_ts) * 12 + month(order_ts) - 1 AS m FROM ({CLEAN_LINES_SQL}) c
  WHERE status = 'completed' AND customer_id IS NOT NULL
), placed AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS first FROM bought)
SELECT make_date(first // 12, first % 12 + 1, 1) AS cohort_month, CAST(m - first AS INTEGER) AS months_later,
       count(*) AS customers, max(size) AS cohort_size, count(*) / max(size) AS retention
FROM placed JOIN (SELECT first, count(DISTINCT customer_id) AS size FROM placed GROUP BY first) USING (first)
GROUP BY first, m
"""
