"""Jobs that win back order lines, their customers and their revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import recovery as V
from ordercraft.plans import jobs
from ordercraft.plans.common import clean_from, raw_lines, stored_rates
from ordercraft.plans.reports import CLEAN_LINES_SQL, PARSED_LINES_SQL
from ordercraft.sources.store import published_dir, read_table


def repair_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Add lines to the published clean table that were only rejected for an unusual spelling; returns these."""
    return read_table(spark, jobs.publish_repaired(spark, raw_lines(spark, root), published_dir(spark, "clean")))


_RESPELLED = r"""FROM (SELECT * REPLACE (
  regexp_replace(order_ts, '^(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)$', '\1T\2') AS order_ts,
  regexp_replace(trim(qty), '^(-?\d+)\.0+$', '\1') AS qty,
  regexp_replace(trim(unit_price), '^(\d+),(\d+)$', '\1.\2') AS unit_price) FROM order_lines_raw)"""
REPAIR_REJECTED_LINES_SQL = f"""
SELECT * FROM ({CLEAN_LINES_SQL.replace("FROM order_lines_raw", _RESPELLED)}) EXCEPT SELECT * FROM ({CLEAN_LINES_SQL})
"""


def recover_missing_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer of every clean line that names none, found through its order or e-mail address."""
    return V.recovered_customers(clean_from(spark, root))


RECOVER_MISSING_CUSTOMERS_SQL = f"""
WITH clean AS (
  SELECT *, nullif(regexp_replace(trim(customer_id), '^C-', ''), '') AS id, nullif(lower(trim(customer_email)), '') AS email
  FROM ({CLEAN_LINES_SQL}) c
), orders AS (SELECT order_id, min(id) AS lo, max(id) AS hi FROM clean WHERE id IS NOT NULL GROUP BY order_id),
emails AS (SELECT email, min(id) AS lo, max(id) AS hi FROM clean WHERE id IS NOT NULL GROUP BY email)
SELECT c.order_id, c.sku, c.order_ts, c.status, c.line_total,
  CASE WHEN o.lo IS NOT NULL THEN CASE WHEN o.lo = o.hi THEN o.lo END WHEN e.lo = e.hi THEN e.lo END AS recovered_id,
  CASE WHEN o.lo = o.hi THEN 'order' WHEN o.lo <> o.hi THEN 'ambiguous'
       WHEN e.lo = e.hi THEN 'email' WHEN e.lo <> e.hi THEN 'ambiguous' ELSE 'none' END AS source
FROM clean c LEFT JOIN orders o ON c.order_id = o.order_id LEFT JOIN emails e ON c.email = e.email WHERE c.id IS NULL
"""


def estimate_unpriced_lines(spark: SparkSession, root: str) -> DataFrame:
    """The EUR revenue lost with completed lines that have no usable price, by the last price of the product."""
    return V.estimated_revenue(raw_lines(spark, root), stored_rates(spark, root))


ESTIMATE_UNPRICED_LINES_SQL = f"""
WITH unpriced AS (
  SELECT DISTINCT * FROM ({PARSED_LINES_SQL}) p
  WHERE status = 'completed' AND qty > 0 AND order_ts IS NOT NULL AND (unit_price IS NULL OR unit_price <= 0 OR unit_price = 999999)
), known AS (
  SELECT sku, currency, order_ts AS priced_at, min(unit_price) AS price FROM ({CLEAN_LINES_SQL}) c GROUP BY ALL
), priced AS (
  SELECT u.*, k.priced_at, k.price FROM unpriced u ASOF LEFT JOIN known k
    ON u.sku = k.sku AND u.currency = k.currency AND u.order_ts >= k.priced_at
)
SELECT order_id, sku, p.currency, order_ts, qty, priced_at, price AS estimated_price,
  CAST(round(CASE WHEN p.currency = 'EUR' THEN qty * price ELSE qty * price / r.rate_to_eur END, 2) AS DECIMAL(38,2)) AS estimated_eur
FROM priced p ASOF LEFT JOIN fx_rates r
  ON (CASE WHEN p.currency <> 'EUR' THEN p.currency END) = r.currency AND p.fx_reference_date >= r.rate_date
"""
