"""Product jobs over a folder of tables: baskets and placeholder prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import products as P
from ordercraft.operators.reports import completed_lines
from ordercraft.plans.common import clean_from, converted_from, raw_lines
from ordercraft.plans.reports import CLEAN_LINES_SQL, CONVERTED_LINES_SQL, UNIT_PRICE_TYPED_SQL


def skus_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products bought in one order, and how much more often than by chance."""
    return P.bought_together(completed_lines(clean_from(spark, root)))


SKUS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (
  SELECT DISTINCT order_id, sku FROM ({CLEAN_LINES_SQL}) c
  WHERE status = 'completed' AND order_id IS NOT NULL AND sku IS NOT NULL
), single AS (SELECT sku, count(*) AS orders FROM held GROUP BY sku)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.orders::DOUBLE * b.orders) AS lift
FROM (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders_both
      FROM held x JOIN held y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY ALL) p
JOIN single a ON a.sku = sku_a JOIN single b ON b.sku = sku_b
"""


def placeholder_prices(spark: SparkSession, root: str) -> DataFrame:
    """Values such as 999999 that stand on several products at far over their usual price."""
    return P.placeholder_prices(raw_lines(spark, root))


PLACEHOLDER_PRICES_SQL = f"""
WITH priced AS (
  SELECT sku, currency, category, {UNIT_PRICE_TYPED_SQL} AS price FROM order_lines_raw
  WHERE sku IS NOT NULL AND currency IS NOT NULL
), usual AS (
  SELECT sku, currency, list_sort(list(price))[(count(*) + 1) // 2] AS usual FROM priced WHERE price > 0 GROUP BY ALL
)
SELECT price AS unit_price, count(*) AS suspect_rows, count(DISTINCT sku) AS skus, count(DISTINCT category) AS categories
FROM priced JOIN usual USING (sku, currency) WHERE price > 10 * usual
GROUP BY price HAVING count(DISTINCT sku) >= 2
"""


def abc_products(spark: SparkSession, root: str) -> DataFrame:
    """All products in classes A, B and C by their share of revenue, to decide which to keep in stock."""
    return P.abc_classes(converted_from(spark, root))


ABC_PRODUCTS_SQL = f"""
WITH sold AS (
  SELECT sku, CAST(round(sum(line_total_eur), 2) AS DECIMAL(38,2)) AS revenue_eur FROM ({CONVERTED_LINES_SQL}) c
  WHERE status = 'completed' AND sku IS NOT NULL GROUP BY sku HAVING round(sum(line_total_eur), 2) > 0
), placed AS (
  SELECT *, row_number() OVER w AS position, sum(revenue_eur) OVER w AS upto, sum(revenue_eur) OVER () AS total
  FROM sold WINDOW w AS (ORDER BY revenue_eur DESC, sku ROWS UNBOUNDED PRECEDING)
)
SELECT position, sku, revenue_eur, upto::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (upto - revenue_eur) * 100 < total * 80 THEN 'A' WHEN (upto - revenue_eur) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM placed
"""
