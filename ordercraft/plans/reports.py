"""Report jobs over a folder of tables: clean lines, EUR conversion, reports.

Each function takes ``(spark, root)`` and returns the report as a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables (views named like the tables); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.parsing import EUR_TYPE
from ordercraft.operators import reports as R
from ordercraft.operators.asof import rate_calendar
from ordercraft.plans import jobs
from ordercraft.plans.common import AS_OF, clean_from, converted_from, raw_lines, stored_rates
from ordercraft.sources.store import published_dir, read_table

# --- DuckDB statements of the shared steps -----------------------------------

# Typing rules of the clean step, one DuckDB expression per typed field.
ORDER_TS_TYPED_SQL = r"""CASE
    WHEN regexp_matches(order_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
      THEN try_cast(regexp_extract(order_ts, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]*)', 1) AS TIMESTAMP)
    WHEN regexp_full_match(order_ts, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(order_ts, '%d/%m/%Y %H:%M')
    WHEN regexp_full_match(order_ts, '[0-9]+')
      THEN make_timestamp(try_cast(order_ts AS BIGINT) * 1000000)
  END"""
QTY_TYPED_SQL = "CASE WHEN regexp_full_match(trim(qty), '-?[0-9]+') THEN try_cast(trim(qty) AS INTEGER) END"
UNIT_PRICE_TYPED_SQL = r"""CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+(\.[0-9]+)?')
       THEN try_cast(trim(unit_price) AS DECIMAL(12,4)) END"""
FX_REFERENCE_DATE_TYPED_SQL = """CASE WHEN regexp_full_match(trim(fx_reference_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(trim(fx_reference_date) AS DATE) END"""

# The 14 typed columns of every raw line, before filtering and merging.
PARSED_LINES_SQL = f"""
SELECT
  order_id,
  CASE WHEN customer_id = '' THEN NULL ELSE customer_id END AS customer_id,
  customer_email,
  {ORDER_TS_TYPED_SQL} AS order_ts,
  status, channel, sku, product_name,
  COALESCE(category, 'Unknown') AS category,
  {QTY_TYPED_SQL} AS qty,
  {UNIT_PRICE_TYPED_SQL} AS unit_price,
  currency, country,
  {FX_REFERENCE_DATE_TYPED_SQL} AS fx_reference_date
FROM order_lines_raw
"""

# The clean line table: typed, filtered, merged, with the line total.
CLEAN_LINES_SQL = f"""
SELECT *, CAST(qty * unit_price AS DECIMAL(23,4)) AS line_total FROM (
  SELECT DISTINCT * FROM ({PARSED_LINES_SQL}) p
  WHERE status IS NOT NULL AND status <> 'test' AND qty > 0 AND unit_price > 0
    AND unit_price <> 999999 AND order_ts IS NOT NULL
) d
"""

# Clean lines with the as-of rate and the EUR amount.
CONVERTED_LINES_SQL = f"""
SELECT c.*, r.rate_date, r.rate_to_eur,
  CASE WHEN c.currency = 'EUR' THEN CAST(c.line_total AS DECIMAL(38,12))
       ELSE CAST(c.line_total / r.rate_to_eur AS DECIMAL(38,12)) END AS line_total_eur
FROM ({CLEAN_LINES_SQL}) c
ASOF LEFT JOIN fx_rates r
  ON (CASE WHEN c.currency <> 'EUR' THEN c.currency END) = r.currency
 AND c.fx_reference_date >= r.rate_date
"""

_CONV = f"({CONVERTED_LINES_SQL}) x"
_CLEAN = f"({CLEAN_LINES_SQL}) x"
_MONEY = "CAST(ROUND(SUM(line_total_eur), 2) AS DECIMAL(38,2))"


# --- clean lines ---------------------------------------------------------------

def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean lines of ``root`` and the quarantined ones beside them; returns the clean table."""
    warehouse = published_dir(spark, "clean")
    jobs.publish_clean(spark, raw_lines(spark, root), warehouse)
    return read_table(spark, jobs.table(warehouse, "orders_clean"))


CLEAN_ORDERS_SQL = CLEAN_LINES_SQL


def orders_clean_eur(spark: SparkSession, root: str) -> DataFrame:
    """Every clean line with the rate date used and its EUR amount, unrounded."""
    conv = converted_from(spark, root)
    cols = [c for c in conv.columns if c not in ("rate_to_eur", "line_total_eur")]
    return conv.select(*cols, F.col("line_total_eur").cast(EUR_TYPE).alias("line_total_eur"))


ORDERS_CLEAN_EUR_SQL = f"SELECT * EXCLUDE (rate_to_eur) FROM {_CONV}"


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw and clean counts and the kept rows that reports exclude."""
    return R.cleaning_audit(raw_lines(spark, root))


CLEANING_AUDIT_SQL = f"""
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS dropped_rows,
       c.null_customer, c.refunded, c.unknown_category
FROM (SELECT count(*) AS n FROM order_lines_raw) r,
     (SELECT count(*) AS n,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
             count(*) FILTER (WHERE status = 'refunded') AS refunded,
             count(*) FILTER (WHERE category = 'Unknown') AS unknown_category
      FROM {_CLEAN}) c
"""


# --- the published reports ------------------------------------------------------

def customer_spend_eur(spark: SparkSession, root: str) -> DataFrame:
    """Publish the total completed spend per customer in EUR; returns it in report order."""
    report = R.customer_spend(converted_from(spark, root))
    return jobs.publish_report(report, published_dir(spark, "spend"), "customer_spend_eur", "total_spend_eur", "customer_id")


CUSTOMER_SPEND_EUR_SQL = f"""
SELECT customer_id, {_MONEY} AS total_spend_eur FROM {_CONV}
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY customer_id ORDER BY total_spend_eur DESC NULLS FIRST, customer_id
"""


def country_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Publish Books and Electronics revenue per country, above 40,000 EUR unrounded; returns it in report order."""
    report = R.country_revenue_above(converted_from(spark, root))
    return jobs.publish_report(report, published_dir(spark, "revenue"), "country_category_revenue", "total_revenue_eur", "country")


COUNTRY_CATEGORY_REVENUE_SQL = f"""
SELECT country, {_MONEY} AS total_revenue_eur FROM {_CONV}
WHERE status = 'completed' AND category IN ('Books', 'Electronics')
GROUP BY country HAVING SUM(line_total_eur) > 40000
ORDER BY total_revenue_eur DESC NULLS FIRST, country
"""


def country_revenue_all(spark: SparkSession, root: str) -> DataFrame:
    """Books and Electronics revenue for every country, without a threshold."""
    return R.country_revenue(converted_from(spark, root))


COUNTRY_REVENUE_ALL_SQL = f"""
SELECT country, {_MONEY} AS total_revenue_eur FROM {_CONV}
WHERE status = 'completed' AND category IN ('Books', 'Electronics')
GROUP BY country ORDER BY total_revenue_eur DESC NULLS FIRST, country
"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten first customers of the spend report."""
    return R.top_customers(customer_spend_eur(spark, root), 10)


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spend_eur DESC NULLS FIRST, customer_id) AS rank,
       customer_id, total_spend_eur
FROM ({CUSTOMER_SPEND_EUR_SQL}) s
ORDER BY rank LIMIT 10
"""


def report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Customers in the spend report, non-EUR clean lines, countries above the threshold."""
    return R.report_audit(converted_from(spark, root))


REPORT_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM ({CUSTOMER_SPEND_EUR_SQL}) a) AS customers,
       (SELECT count(*) FROM {_CLEAN} WHERE currency <> 'EUR') AS non_eur_lines,
       (SELECT count(*) FROM ({COUNTRY_CATEGORY_REVENUE_SQL}) b) AS countries_above
"""


# --- breakdowns -----------------------------------------------------------------

def country_category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per country and category, all categories."""
    return R.country_category_breakdown(converted_from(spark, root))


COUNTRY_CATEGORY_BREAKDOWN_SQL = f"""
SELECT country, category, count(*) AS lines, {_MONEY} AS revenue_eur FROM {_CONV}
WHERE status = 'completed' GROUP BY country, category
"""


def channel_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per country and sales channel."""
    return R.channel_revenue_by_country(converted_from(spark, root))


CHANNEL_REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, channel, count(*) AS lines, {_MONEY} AS revenue_eur FROM {_CONV}
WHERE status = 'completed' GROUP BY country, channel
"""


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per calendar month of order time and country."""
    return R.monthly_revenue_by_country(converted_from(spark, root))


MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, country, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, {_MONEY} AS revenue_eur
FROM {_CONV} WHERE status = 'completed' GROUP BY 1, 2
"""


def daily_revenue_eur(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per order day."""
    return R.daily_revenue(converted_from(spark, root))


DAILY_REVENUE_EUR_SQL = f"""
SELECT CAST(order_ts AS DATE) AS order_day, count(*) AS lines, {_MONEY} AS revenue_eur
FROM {_CONV} WHERE status = 'completed' GROUP BY 1
"""


def order_totals_eur(spark: SparkSession, root: str) -> DataFrame:
    """Total EUR value and line count of each completed order."""
    return R.order_totals(converted_from(spark, root))


ORDER_TOTALS_EUR_SQL = f"""
SELECT order_id, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       min(order_ts) AS first_ts, {_MONEY} AS total_eur
FROM {_CONV} WHERE status = 'completed' GROUP BY order_id
"""


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer first and last order, order and line counts, total spend."""
    return R.customer_lifetime(converted_from(spark, root))


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT customer_id, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(DISTINCT order_id) AS orders, count(*) AS lines, {_MONEY} AS total_spend_eur
FROM {_CONV} WHERE status = 'completed' AND customer_id IS NOT NULL GROUP BY customer_id
"""


def refund_share_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of refunded lines among completed and refunded lines."""
    return R.refund_share(clean_from(spark, root))


REFUND_SHARE_BY_COUNTRY_CATEGORY_SQL = f"""
SELECT country, category,
       count(*) FILTER (WHERE status = 'completed') AS completed_lines,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_lines,
       (count(*) FILTER (WHERE status = 'refunded')) / count(*) AS refund_share
FROM {_CLEAN} WHERE status IN ('completed', 'refunded') GROUP BY country, category
"""


def top_skus_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The 20 SKUs with the highest completed EUR revenue."""
    return R.top_skus_by_revenue(converted_from(spark, root), 20)


TOP_SKUS_BY_REVENUE_SQL = f"""
SELECT row_number() OVER (ORDER BY revenue_eur DESC, sku) AS rank, sku, units, revenue_eur FROM (
  SELECT sku, CAST(sum(qty) AS BIGINT) AS units, {_MONEY} AS revenue_eur FROM {_CONV}
  WHERE status = 'completed' AND sku IS NOT NULL GROUP BY sku
) s WHERE revenue_eur IS NOT NULL ORDER BY rank LIMIT 20
"""


def currency_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of clean lines in each currency per country."""
    return R.currency_mix(clean_from(spark, root))


CURRENCY_MIX_BY_COUNTRY_SQL = f"""
SELECT country, currency, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM {_CLEAN} GROUP BY country, currency
"""


# --- conversion checks ----------------------------------------------------------

def rate_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which rate date converted each foreign-currency line: exact, earlier or none."""
    return R.rate_match(converted_from(spark, root))


RATE_MATCH_AUDIT_SQL = f"""
SELECT order_id, sku, currency, fx_reference_date, line_total, rate_date, rate_to_eur,
       CASE WHEN rate_date IS NULL THEN 'none' WHEN rate_date = fx_reference_date THEN 'exact'
            ELSE 'earlier' END AS match,
       CAST(fx_reference_date - rate_date AS INTEGER) AS days_back
FROM {_CONV} WHERE currency IS NULL OR currency <> 'EUR'
"""


def conversion_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines that cannot be converted, by currency and reason."""
    return R.conversion_gaps(converted_from(spark, root), stored_rates(spark, root))


CONVERSION_GAPS_SQL = f"""
SELECT currency,
       CASE WHEN currency IS NULL THEN 'null_currency'
            WHEN fx_reference_date IS NULL THEN 'null_date'
            WHEN currency NOT IN (SELECT currency FROM fx_rates) THEN 'unknown_currency'
            ELSE 'before_first_rate' END AS reason,
       count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,4)) AS amount
FROM {_CONV} WHERE line_total_eur IS NULL GROUP BY 1, 2
"""


def fx_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Range of reference dates in the clean lines and rows dated after today."""
    return R.date_coverage(clean_from(spark, root), AS_OF)


FX_DATE_COVERAGE_SQL = f"""
SELECT min(fx_reference_date) AS min_date, max(fx_reference_date) AS max_date,
       count(DISTINCT fx_reference_date) AS distinct_dates,
       count(*) FILTER (WHERE fx_reference_date > DATE '{AS_OF.isoformat()}') AS future_rows
FROM {_CLEAN}
"""


def required_rate_window(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign currency, the rate dates the clean lines need, capped at today."""
    return R.required_rate_window(clean_from(spark, root), AS_OF)


REQUIRED_RATE_WINDOW_SQL = f"""
SELECT currency, min(fx_reference_date) AS first_date,
       CASE WHEN max(fx_reference_date) IS NOT NULL
            THEN least(max(fx_reference_date), DATE '{AS_OF.isoformat()}') END AS last_date,
       count(*) AS lines
FROM {_CLEAN} WHERE currency <> 'EUR' GROUP BY currency
"""


def daily_rate_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day up to today with the last published rate per currency."""
    cal = rate_calendar(stored_rates(spark, root), AS_OF.isoformat())
    return cal.select(
        "day", "currency", "rate_date", "rate_to_eur",
        (F.col("day") != F.col("rate_date")).alias("carried"),
    )


DAILY_RATE_CALENDAR_SQL = f"""
SELECT d.day, d.currency, r.rate_date, r.rate_to_eur, d.day <> r.rate_date AS carried FROM (
  SELECT currency, CAST(unnest(generate_series(min(rate_date), DATE '{AS_OF.isoformat()}',
                                               INTERVAL 1 DAY)) AS DATE) AS day
  FROM fx_rates GROUP BY currency
) d ASOF JOIN fx_rates r ON d.currency = r.currency AND d.day >= r.rate_date
"""


def currency_exposure_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and original currency: completed amounts, EUR value, effective rate."""
    return R.currency_exposure(converted_from(spark, root))


CURRENCY_EXPOSURE_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, currency, count(*) AS lines,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS amount, {_MONEY} AS amount_eur,
       CAST(sum(line_total) FILTER (WHERE line_total_eur IS NOT NULL) AS DOUBLE)
         / CAST(sum(line_total_eur) AS DOUBLE) AS effective_rate,
       count(*) FILTER (WHERE line_total_eur IS NULL) AS unconverted_lines
FROM {_CONV} WHERE status = 'completed' GROUP BY 1, 2
"""


def rate_age_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign currency: lines and EUR value by age of the rate used."""
    return R.rate_age_by_currency(converted_from(spark, root))


RATE_AGE_BY_CURRENCY_SQL = f"""
SELECT currency, CAST(fx_reference_date - rate_date AS INTEGER) AS days_back, count(*) AS lines,
       {_MONEY} AS amount_eur
FROM {_CONV} WHERE currency <> 'EUR' GROUP BY 1, 2
"""
