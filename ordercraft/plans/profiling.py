"""Profiling jobs over the raw order lines in a folder of tables.

Each function takes ``(spark, root)``; the ``*_SQL`` constants state the same
probe in DuckDB SQL over a view ``order_lines_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import cleaning as C
from ordercraft.operators import profiling as Q
from ordercraft.plans import jobs
from ordercraft.plans.common import raw_lines
from ordercraft.plans.reports import (
    FX_REFERENCE_DATE_TYPED_SQL,
    ORDER_TS_TYPED_SQL,
    PARSED_LINES_SQL,
    QTY_TYPED_SQL,
    UNIT_PRICE_TYPED_SQL,
)
from ordercraft.sources.store import published_dir, read_table

_INT = r"'^-?[0-9]+$'"
_DEC = r"'^-?[0-9]+(\.[0-9]+)?$'"
_ISO_T = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T'"
_ISO_D = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_DIGITS = r"'^[0-9]+$'"


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the raw table in order, with their types and the row count."""
    return Q.column_profile(raw_lines(spark, root))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Five raw rows, chosen repeatably by sorting on every column."""
    return Q.sample_rows(raw_lines(spark, root), 5)


SAMPLE_ROWS_SQL = (
    "SELECT * FROM order_lines_raw ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in C.RAW_COLUMNS)
    + " LIMIT 5"
)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct value, NULL included, of the categorical columns."""
    return Q.distinct_values(raw_lines(spark, root))


DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM order_lines_raw GROUP BY {c}"
    for c in Q.CATEGORICAL
)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the key raw columns in one pass."""
    return Q.null_counts(raw_lines(spark, root))


NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {name}" for name, c in Q.NULL_PROBED.items()
) + " FROM order_lines_raw"


def pattern_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw values breaking their column's expected pattern."""
    return Q.pattern_violations(raw_lines(spark, root))


PATTERN_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM order_lines_raw "
    f"WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, {p}) GROUP BY {c}"
    for c, p in [("qty", _INT), ("unit_price", _DEC), ("order_ts", _ISO_T),
                 ("fx_reference_date", _ISO_D), ("customer_id", _DIGITS)]
)


def nonpositive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed quantities and prices that are zero or negative."""
    return Q.nonpositive_counts(raw_lines(spark, root))


NONPOSITIVE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE regexp_matches(qty, {_INT}) AND try_cast(qty AS DOUBLE) <= 0) AS qty_nonpositive,
       count(*) FILTER (WHERE regexp_matches(unit_price, {_DEC}) AND try_cast(unit_price AS DOUBLE) <= 0)
         AS price_nonpositive
FROM order_lines_raw
"""


def date_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose rate reference date is after the order's own date."""
    return Q.date_order_violations(raw_lines(spark, root))


DATE_ORDER_VIOLATIONS_SQL = f"""
SELECT count(*) FILTER (WHERE regexp_matches(order_ts, {_ISO_T}) AND regexp_matches(fx_reference_date, {_ISO_D})
  AND try_cast(fx_reference_date AS DATE) > try_cast(substr(order_ts, 1, 10) AS DATE)) AS later_rows
FROM order_lines_raw
"""


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per status value."""
    return Q.value_counts(raw_lines(spark, root), "status")


STATUS_COUNTS_SQL = "SELECT status, count(*) AS rows FROM order_lines_raw GROUP BY status"


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, sku) pairs occurring on more than one raw row."""
    return Q.duplicate_key_count(raw_lines(spark, root))


DUPLICATE_KEY_COUNT_SQL = """
SELECT count(*) AS groups FROM (
  SELECT order_id, sku FROM order_lines_raw GROUP BY order_id, sku HAVING count(*) > 1
) g
"""


def duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row whose (order_id, sku) pair repeats."""
    return Q.duplicate_key_rows(raw_lines(spark, root))


DUPLICATE_KEY_ROWS_SQL = """
SELECT order_id, sku, customer_id, order_ts, qty, unit_price, currency FROM order_lines_raw
WHERE (order_id, sku) IN (
  SELECT (order_id, sku) FROM order_lines_raw WHERE order_id IS NOT NULL AND sku IS NOT NULL
  GROUP BY order_id, sku HAVING count(*) > 1
) ORDER BY order_id, sku
"""


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Repeated combinations of the main raw fields with their counts."""
    return Q.duplicate_groups(raw_lines(spark, root))


DUPLICATE_GROUPS_SQL = f"""
SELECT {', '.join(Q.MAIN_FIELDS)}, count(*) AS rows FROM order_lines_raw
GROUP BY ALL HAVING count(*) > 1
"""


def order_customer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Orders attributed to more than one customer id."""
    return Q.dependency_violations(raw_lines(spark, root), "order_id", "customer_id",
                                   "distinct_customers", True)


ORDER_CUSTOMER_CONFLICTS_SQL = """
SELECT order_id, count(DISTINCT customer_id) AS distinct_customers FROM order_lines_raw
WHERE customer_id IS NOT NULL GROUP BY order_id HAVING count(DISTINCT customer_id) > 1
"""


def sku_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """SKUs carrying more than one product name."""
    return Q.dependency_violations(raw_lines(spark, root), "sku", "product_name", "distinct_names")


SKU_NAME_CONFLICTS_SQL = """
SELECT sku, count(DISTINCT product_name) AS distinct_names FROM order_lines_raw
GROUP BY sku HAVING count(DISTINCT product_name) > 1
"""


def hygiene_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categorical combinations with stray spaces or wrong case."""
    return Q.hygiene_violations(raw_lines(spark, root))


HYGIENE_VIOLATIONS_SQL = """
SELECT DISTINCT currency, status, channel, country FROM order_lines_raw
WHERE coalesce(currency <> trim(currency) OR currency <> upper(currency), false)
   OR coalesce(status <> trim(status), false)
   OR coalesce(channel <> trim(channel), false)
   OR coalesce(country <> trim(country) OR country <> upper(country), false)
"""


def numeric_range(spark: SparkSession, root: str) -> DataFrame:
    """Min and max price and quantity over rows where both are well formed."""
    return Q.numeric_range(raw_lines(spark, root))


NUMERIC_RANGE_SQL = f"""
SELECT min(try_cast(unit_price AS DOUBLE)) AS min_price, max(try_cast(unit_price AS DOUBLE)) AS max_price,
       min(try_cast(qty AS INTEGER)) AS min_qty, max(try_cast(qty AS INTEGER)) AS max_qty
FROM order_lines_raw WHERE regexp_matches(unit_price, {_DEC}) AND regexp_matches(qty, {_INT})
"""


def top_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 dearest raw lines priced above 10,000."""
    return Q.top_price_outliers(raw_lines(spark, root), 10000, 20)


TOP_PRICE_OUTLIERS_SQL = f"""
SELECT row_number() OVER (ORDER BY p DESC, order_id NULLS FIRST, sku NULLS FIRST, product_name NULLS FIRST,
                                   unit_price NULLS FIRST, qty NULLS FIRST) AS rank,
       order_id, sku, product_name, unit_price, qty
FROM (SELECT *, try_cast(unit_price AS DOUBLE) AS p FROM order_lines_raw
      WHERE regexp_matches(unit_price, {_DEC})) x
WHERE p > 10000 ORDER BY rank LIMIT 20
"""


def sentinel_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose price text is exactly 999999."""
    return Q.sentinel_count(raw_lines(spark, root))


SENTINEL_COUNT_SQL = "SELECT count(*) FILTER (WHERE unit_price = '999999') AS rows FROM order_lines_raw"


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw values per typed column that fail typing (a strict build would stop)."""
    return C.cast_failures(raw_lines(spark, root))


CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS failed_rows, count(DISTINCT {c}) AS distinct_values "
    f"FROM order_lines_raw WHERE {c} IS NOT NULL AND ({e}) IS NULL"
    for c, e in [("order_ts", ORDER_TS_TYPED_SQL), ("qty", QTY_TYPED_SQL),
                 ("unit_price", UNIT_PRICE_TYPED_SQL), ("fx_reference_date", FX_REFERENCE_DATE_TYPED_SQL)]
)


def timestamp_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order times by text format, with unparsable counts and parsed range."""
    return Q.timestamp_format_mix(raw_lines(spark, root))


TIMESTAMP_FORMAT_MIX_SQL = f"""
SELECT CASE WHEN order_ts IS NULL THEN 'null' WHEN regexp_matches(order_ts, {_ISO_T}) THEN 'iso'
            WHEN regexp_full_match(order_ts, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN 'day_first'
            WHEN regexp_full_match(order_ts, '[0-9]+') THEN 'epoch' ELSE 'other' END AS format,
       count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS unparsed, min(t) AS min_ts, max(t) AS max_ts
FROM (SELECT order_ts, {ORDER_TS_TYPED_SQL} AS t FROM order_lines_raw) x GROUP BY 1
"""


def parse_only_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that differ as text but type to the same line."""
    return C.parse_only_duplicates(raw_lines(spark, root))


PARSE_ONLY_DUPLICATES_SQL = f"""
SELECT order_id, sku, order_ts, qty, unit_price, raw_variants, raw_rows FROM (
  SELECT * EXCLUDE (n), count(*) AS raw_variants, sum(n) AS raw_rows FROM (
    SELECT {PARSED_LINES_SQL.split('FROM order_lines_raw')[0].replace('SELECT', '', 1)}, n
    FROM (SELECT *, count(*) AS n FROM order_lines_raw GROUP BY ALL) order_lines_raw
  ) p GROUP BY ALL HAVING count(*) >= 2
) g
"""


def rejected_lines_with_reason(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean lines and, beside them, every other raw row with its first failed rule; returns the latter."""
    warehouse = published_dir(spark, "rejected")
    jobs.publish_clean(spark, raw_lines(spark, root), warehouse)
    return read_table(spark, jobs.table(warehouse, "orders_rejected"))


REJECTED_LINES_WITH_REASON_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM ({PARSED_LINES_SQL}) p GROUP BY ALL),
r AS (SELECT *, CASE WHEN status IS NULL OR status = 'test' THEN 'status'
                     WHEN qty IS NULL OR qty <= 0 THEN 'qty'
                     WHEN unit_price IS NULL OR unit_price <= 0 THEN 'unit_price'
                     WHEN unit_price = 999999 THEN 'sentinel'
                     WHEN order_ts IS NULL THEN 'order_ts' END AS failed FROM g)
SELECT * EXCLUDE (n, failed), coalesce(failed, 'duplicate') AS reason,
       CASE WHEN failed IS NOT NULL THEN n ELSE n - 1 END AS copies
FROM r WHERE failed IS NOT NULL OR n > 1
"""


def profile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every data-quality probe over the raw lines, labelled, in one report."""
    return Q.profile_report(raw_lines(spark, root))
