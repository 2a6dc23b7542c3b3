"""Rate jobs over a folder of tables: load, audit and compare rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.parsing import round_money
from ordercraft.operators import rates as X
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.monitoring import rate_gap_days as gap_days
from ordercraft.operators.monitoring import rate_staleness as staleness
from ordercraft.operators.reports import attributable_lines, completed_lines, required_rate_window
from ordercraft.operators.restatement import revenue_by_fetch
from ordercraft.plans import jobs
from ordercraft.plans.common import AS_OF, clean_from, stored_rates
from ordercraft.sources.rates import rate_entries
from ordercraft.sources.store import published_dir, read_input, read_table, replace_table


def _payload_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every rate entry of every payload in ``root``."""
    return rate_entries(read_input(spark, root, "rate_payloads"))


def load_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Replace the rate table by one validated row per date and currency from all payloads; returns it."""
    warehouse = published_dir(spark, "rates")
    jobs.load_rates(spark, read_input(spark, root, "rate_payloads"), warehouse)
    return read_table(spark, jobs.table(warehouse, "fx_rates"))


def load_rates_for_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replace the rate table by the payload rates that the clean lines need up to today; returns it."""
    warehouse = published_dir(spark, "rates")
    window = required_rate_window(clean_from(spark, root), AS_OF)
    jobs.load_rates(spark, read_input(spark, root, "rate_payloads"), warehouse, window)
    return read_table(spark, jobs.table(warehouse, "fx_rates"))


def list_rates(spark: SparkSession, root: str) -> DataFrame:
    """The stored rates by date, then currency."""
    return X.list_rates(stored_rates(spark, root))


def payload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per rate fetch: dates, entries, null rates, repeated keys and window coverage."""
    payloads = read_input(spark, root, "rate_payloads")
    return X.payload_audit(payloads, rate_entries(payloads))


def rate_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rate keys in the payloads that would break a non-null, unique rate table."""
    return X.rate_key_violations(_payload_entries(spark, root))


def rate_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each time a later fetch changed a previously published rate."""
    return X.rate_revisions(_payload_entries(spark, root))


def upsert_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Merge every payload rate into a copy of the stored rate table in one step; returns the merged table."""
    warehouse = published_dir(spark, "rates")
    replace_table(stored_rates(spark, root), jobs.table(warehouse, "fx_rates"))
    jobs.upsert_rates(spark, read_input(spark, root, "rate_payloads"), warehouse)
    return read_table(spark, jobs.table(warehouse, "fx_rates"))


def rate_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Currencies whose rate feed stopped publishing (more than 4 days behind)."""
    return staleness(stored_rates(spark, root), AS_OF, 4)


RATE_STALENESS_SQL = f"""
SELECT currency, max(rate_date) AS last_rate_date,
       CAST(DATE '{AS_OF.isoformat()}' - max(rate_date) AS INTEGER) AS days_behind,
       DATE '{AS_OF.isoformat()}' - max(rate_date) > 4 AS stale
FROM fx_rates GROUP BY currency
"""


def rate_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays up to today on which a currency's feed published no rate."""
    return gap_days(stored_rates(spark, root), AS_OF)


RATE_GAP_DAYS_SQL = f"""
SELECT d.currency, d.day, r.rate_date AS carried_from, CAST(d.day - r.rate_date AS INTEGER) AS days_since_rate
FROM (
  SELECT currency, CAST(unnest(generate_series(min(rate_date), DATE '{AS_OF.isoformat()}',
                                               INTERVAL 1 DAY)) AS DATE) AS day
  FROM fx_rates GROUP BY currency
) d ASOF JOIN fx_rates r ON d.currency = r.currency AND d.day >= r.rate_date
WHERE dayofweek(d.day) NOT IN (0, 6) AND d.day <> r.rate_date
"""


def spend_change_after_rate_reload(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose EUR spend changes when the stored rates are replaced by
    the rates reloaded from the payloads.

    Both conversions run over one pass of the clean lines, and both totals come
    out of one aggregation, so the lines are cleaned and shuffled once.
    """
    clean = clean_from(spark, root)
    old = convert_currency(clean, stored_rates(spark, root), out="old_eur").drop("rate_date", "rate_to_eur")
    both = convert_currency(old, load_fx_rates(spark, root), out="new_eur")
    totals = attributable_lines(both).groupBy("customer_id").agg(
        round_money(F.sum("old_eur")).alias("old_total"),
        round_money(F.sum("new_eur")).alias("new_total"),
    )
    return totals.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).select(
        "customer_id", "old_total", "new_total",
        (F.col("new_total") - F.col("old_total")).cast("decimal(38,2)").alias("change"),
    )


def revenue_restatement_by_fetch(spark: SparkSession, root: str) -> DataFrame:
    """EUR revenue of the same completed lines after every rate fetch, and how each fetch moved it."""
    payloads = read_input(spark, root, "rate_payloads")
    return revenue_by_fetch(completed_lines(clean_from(spark, root)), rate_entries(payloads), payloads)
