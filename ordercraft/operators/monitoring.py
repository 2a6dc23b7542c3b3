"""Freshness and health checks over the refresh log, row-count history and rates.

Clock-dependent checks take ``as_of`` explicitly so that a rerun for a past
day gives the same answer. Run times are zoned timestamps; days are UTC dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.parsing import hours_between, utc_date
from ordercraft.operators.asof import rate_calendar


def _ts(value) -> F.Column:
    """A zoned timestamp literal for an instant; naive datetimes are read as UTC.

    Built from epoch seconds, so the session time zone cannot shift it.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    return F.lit(value).cast("timestamp")


def run_staleness(runs: DataFrame, as_of, max_age_hours: float) -> DataFrame:
    """Is the job stale? Latest run, latest success and hours since it.

    "Latest" is by run time, not id. No success at all counts as stale.
    """
    agg = runs.agg(
        F.max("run_at").alias("last_run_at"),
        F.max(F.when(F.col("status") == "success", F.col("run_at"))).alias("last_success_at"),
    )
    hours = hours_between(_ts(as_of), F.col("last_success_at"))
    return agg.select(
        "last_run_at", "last_success_at", hours.alias("hours_since_success"),
        F.coalesce(hours > F.lit(max_age_hours), F.lit(True)).alias("stale"),
    )


def row_count_drift(counts: DataFrame, min_ratio: float) -> DataFrame:
    """Published tables whose row count fell below ``min_ratio`` of the
    previous recorded count. Identical history rows count once; NULL counts
    are ignored."""
    src = counts.where(F.col("row_count").isNotNull()).distinct()
    w = Window.partitionBy("table_name").orderBy("run_at")
    with_prev = src.withColumn("previous_count", F.lag("row_count").over(w))
    return with_prev.where(F.col("row_count") < F.lit(min_ratio) * F.col("previous_count")).select(
        "table_name", "run_at", "previous_count", "row_count",
        F.try_divide(F.col("row_count").cast("double"), F.col("previous_count").cast("double")).alias("ratio"),
    )


def compared_counts(now: DataFrame, history: DataFrame, min_ratio: float) -> DataFrame:
    """Row counts of one run beside the last recorded ones of each table.

    Both sides have run_at, table_name and row_count. The previous count is the latest one before
    the run; of several at one time, the largest. Without one, the table has not shrunk.
    """
    earlier = history.select("table_name", F.col("run_at").alias("then"), F.col("row_count").alias("rows")).where("rows is not null")
    before = F.max(F.when(F.col("then") < F.col("run_at"), F.struct("then", "rows")))["rows"]
    previous = now.select("table_name", "run_at").join(earlier, "table_name").groupBy("table_name").agg(before.alias("previous_count"))
    return now.join(previous, "table_name", "left").select(
        "run_at", "table_name", "row_count", "previous_count",
        F.try_divide(F.col("row_count").cast("double"), F.col("previous_count").cast("double")).alias("ratio"),
        F.coalesce(F.col("row_count") < F.lit(min_ratio) * F.col("previous_count"), F.lit(False)).alias("shrunk"))


def missed_refresh_days(runs: DataFrame, as_of) -> DataFrame:
    """UTC days from the first run to ``as_of`` without any successful run,
    with that day's failure count (0 when nothing ran)."""
    per_day = runs.groupBy(utc_date("run_at").alias("day")).agg(
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "failure").alias("failures"),
    )
    end = F.lit(as_of).cast("date")
    days = (
        per_day.agg(F.min("day").alias("lo"))
        .where(F.col("lo") <= end)
        .select(F.explode(F.sequence("lo", end)).alias("day"))
    )
    j = days.join(per_day, "day", "left")
    return j.where(F.coalesce(F.col("successes"), F.lit(0)) == 0).select(
        "day", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")
    )


def failure_summary(runs: DataFrame) -> DataFrame:
    """Failed runs by error type (the detail up to its first ': ')."""
    error_type = F.substring_index(F.col("detail"), ": ", 1)
    return (
        runs.where(F.col("status") == "failure")
        .groupBy(error_type.alias("error_type"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("run_at").alias("first_at"),
            F.max("run_at").alias("last_at"),
        )
    )


def rate_staleness(rates: DataFrame, as_of, max_age_days: int) -> DataFrame:
    """Per currency: its last rate date, days behind ``as_of`` and whether stale."""
    agg = rates.groupBy("currency").agg(F.max("rate_date").alias("last_rate_date"))
    behind = F.datediff(F.lit(as_of).cast("date"), F.col("last_rate_date"))
    return agg.select(
        "currency", "last_rate_date", behind.alias("days_behind"),
        (behind > F.lit(max_age_days)).alias("stale"),
    )


def rate_gap_days(rates: DataFrame, as_of) -> DataFrame:
    """Weekdays, from each currency's first rate to ``as_of``, with no rate
    published that day: holidays, feed outages, or a feed that stopped.

    Each row names the rate a conversion on that day would carry forward and
    how many days old it is. Built on the rate calendar, so its size is days
    times currencies.
    """
    cal = rate_calendar(rates, F.lit(as_of).cast("date"))
    weekday = ~F.dayofweek("day").isin(1, 7)
    return cal.where(weekday & (F.col("day") != F.col("rate_date"))).select(
        "currency", "day", F.col("rate_date").alias("carried_from"),
        F.datediff("day", "rate_date").alias("days_since_rate"),
    )


def refresh_sla_by_day(runs: DataFrame, due_hour: int = 6) -> DataFrame:
    """Per UTC day with runs: attempts, the first successful run, how many
    minutes after ``due_hour``:00 UTC it was recorded (negative when early),
    and the failures before it (all of the day's failures when none
    succeeded). Two keyed aggregations by day; no group is collected."""
    dated = runs.withColumn("day", utc_date("run_at"))
    per_day = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("status") == "success", F.col("run_at"))).alias("first_success_at"),
    )
    before = dated.join(per_day.select("day", "first_success_at"), "day").groupBy("day").agg(
        F.count_if((F.col("status") == "failure") & (
            F.col("first_success_at").isNull() | (F.col("run_at") < F.col("first_success_at"))
        )).alias("failures_before_success")
    )
    due = F.unix_date("day").cast("long") * F.lit(86400) + F.lit(due_hour * 3600)
    return per_day.join(before, "day").select(
        "day", "attempts", "first_success_at",
        ((F.unix_seconds("first_success_at") - due) / F.lit(60.0)).alias("minutes_late"),
        "failures_before_success",
    )
