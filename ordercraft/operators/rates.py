"""Exchange-rate tables from payload entries: load, validate, upsert, audit.

Input is :func:`ordercraft.sources.rates.rate_entries`. The rate table has one
row per (rate_date, currency). Within a payload only the last occurrence of a
repeated date key counts; null rates are dropped; across payloads the entry
fetched last (ties: higher fetch id) wins, even when it changes a value.

All steps are aggregations keyed by (rate_date, currency) with partial
aggregation, or windows over that key, whose size is bounded by days times
currencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["rate_date", "currency"]


class InvalidRates(ValueError):
    """A rate table that is empty, has NULLs or repeats a key."""


def effective_entries(entries: DataFrame) -> DataFrame:
    """Entries that can win: last occurrence of their date key, non-null rate."""
    return entries.where(
        F.col("last_occurrence") & F.col("currency").isNotNull() & F.col("rate_text").isNotNull()
    )


def dropped_null_entries(entries: DataFrame) -> DataFrame:
    """The null-rate entries that loading drops, for the load report."""
    return entries.where(
        F.col("last_occurrence") & F.col("currency").isNotNull() & F.col("rate_text").isNull()
    ).select("fetch_id", "date_key", "currency")


def latest_rates(entries: DataFrame) -> DataFrame:
    """One rate per (rate_date, currency): the latest fetch wins."""
    eff = effective_entries(entries)
    winner = F.max_by("rate_to_eur", F.struct("fetched_at", "fetch_id"))
    return eff.groupBy(*KEY).agg(winner.alias("rate_to_eur")).select(*KEY, "rate_to_eur")


def rates_in_window(rates: DataFrame, symbols=None, start=None, end=None) -> DataFrame:
    """Rates of the listed currencies inside ``[start, end]``, plus each
    currency's last rate before ``start`` so that the first days of the window
    can still be converted (a window may open on a non-trading day)."""
    src = rates if symbols is None else rates.where(F.col("currency").isin(*symbols))
    if end is not None:
        src = src.where(F.col("rate_date") <= F.lit(end).cast("date"))
    if start is None:
        return src
    start_col = F.lit(start).cast("date")
    inside = src.where(F.col("rate_date") >= start_col)
    before = (
        src.where(F.col("rate_date") < start_col)
        .groupBy("currency")
        .agg(F.max_by(F.struct(*KEY, "rate_to_eur"), "rate_date").alias("_r"))
        .select("_r.*")
    )
    return inside.unionByName(before.select(*KEY, "rate_to_eur"))


def rates_for_window(rates: DataFrame, window: DataFrame) -> DataFrame:
    """The rates that lines inside a window per currency are converted with.

    ``window`` has currency, first_date and last_date. Kept are the rate in force on the first
    date, or all if none was, and those after it up to the last date. A currency
    without a window or with NULL dates is left out.
    """
    spans = window.select("currency", F.least("first_date", "last_date").alias("start"), "last_date").where("last_date is not null")
    asked = rates.join(spans, "currency").where("rate_date <= last_date")
    in_force = F.max(F.when(F.col("rate_date") <= F.col("start"), F.col("rate_date"))).over(Window.partitionBy("currency"))
    return asked.withColumn("since", in_force).where("since is null or rate_date >= since").select(*KEY, "rate_to_eur")


def list_rates(rates: DataFrame) -> DataFrame:
    """The rate table by ascending date, then currency."""
    return rates.orderBy("rate_date", "currency")


def validate_rates(rates: DataFrame) -> int:
    """Raise :class:`InvalidRates` unless the table is non-empty, has no NULLs
    and no repeated key; returns its row count. One grouped pass answers all
    three checks."""
    nulls = F.col("rate_date").isNull() | F.col("currency").isNull() | F.col("rate_to_eur").isNull()
    per_key = rates.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.count_if(nulls).alias("bad"))
    total, repeated, null_rows = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 1), F.coalesce(F.sum("bad"), F.lit(0))
    ).first()
    if total == 0:
        raise InvalidRates("rate table is empty")
    if repeated or null_rows:
        raise InvalidRates(f"rate table breaks its key: {repeated} repeated keys, {null_rows} rows with NULLs")
    return int(total)


def rate_key_violations(entries: DataFrame) -> DataFrame:
    """(rate_date, currency) keys whose entries hold a null or disagree.

    Every occurrence counts here, repeated date keys included; identical
    values in several payloads are no violation.
    """
    src = entries.where(F.col("currency").isNotNull())
    agg = src.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("rate_to_eur").alias("n_values"),
        (F.count_if(F.col("rate_text").isNull()) > 0).alias("has_null"),
    )
    return agg.where(F.col("has_null") | (F.col("n_values") > 1))


def rate_revisions(entries: DataFrame) -> DataFrame:
    """Each time a later fetch changed the published rate of a key."""
    eff = effective_entries(entries).select(*KEY, "fetch_id", "fetched_at", "rate_to_eur")
    w = Window.partitionBy(*KEY).orderBy("fetched_at", "fetch_id")
    prev = F.lag("rate_to_eur").over(w)
    return (
        eff.withColumn("old_rate", prev)
        .where(F.col("old_rate").isNotNull() & (F.col("old_rate") != F.col("rate_to_eur")))
        .select(*KEY, "fetch_id", "old_rate", F.col("rate_to_eur").alias("new_rate"))
    )


def payload_audit(payloads: DataFrame, entries: DataFrame) -> DataFrame:
    """Per fetch: dates and entries delivered, null rates, repeated date keys,
    the date range and date keys outside the fetch window."""
    per_date = entries.groupBy("fetch_id", "date_pos").agg(
        F.first("date_key").alias("date_key"), F.first("rate_date").alias("rate_date"),
        F.first("occurrence").alias("occurrence"),
        F.first("window_start").alias("window_start"), F.first("window_end").alias("window_end"),
        F.count("currency").alias("entries"),
        F.count_if(F.col("currency").isNotNull() & F.col("rate_text").isNull()).alias("null_entries"),
    )
    outside = (F.col("rate_date") < F.col("window_start")) | (F.col("rate_date") > F.col("window_end"))
    per_fetch = per_date.groupBy("fetch_id").agg(
        F.count_distinct("date_key").alias("dates"),
        F.count_distinct(F.when(F.col("occurrence") > 1, F.col("date_key"))).alias("repeated_dates"),
        F.sum("entries").alias("entries"),
        F.sum("null_entries").alias("null_entries"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count_if(outside).alias("outside_window"),
    )
    fetches = payloads.select("fetch_id")
    j = fetches.join(per_fetch, "fetch_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "fetch_id",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
          for c in ("dates", "repeated_dates", "entries", "null_entries")],
        "first_date", "last_date",
        F.coalesce(F.col("outside_window").cast("bigint"), zero).alias("outside_window"),
    )


def upsert_rates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``stored``: new keys added, revised values win.

    A union with a priority and one keyed aggregation, so no join is needed;
    applying the same upsert twice gives the same table.
    """
    both = stored.select(*KEY, "rate_to_eur", F.lit(0).alias("_p")).unionByName(
        incoming.select(*KEY, "rate_to_eur", F.lit(1).alias("_p"))
    )
    return both.groupBy(*KEY).agg(F.max_by("rate_to_eur", "_p").alias("rate_to_eur"))
