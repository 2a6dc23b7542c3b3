"""How the EUR value of the same lines changed as rates became known.

Two times matter: the day that a rate is for, and the fetch that delivered it. Lines are summed
once per currency and reference day. From then on the work grows with fetches, days and
currencies, and not with orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.parsing import round_money
from ordercraft.operators.asof import AMOUNT_TYPE
from ordercraft.operators.rates import effective_entries
from ordercraft.sources.store import checkpoint_dir


def _delivered_days(entries: DataFrame, last_day) -> DataFrame:
    """Per fetch, currency and day, the latest rate of that fetch for the day or an earlier one."""
    rates = effective_entries(entries).where("rate_date is not null").select(
        F.struct("fetched_at", "fetch_id").alias("known"), "currency", "rate_date", "rate_to_eur")
    following = F.lead("rate_date").over(Window.partitionBy("known", "currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day).cast("date"))
    return rates.withColumn("until", until).withColumn("day", F.explode(F.sequence("rate_date", "until"))).drop("until")


def revenue_by_fetch(lines: DataFrame, entries: DataFrame, fetches: DataFrame, base: str = "EUR") -> DataFrame:
    """Value of ``lines`` in the base currency after each fetch, and its change.

    After a fetch, the rates are those of all fetches so far, later ones overriding earlier ones.
    A fetch changes a day's rate if it brings one for the same date as the rate in use, or for
    a later date that is not after the day. Only such changes are summed.
    """
    totals = [F.count(F.lit(1)).alias("n"), F.sum("line_total").cast("decimal(23,4)").alias("amount")]
    last_day = effective_entries(entries).agg(F.max("rate_date")).first()[0]
    # Later days use the last rate, so they are looked up on its date.
    day = F.when(F.col("fx_reference_date").isNotNull(), F.least("fx_reference_date", F.lit(last_day).cast("date")))
    checkpoint_dir(lines.sparkSession)
    per_day = lines.groupBy("currency", F.when(F.col("currency") != base, day).alias("day")).agg(*totals).checkpoint()
    fixed = per_day.where(F.col("currency") == base).agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("amount")).first()
    in_use = F.max(F.struct("rate_date", "known", "rate_to_eur"))
    history = Window.partitionBy("currency", "day").orderBy("known")
    used = _delivered_days(entries, last_day).join(per_day, ["currency", "day"]).select(
        "known", "n", "amount", in_use.over(history).alias("now"),
        in_use.over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    now, before = ((F.col("amount") / F.col(f"{c}.rate_to_eur")).cast(AMOUNT_TYPE) for c in ("now", "before"))
    changes = used.where("not (now <=> before)").groupBy("known").agg(
        F.sum(F.when(F.col("before").isNull(), F.col("n")).otherwise(0)).alias("lines"),
        F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("change"))
    after = fetches.select("fetch_id", "fetched_at", F.struct("fetched_at", "fetch_id").alias("known")).join(changes, "known", "left")
    # One row per fetch meets in this window.
    so_far = Window.orderBy("known")
    counted = after.withColumns({
        "converted_lines": (F.coalesce(F.sum("lines").over(so_far), F.lit(0)) + fixed[0]).cast("bigint"),
        "revenue": (F.coalesce(F.sum("change").over(so_far), F.lit(0)) + F.lit(fixed[1] or 0)).cast(AMOUNT_TYPE)})
    rounded = counted.withColumn("revenue_eur", F.when(F.col("converted_lines") > 0, round_money("revenue")))
    change = F.col("revenue_eur") - F.lag("revenue_eur").over(so_far)
    return rounded.select("fetch_id", "fetched_at", "converted_lines", "revenue_eur", change.cast("decimal(38,2)").alias("change_eur"))
