"""As-of join of order lines to exchange rates, and conversion to EUR.

A line is converted with the rate of its currency published on the latest
date not after its reference date. Spark has no as-of join, so two strategies
are offered:

``calendar`` (default, for date keys)
    The rate table is expanded into one row per currency and calendar day,
    carrying each rate forward until the next one. Every currency's calendar
    runs to the last rate date of the whole table, and a line's lookup day is
    its reference date capped at that date, so lines dated after the last rate
    still find it. The as-of join becomes an equi-join on (currency, day): one
    hash probe per line. The calendar grows with the number of days and
    currencies, not with the orders; its size is computed before it is
    broadcast. Above the limit the join is a shuffle join: lines that need no
    lookup (base currency, NULL currency or date) get a never-matching key
    spread by a row hash instead of piling up as NULL keys in one partition,
    every future-dated line of one currency meets its last rate, so that day
    is salted, and adaptive execution splits any other hot key.

``carry`` (any orderable time: timestamps, dates, numbers, text)
    Both sides are dealt to buckets by ranges of key and time, and sorted there
    with the right side first; ``last(..., ignorenulls)`` carries its latest row
    forward. A bucket starts with the last right row of the buckets before it,
    so a key that holds a third of all rows is spread like any other. Rows
    that need no lookup stay out of the shuffle. The others are checkpointed,
    as the ranges are chosen from them before they are dealt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from ordercraft.operators.ordering import BUCKET, bucketed
from ordercraft.sources.store import checkpoint_dir

# Default limit on calendar rows to broadcast (about 100 MB in memory).
BROADCAST_CALENDAR_ROWS = 2_000_000

# Salts for the last rate day in a shuffle as-of join (all later lines meet it).
HOT_DAY_SALTS = 32

# Precision of converted amounts: quotients keep 13 decimal places.
AMOUNT_TYPE = DecimalType(38, 13)


def rate_calendar(
    rates: DataFrame,
    end: Column | str | None = None,
    by: str = "currency",
    on: str = "rate_date",
    value: str = "rate_to_eur",
) -> DataFrame:
    """One row per key and calendar day, from the key's first date to ``end``.

    Columns: ``day``, ``by``, ``on`` (the date the value was published) and
    ``value``. Without ``end`` a key's calendar stops at its own last date.
    """
    w = Window.partitionBy(by).orderBy(on)
    nxt = F.lead(on).over(w)
    last_day = F.date_sub(nxt, 1)
    if end is not None:
        end_col = F.lit(end).cast("date") if isinstance(end, str) else end
        last_day = F.coalesce(last_day, end_col)
        last_day = F.least(last_day, end_col)
    else:
        last_day = F.coalesce(last_day, F.col(on))
    spans = rates.select(by, on, value).withColumn("_last", last_day)
    if end is not None:
        spans = spans.where(F.col(on) <= F.col("_last"))
    return spans.select(
        F.explode(F.sequence(F.col(on), F.col("_last"))).alias("day"), by, on, value
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_on: str,
    right_on: str,
    when: Column | None = None,
    left_by: str | None = None,
    strategy: str = "calendar",
    broadcast_rows: int = BROADCAST_CALENDAR_ROWS,
) -> DataFrame:
    """Left as-of join: each left row gets the right row with the same key and
    the latest ``right_on`` not after ``left_on`` (no tolerance).

    Rows failing ``when``, or with a NULL key or time, keep NULLs. Returns the
    left columns plus every right column except the key. The left row count is
    preserved. Two different right rows with one key and time are an error.
    """
    kinds = left.schema[left_on].dataType, right.schema[right_on].dataType
    if strategy == "calendar" and kinds != (DateType(), DateType()):
        raise TypeError(f"each of {left_on} and {right_on} must be a date to be looked up by day")
    if kinds[0] != kinds[1]:
        raise TypeError(f"{left_on} and {right_on} must have one type, not {kinds[0]} and {kinds[1]}")
    left_by = left_by or by
    values = [c for c in right.columns if c not in (by,)]
    if strategy == "calendar":
        return _asof_calendar(left, right, by, left_on, right_on, when, left_by, values, broadcast_rows)
    if strategy == "carry":
        return _asof_carry(left, right, by, left_on, right_on, when, left_by, values)
    raise ValueError(f"unknown as-of strategy {strategy!r}")


def _asof_calendar(left, right, by, left_on, right_on, when, left_by, values, broadcast_rows):
    others = [c for c in values if c != right_on]
    # A valid right side has one row per key and day. Exact copies are dropped,
    # but of two different values neither may win by chance.
    right = right.distinct()
    days = right.groupBy(by, right_on).agg(F.count(F.lit(1)).alias("n"))
    stats = days.agg(
        F.min(right_on).alias("lo"), F.max(right_on).alias("hi"), F.count_distinct(by).alias("keys"), F.max("n").alias("most")
    ).first()
    if stats.most and stats.most > 1:
        raise ValueError(f"different values share one {by} and {right_on}")
    if stats is None or stats.hi is None:
        out = left
        for c in values:
            out = out.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
        return out
    size = ((stats.hi - stats.lo).days + 1) * stats.keys
    # Carry every value column forward: pack them so the calendar carries one struct.
    packed = right.select(by, right_on, F.struct(*others).alias("_v")) if others else right.select(by, right_on)
    cal = rate_calendar(packed, F.lit(stats.hi), by=by, on=right_on, value="_v" if others else right_on)
    cal = cal.select(
        F.col(by).alias("_k"), F.col("day").alias("_d"), F.col(right_on).alias("_on"),
        *([F.col("_v")] if others else []),
    )
    key = F.col(left_by)
    if when is not None:
        key = F.when(when, key)
    t = F.col(left_on).cast("date")
    # least() skips NULLs, so keep a NULL time NULL explicitly.
    day = F.when(t.isNotNull(), F.least(t, F.lit(stats.hi)))
    if size <= broadcast_rows:
        cal = F.broadcast(cal)
        probe = left.withColumn("_lk", key).withColumn("_ld", day)
        cond = (probe["_lk"] == cal["_k"]) & (probe["_ld"] == cal["_d"])
    else:
        # Shuffle join. Rows that need no lookup (base currency, NULL key or
        # time) would all hash to one partition as NULL keys: give them a key
        # that matches nothing, spread by a hash of the row instead. Lines
        # dated after the last rate all meet that one calendar day, a known
        # hot key: salt it, replicating only the last day's calendar rows.
        row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
        no_lookup = key.isNull() | day.isNull()
        key = F.when(no_lookup, F.concat(F.lit("\u0000"), row_hash.cast("string"))).otherwise(key.cast("string"))
        last_day = F.lit(stats.hi)
        salt = F.when(day == last_day, F.pmod(row_hash, F.lit(HOT_DAY_SALTS))).otherwise(F.lit(0))
        probe = left.withColumn("_lk", key).withColumn("_ld", day).withColumn("_ls", salt)
        salts = F.when(F.col("_d") == last_day, F.sequence(F.lit(0), F.lit(HOT_DAY_SALTS - 1))).otherwise(F.array(F.lit(0)))
        cal = cal.withColumn("_s", F.explode(salts))
        cond = (probe["_lk"] == cal["_k"]) & (probe["_ld"] == cal["_d"]) & (probe["_ls"] == cal["_s"])
    joined = probe.join(cal, cond, "left")
    out_cols = [F.col(c) for c in left.columns] + [F.col("_on").alias(right_on)]
    out_cols += [F.col(f"_v.{c}").alias(c) for c in others]
    return joined.select(*out_cols)


def _asof_carry(left, right, by, left_on, right_on, when, left_by, values):
    others = [c for c in values if c != right_on]
    right = right.where(F.col(by).isNotNull() & F.col(right_on).isNotNull()).distinct()
    found = F.struct(right_on, *others)
    nothing = F.lit(None).cast(right.select(found).schema[0].dataType)
    looked_up = F.col(left_by).isNotNull() & F.col(left_on).isNotNull()
    if when is not None:
        looked_up = looked_up & F.coalesce(when, F.lit(False))
    row = F.struct(*[F.col(c) for c in left.columns])
    asked = left.where(looked_up).select(
        F.col(left_by).alias("_k"), F.col(left_on).alias("_t"), F.lit(1).alias("_side"),
        F.xxhash64(*left.columns).alias("_salt"), row.alias("_row"), nothing.alias("_r"))
    known = right.select(
        F.col(by).alias("_k"), F.col(right_on).alias("_t"), F.lit(0).alias("_side"), F.lit(0).cast("long").alias("_salt"),
        F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), found.alias("_r"))
    checkpoint_dir(left.sparkSession)
    rows = asked.unionByName(known).checkpoint()
    if not rows.where("_side = 0").groupBy("_k", "_t").count().where("count > 1").isEmpty():
        raise ValueError(f"different values share one {by} and {right_on}")
    # The right side comes first at equal times. The salt only spreads left rows of one time.
    buckets = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = bucketed(rows, ["_k", "_t", "_side", "_salt"], buckets)
    window = Window.partitionBy(BUCKET).orderBy("_k", "_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last(F.when(F.col("_side") == 0, F.struct("_k", "_r")), ignorenulls=True)
    carried = both.unionByName(_last_of_earlier(both.where("_side = 0"), buckets)).withColumn("_m", latest.over(window))
    matched = carried.where("_side = 1").select("_row.*", F.when(F.col("_m._k") == F.col("_k"), F.col("_m._r")).alias("_m"))
    apart = left.where(~looked_up).select(*left.columns, nothing.alias("_m"))
    return matched.unionByName(apart).select(*left.columns, *[F.col("_m")[c].alias(c) for c in [right_on, *others]])


def _last_of_earlier(known: DataFrame, buckets: int) -> DataFrame:
    """For every bucket, the last right row of the buckets before it.

    One row per bucket meets in the window here, however many rows the buckets hold.
    """
    last = known.groupBy(BUCKET).agg(F.max_by(F.struct(*[c for c in known.columns if c != BUCKET]), F.struct("_k", "_t")).alias("_last"))
    upto = F.coalesce(F.lead(BUCKET).over(Window.orderBy(BUCKET)), F.lit(buckets - 1))
    spans = last.withColumn("_upto", upto).where(F.col("_upto") > F.col(BUCKET))
    return spans.select(F.explode(F.sequence(F.col(BUCKET) + 1, "_upto")).alias(BUCKET), "_last.*")


def convert_currency(
    lines: DataFrame,
    rates: DataFrame,
    base: str = "EUR",
    amount: str = "line_total",
    out: str = "line_total_eur",
    strategy: str = "calendar",
    broadcast_rows: int = BROADCAST_CALENDAR_ROWS,
) -> DataFrame:
    """Attach ``rate_date``, ``rate_to_eur`` and the amount in the base currency.

    Base-currency amounts pass through (no rate, no rate date); others are
    divided by the as-of rate (units per 1 EUR). A NULL currency or reference
    date, or no rate on or before the date, gives NULL.
    """
    r = rates.select("currency", "rate_date", "rate_to_eur")
    is_base = F.col("currency") == F.lit(base)
    joined = asof_join(
        lines, r, by="currency", left_on="fx_reference_date", right_on="rate_date",
        when=~is_base, strategy=strategy, broadcast_rows=broadcast_rows,
    )
    converted = F.when(is_base, F.col(amount).cast(AMOUNT_TYPE)).otherwise(
        (F.col(amount) / F.col("rate_to_eur")).cast(AMOUNT_TYPE)
    )
    return joined.withColumn(out, converted)
