"""Column expressions that type raw order-line text.

Every rule returns NULL instead of raising on malformed input, so a single bad
value never aborts a job; ``operators.cleaning.cast_failures`` counts the
values that were lost this way when a strict build is wanted.

All expressions are built from Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordercraft.functions import patterns as P

# Largest epoch second that still fits a microsecond timestamp (year 294247).
MAX_EPOCH_SECONDS = 9_223_372_036_854

PRICE_TYPE = DecimalType(12, 4)
RATE_TYPE = DecimalType(12, 6)
MONEY_TYPE = DecimalType(38, 2)
EUR_TYPE = DecimalType(38, 12)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; text with spaces is kept as it is."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp, independent of the session zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds (UTC) to a zone-less timestamp; NULL when out of range."""
    return F.when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_add("SECOND", seconds, epoch_ntz()),
    )


def parse_order_ts(c: str | Column) -> Column:
    """Order time from its three source formats.

    * starts with ``yyyy-MM-ddT``: ISO local time; fractions are kept and a
      trailing ``Z`` or offset is ignored;
    * exactly ``dd/MM/yyyy HH:mm``: day first;
    * only digits: epoch seconds in UTC, whatever the number of digits.

    Anything else, and impossible calendar days, give NULL.
    """
    c = _col(c)
    day_first_iso = F.concat(
        F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"),
        F.substring(c, 1, 2), F.lit(" "), F.substring(c, 12, 5), F.lit(":00"),
    )
    return (
        F.when(c.rlike(P.ISO_PREFIX), c.try_cast("timestamp_ntz"))
        .when(c.rlike(P.DAY_FIRST), day_first_iso.try_cast("timestamp_ntz"))
        .when(c.rlike(P.DIGITS), epoch_seconds_to_ntz(c.try_cast("bigint")))
    )


def parse_int(c: str | Column) -> Column:
    """Signed integer after trimming surrounding spaces; other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(P.INTEGER), t.try_cast("int"))


def parse_decimal(c: str | Column, dtype: DecimalType = PRICE_TYPE) -> Column:
    """Plain decimal after trimming surrounding spaces, rounded half up to the
    scale of ``dtype``; other text, and values too large for it, are NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(P.DECIMAL), t.try_cast(dtype))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` naming a real day, after trimming; other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(P.ISO_DATE), t.try_cast("date"))


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` places, typed ``decimal(38, scale)``."""
    return F.round(_col(c), scale).cast(DecimalType(38, scale))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a zoned timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (zoned timestamps)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def utc_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp read as UTC, whatever the session time zone."""
    c = _col(c)
    second = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return F.unix_date(c.cast("date")) * F.lit(86_400_000_000) + (F.hour(c) * 60 + F.minute(c)).cast("bigint") * 60_000_000 + second
