"""Typing, de-duplication and filtering of raw order lines.

The raw table keeps every field as text exactly as landed. Cleaning types the
fields (``functions.parsing``), merges rows that are equal after typing, and
drops lines that are not real purchases. Refunded lines and lines without a
customer stay in the clean table; reports exclude them downstream so that the
clean table remains auditable.

Plan shape: one narrow projection and filter over the raw scan, then a single
hash-partitioned aggregation (the de-duplication). Filters run before the
shuffle, so dropped lines are never exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.parsing import (
    blank_to_null,
    parse_date,
    parse_decimal,
    parse_int,
    parse_order_ts,
)
from ordercraft.functions.patterns import SENTINEL_PRICE

# The fourteen order-line fields, in table order.
RAW_COLUMNS = [
    "order_id", "customer_id", "customer_email", "order_ts", "status", "channel",
    "sku", "product_name", "category", "qty", "unit_price", "currency", "country",
    "fx_reference_date",
]

# Fields that are typed during cleaning, with their rule.
TYPED_FIELDS = {
    "order_ts": parse_order_ts,
    "qty": parse_int,
    "unit_price": parse_decimal,
    "fx_reference_date": parse_date,
}

DEFAULT_CATEGORY = "Unknown"
DROP_STATUSES = ("test",)


def parsed_columns(
    customer_blank_to_null: bool = True, category_default: str | None = DEFAULT_CATEGORY
) -> list[Column]:
    """The 14 typed columns, in table order, as expressions over raw text."""
    cols = []
    for name in RAW_COLUMNS:
        c = F.col(name)
        if name in TYPED_FIELDS:
            c = TYPED_FIELDS[name](c)
        elif name == "customer_id" and customer_blank_to_null:
            c = blank_to_null(c)
        elif name == "category" and category_default is not None:
            c = F.coalesce(c, F.lit(category_default))
        cols.append(c.alias(name))
    return cols


def parse_lines(raw: DataFrame) -> DataFrame:
    """Type the raw lines without dropping or merging any row."""
    return raw.select(*parsed_columns())


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs (only NULLs; '' stays) with a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def type_lines(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Type the raw lines; ``on_error='fail'`` raises :class:`CastFailure`
    first if any non-NULL value would be lost, as a strict database cast does."""
    if on_error == "fail":
        check_castable(raw)
    elif on_error != "null":
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    return parse_lines(raw)


def valid_line(drop_statuses=DROP_STATUSES, sentinels=(SENTINEL_PRICE,)) -> Column:
    """Predicate for a real purchase line; NULL status, qty, price or time fail.

    Status is compared as exact text, so ``'Test'`` is kept and ``'test'`` not.
    """
    cond = (
        F.col("status").isNotNull()
        & ~F.col("status").isin(*drop_statuses)
        & (F.col("qty") > 0)
        & (F.col("unit_price") > 0)
        & F.col("order_ts").isNotNull()
    )
    for s in sentinels:
        cond = cond & (F.col("unit_price") != F.lit(s))
    return F.coalesce(cond, F.lit(False))


def first_failed_rule(sentinels=(SENTINEL_PRICE,), drop_statuses=DROP_STATUSES) -> Column:
    """Name of the first cleaning rule a typed line fails, NULL when it passes."""
    sentinel_hit = F.lit(False)
    for s in sentinels:
        sentinel_hit = sentinel_hit | (F.col("unit_price") == F.lit(s))
    return (
        F.when(F.col("status").isNull() | F.col("status").isin(*drop_statuses), "status")
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), "qty")
        .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "unit_price")
        .when(sentinel_hit, "sentinel")
        .when(F.col("order_ts").isNull(), "order_ts")
    )


def add_line_total(df: DataFrame, qty: str = "qty", price: str = "unit_price") -> DataFrame:
    """Append ``line_total = qty * unit_price``, unrounded (decimal(23,4))."""
    return df.withColumn("line_total", F.col(qty) * F.col(price))


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean line table: typed, filtered, merged and with a line total.

    Rows equal in all 14 typed columns (NULLs equal) appear once, so the same
    instant written in two formats, or ``100`` and ``100.00``, merge.
    """
    parsed = parse_lines(raw).where(valid_line())
    return add_line_total(parsed.distinct())


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw row that does not become a clean line, with the reason.

    One row per distinct typed row and reason. A typed row failing a rule
    carries the first failed rule and ``copies`` = raw rows typing to it; a
    passing row typed from several raw rows carries ``'duplicate'`` and
    ``copies`` = those rows minus the one kept. The copies add up to raw rows
    minus clean rows.
    """
    counted = parse_lines(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    failed = first_failed_rule()
    return (
        counted.withColumn("failed", failed)
        .where(F.col("failed").isNotNull() | (F.col("n") > 1))
        .select(
            *RAW_COLUMNS,
            F.coalesce(F.col("failed"), F.lit("duplicate")).alias("reason"),
            F.when(F.col("failed").isNotNull(), F.col("n")).otherwise(F.col("n") - 1).alias("copies"),
        )
    )


def cast_failures(raw: DataFrame) -> DataFrame:
    """Per typed field: rows whose text is non-NULL but types to NULL, and the
    number of distinct such texts. A strict build fails when any count is above
    zero. One scan, one row per field."""
    aggs = []
    for name, rule in TYPED_FIELDS.items():
        lost = F.col(name).isNotNull() & rule(F.col(name)).isNull()
        aggs.append(F.count_if(lost).alias(f"{name}__rows"))
        aggs.append(F.count_distinct(F.when(lost, F.col(name))).alias(f"{name}__values"))
    one = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__rows").alias("failed_rows"),
            F.col(f"{name}__values").alias("distinct_values"),
        )
        for name in TYPED_FIELDS
    ]
    return one.select(F.inline(F.array(*rows)))


class CastFailure(ValueError):
    """Raised by a strict clean build when raw values cannot be typed."""


def check_castable(raw: DataFrame) -> None:
    """Raise :class:`CastFailure` when any raw value would be lost to typing."""
    bad = [r for r in cast_failures(raw).collect() if r.failed_rows > 0]
    if bad:
        detail = ", ".join(f"{r.column_name}: {r.failed_rows} rows" for r in bad)
        raise CastFailure(f"values that cannot be typed: {detail}")


def parse_only_duplicates(raw: DataFrame) -> DataFrame:
    """Typed lines that come from two or more different raw texts.

    Raw rows are first counted per exact text (a map-side combine), then typed
    and regrouped, so each distinct text is shuffled once.
    """
    per_text = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    typed = per_text.select(*parsed_columns(), "n")
    return (
        typed.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("raw_variants"), F.sum("n").alias("raw_rows"))
        .where(F.col("raw_variants") >= 2)
        .select("order_id", "sku", "order_ts", "qty", "unit_price", "raw_variants", "raw_rows")
    )
