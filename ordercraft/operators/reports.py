"""EUR reports over converted clean lines.

Every report here is one grouped aggregation with partial (map-side)
aggregation, so a hot key such as a wholesale customer or a large country is
pre-summed inside each task before anything is shuffled. Money is summed at
full precision and rounded once, half away from zero, after summing; a group
whose lines all failed to convert has a NULL total.

Inputs are the output of :func:`ordercraft.operators.asof.convert_currency`
(column ``line_total_eur``) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.parsing import round_money
from ordercraft.operators.cleaning import RAW_COLUMNS, parse_lines, valid_line

COMPLETED = "completed"
REPORT_CATEGORIES = ("Books", "Electronics")
REVENUE_THRESHOLD = 40000


def completed_lines(df: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Lines whose status is exactly ``status``; any other status is excluded."""
    return df.where(F.col("status") == F.lit(status))


def attributable_lines(df: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed lines that have a customer."""
    return completed_lines(df, status).where(F.col("customer_id").isNotNull())


def revenue_lines(
    df: DataFrame, categories=REPORT_CATEGORIES, status: str = COMPLETED
) -> DataFrame:
    """Completed lines in the listed categories; a NULL customer still counts."""
    return completed_lines(df, status).where(F.col("category").isin(*categories))


def money_sum(col: str = "line_total_eur") -> Column:
    """Sum of the non-NULL amounts, rounded to cents once; NULL if none."""
    return round_money(F.sum(col))


def order_report(df: DataFrame, total: str, *keys: str) -> DataFrame:
    """Report order: total descending with NULL totals first, then the keys."""
    return df.orderBy(F.desc_nulls_first(total), *[F.asc_nulls_first(k) for k in keys])


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k (a top-k report).

    The limit runs as a per-partition top-k before one small final sort, so
    only ``k`` rows per task ever leave it.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), *df.columns)


def customer_spend(converted: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Total completed spend per customer in EUR, in report order."""
    agg = (
        attributable_lines(converted, status)
        .groupBy("customer_id")
        .agg(money_sum().alias("total_spend_eur"))
    )
    return order_report(agg, "total_spend_eur", "customer_id")


def _country_sums(converted: DataFrame, categories, status) -> DataFrame:
    return (
        revenue_lines(converted, categories, status)
        .groupBy("country")
        .agg(F.sum("line_total_eur").alias("_sum"))
    )


def country_revenue(
    converted: DataFrame, categories=REPORT_CATEGORIES, status: str = COMPLETED
) -> DataFrame:
    """Completed revenue of the listed categories per country, no threshold."""
    agg = _country_sums(converted, categories, status).select(
        "country", round_money("_sum").alias("total_revenue_eur")
    )
    return order_report(agg, "total_revenue_eur", "country")


def country_revenue_above(
    converted: DataFrame,
    categories=REPORT_CATEGORIES,
    threshold=REVENUE_THRESHOLD,
    status: str = COMPLETED,
) -> DataFrame:
    """Countries whose unrounded revenue is strictly above ``threshold``.

    The threshold is applied to the exact sum, so 40,000.004 passes 40,000 even
    though it rounds to 40,000.00. A NULL sum never passes.
    """
    agg = (
        _country_sums(converted, categories, status)
        .where(F.col("_sum") > F.lit(threshold))
        .select("country", round_money("_sum").alias("total_revenue_eur"))
    )
    return order_report(agg, "total_revenue_eur", "country")


def report_totals(converted: DataFrame, categories=REPORT_CATEGORIES, status: str = COMPLETED) -> DataFrame:
    """Per-customer and per-country totals of both published reports in one
    aggregation (grouping sets), so the converted lines are shuffled once.

    Rows with ``by_country`` false carry a customer's spend; rows with it true
    carry a country's unrounded Books and Electronics revenue. Small enough to
    cache: one row per customer plus one per country.
    """
    completed = F.col("status") == F.lit(status)
    attributable = completed & F.col("customer_id").isNotNull()
    revenue_line = completed & F.col("category").isin(*categories)
    return converted.groupingSets([["customer_id"], ["country"]], "customer_id", "country").agg(
        (F.grouping("customer_id") == 1).alias("by_country"),
        F.count_if(attributable).alias("spend_lines"),
        F.sum(F.when(attributable, F.col("line_total_eur"))).alias("spend"),
        F.count_if(revenue_line).alias("revenue_lines"),
        F.sum(F.when(revenue_line, F.col("line_total_eur"))).alias("revenue"),
    )


def spend_from_totals(totals: DataFrame) -> DataFrame:
    """The customer spend report from :func:`report_totals`."""
    rows = totals.where(~F.col("by_country") & F.col("customer_id").isNotNull() & (F.col("spend_lines") > 0))
    return order_report(rows.select("customer_id", round_money("spend").alias("total_spend_eur")),
                        "total_spend_eur", "customer_id")


def revenue_above_from_totals(totals: DataFrame, threshold=REVENUE_THRESHOLD) -> DataFrame:
    """The thresholded country revenue report from :func:`report_totals`."""
    rows = totals.where(F.col("by_country") & (F.col("revenue") > F.lit(threshold)))
    return order_report(rows.select("country", round_money("revenue").alias("total_revenue_eur")),
                        "total_revenue_eur", "country")


def top_customers(spend: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` customers of the spend report in its published order."""
    order = [F.desc_nulls_first("total_spend_eur"), F.asc("customer_id")]
    return ranked(spend.select("customer_id", "total_spend_eur"), order, k)


def revenue_by(converted: DataFrame, keys: list[str | Column], *extra: Column,
               status: str | None = COMPLETED) -> DataFrame:
    """Line count and rounded EUR revenue per group of ``keys``."""
    src = converted if status is None else completed_lines(converted, status)
    return src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), *extra, money_sum().alias("revenue_eur")
    )


def country_category_breakdown(converted: DataFrame) -> DataFrame:
    """Completed revenue per country and category, all categories."""
    return revenue_by(converted, ["country", "category"]).select(
        "country", "category", "lines", "revenue_eur"
    )


def channel_revenue_by_country(converted: DataFrame) -> DataFrame:
    """Completed revenue per country and sales channel (exact channel text)."""
    return revenue_by(converted, ["country", "channel"]).select(
        "country", "channel", "lines", "revenue_eur"
    )


def monthly_revenue_by_country(converted: DataFrame) -> DataFrame:
    """Completed revenue per calendar month of order time and country."""
    month = F.trunc(F.col("order_ts").cast("date"), "month").alias("month")
    customers = F.count_distinct("customer_id").alias("customers")
    return revenue_by(converted, [month, "country"], customers).select(
        "month", "country", "lines", "customers", "revenue_eur"
    )


def daily_revenue(converted: DataFrame) -> DataFrame:
    """Completed revenue per order day; late lines belong to their own day."""
    day = F.col("order_ts").cast("date").alias("order_day")
    return revenue_by(converted, [day]).select("order_day", "lines", "revenue_eur")


def order_totals(converted: DataFrame) -> DataFrame:
    """Total EUR value, line count, customers and first time of each completed order."""
    return completed_lines(converted).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("order_ts").alias("first_ts"),
        money_sum().alias("total_eur"),
    )


def customer_lifetime(converted: DataFrame) -> DataFrame:
    """Per customer: first and last order time, orders, lines and total spend."""
    return attributable_lines(converted).groupBy("customer_id").agg(
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money_sum().alias("total_spend_eur"),
    )


def refund_share(clean: DataFrame) -> DataFrame:
    """Share of refunded lines among completed and refunded lines, per country and category."""
    src = clean.where(F.col("status").isin(COMPLETED, "refunded"))
    agg = src.groupBy("country", "category").agg(
        F.count_if(F.col("status") == COMPLETED).alias("completed_lines"),
        F.count_if(F.col("status") == "refunded").alias("refunded_lines"),
    )
    share = F.col("refunded_lines") / (F.col("completed_lines") + F.col("refunded_lines"))
    return agg.withColumn("refund_share", share.cast("double"))


def top_skus_by_revenue(converted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the highest completed EUR revenue (NULL revenue excluded)."""
    agg = (
        completed_lines(converted)
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("qty").cast("bigint").alias("units"), money_sum().alias("revenue_eur"))
        .where(F.col("revenue_eur").isNotNull())
    )
    return ranked(agg, [F.desc("revenue_eur"), F.asc("sku")], k)


def currency_mix(clean: DataFrame) -> DataFrame:
    """Share of clean lines in each currency per country (any status)."""
    agg = clean.groupBy("country", "currency").agg(F.count(F.lit(1)).alias("lines"))
    per_country = F.sum("lines").over(Window.partitionBy("country"))
    return agg.withColumn("share", (F.col("lines") / per_country).cast("double"))


def rate_match(converted: DataFrame, base: str = "EUR") -> DataFrame:
    """For each non-base-currency line, which rate date converted it.

    ``match`` is ``exact`` (rate published on the reference date), ``earlier``
    or ``none``; ``days_back`` counts the days between them.
    """
    src = converted.where(F.col("currency").isNull() | (F.col("currency") != F.lit(base)))
    match = (
        F.when(F.col("rate_date").isNull(), "none")
        .when(F.col("rate_date") == F.col("fx_reference_date"), "exact")
        .otherwise("earlier")
    )
    return src.select(
        "order_id", "sku", "currency", "fx_reference_date", "line_total", "rate_date",
        "rate_to_eur", match.alias("match"),
        F.datediff("fx_reference_date", "rate_date").alias("days_back"),
    )


def conversion_gaps(converted: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines that cannot be converted, by currency and reason, with their amounts.

    Reasons, first that applies: ``null_currency``, ``null_date``,
    ``unknown_currency`` (no rate at all for that exact text) and
    ``before_first_rate``. Lines are aggregated before the small lookup of
    known currencies, so the join sees one row per currency and flag.
    """
    gaps = (
        converted.where(F.col("line_total_eur").isNull())
        .groupBy("currency", F.col("fx_reference_date").isNull().alias("_no_date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("amount"))
    )
    known = rates.select(F.col("currency").alias("_known")).distinct()
    joined = gaps.join(known, gaps["currency"] == known["_known"], "left")
    reason = (
        F.when(F.col("currency").isNull(), "null_currency")
        .when(F.col("_no_date"), "null_date")
        .when(F.col("_known").isNull(), "unknown_currency")
        .otherwise("before_first_rate")
    )
    return (
        joined.groupBy("currency", reason.alias("reason"))
        .agg(F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(38,4)").alias("amount"))
    )


def single_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row, without a join."""
    cols: list[str] = []
    for f in frames:
        cols += [c for c in f.columns if c not in cols]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in cols])


def cleaning_audit(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Raw and clean counts, dropped rows, and kept rows reports exclude.

    Without ``clean``, one pass: the raw lines are typed and counted per typed
    row (one partially aggregated shuffle); raw rows are the sum of the
    counts, clean rows the typed rows passing the filter.
    """
    if clean is None:
        per_row = parse_lines(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
        kept = valid_line()
        one = per_row.agg(
            F.sum("_n").alias("raw_rows"),
            F.count_if(kept).alias("clean_rows"),
            F.count_if(kept & F.col("customer_id").isNull()).alias("null_customer"),
            F.count_if(kept & (F.col("status") == "refunded")).alias("refunded"),
            F.count_if(kept & (F.col("category") == "Unknown")).alias("unknown_category"),
        ).withColumn("raw_rows", F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint"))
    else:
        raw_n = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
        clean_n = clean.agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
            F.count_if(F.col("status") == "refunded").alias("refunded"),
            F.count_if(F.col("category") == "Unknown").alias("unknown_category"),
        )
        one = single_row(raw_n, clean_n)
    return one.select(
        "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("dropped_rows"),
        "null_customer", "refunded", "unknown_category",
    )


def report_audit(converted: DataFrame, categories=REPORT_CATEGORIES, threshold=REVENUE_THRESHOLD,
                 base: str = "EUR", status: str = COMPLETED) -> DataFrame:
    """Customers in the spend report, non-base-currency clean lines, and
    countries above the revenue threshold, from one pass over the lines.

    Grouping sets aggregate per customer and per country in the same shuffle,
    so the lines are cleaned, converted and exchanged once for all three
    counts.
    """
    completed = F.col("status") == F.lit(status)
    revenue_line = completed & F.col("category").isin(*categories)
    sets = converted.groupingSets(
        [["customer_id"], ["country"]], "customer_id", "country"
    ).agg(
        F.grouping("customer_id").alias("_by_country"),
        F.count_if(completed).alias("_completed"),
        F.sum(F.when(revenue_line, F.col("line_total_eur"))).alias("_revenue"),
        F.count_if(F.col("currency").isNotNull() & (F.col("currency") != F.lit(base))).alias("_non_eur"),
    )
    by_customer = F.col("_by_country") == 0
    return sets.agg(
        F.count_if(by_customer & F.col("customer_id").isNotNull() & (F.col("_completed") > 0)).alias("customers"),
        F.coalesce(F.sum(F.when(~by_customer, F.col("_non_eur"))), F.lit(0)).cast("bigint").alias("non_eur_lines"),
        F.count_if(~by_customer & (F.col("_revenue") > F.lit(threshold))).alias("countries_above"),
    )


def date_coverage(clean: DataFrame, as_of, col: str = "fx_reference_date") -> DataFrame:
    """Range of reference dates, distinct dates, and rows dated after ``as_of``."""
    d = F.col(col)
    return clean.agg(
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_distinct(d).alias("distinct_dates"),
        F.count_if(d > F.lit(as_of).cast("date")).alias("future_rows"),
    )


def required_rate_window(clean: DataFrame, as_of, base: str = "EUR") -> DataFrame:
    """Per foreign currency, the rate dates the clean lines need, capped at ``as_of``."""
    src = clean.where(F.col("currency").isNotNull() & (F.col("currency") != F.lit(base)))
    return src.groupBy("currency").agg(
        F.min("fx_reference_date").alias("first_date"),
        # least() skips NULLs: a currency with only NULL dates keeps a NULL last date.
        F.when(F.max("fx_reference_date").isNotNull(),
               F.least(F.max("fx_reference_date"), F.lit(as_of).cast("date"))).alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
    )


def currency_exposure(converted: DataFrame) -> DataFrame:
    """Per calendar month of order time and original currency: completed
    lines, the amount in that currency, its EUR value, the effective rate
    (units per EUR over converted lines) and the lines left unconverted."""
    month = F.trunc(F.col("order_ts").cast("date"), "month").alias("month")
    converted_amount = F.when(F.col("line_total_eur").isNotNull(), F.col("line_total"))
    agg = completed_lines(converted).groupBy(month, "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast("decimal(38,4)").alias("amount"),
        money_sum().alias("amount_eur"),
        F.sum(converted_amount).alias("_conv"),
        F.sum("line_total_eur").alias("_eur"),
        F.count_if(F.col("line_total_eur").isNull()).alias("unconverted_lines"),
    )
    rate = F.try_divide(F.col("_conv").cast("double"), F.col("_eur").cast("double"))
    return agg.select("month", "currency", "lines", "amount", "amount_eur",
                      rate.alias("effective_rate"), "unconverted_lines")


def rate_age_by_currency(converted: DataFrame, base: str = "EUR") -> DataFrame:
    """How old the rates used were: per foreign currency and days between the
    rate date and the reference date (NULL when no rate was found), the lines
    and their EUR value. Shows how much revenue rides on stale rates."""
    src = converted.where(F.col("currency").isNotNull() & (F.col("currency") != F.lit(base)))
    days_back = F.datediff("fx_reference_date", "rate_date").alias("days_back")
    return src.groupBy("currency", days_back).agg(
        F.count(F.lit(1)).alias("lines"), money_sum().alias("amount_eur")
    )
