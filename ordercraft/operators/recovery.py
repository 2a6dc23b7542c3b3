"""Winning back what cleaning and reports leave out: unusual spellings, missing customers and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.parsing import round_money, utc_micros
from ordercraft.functions.patterns import SENTINEL_PRICE
from ordercraft.operators.asof import asof_join, convert_currency
from ordercraft.operators.cleaning import parse_lines, valid_line
from ordercraft.operators.identity import normalised_email, normalised_id
from ordercraft.operators.reports import completed_lines
from ordercraft.sources.store import checkpoint_dir

#: Unusual spellings, after trimming, and the usual ones that they stand for.
RESPELLINGS = {
    "order_ts": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z", "$1T$2"),
    "qty": (r"^(-?[0-9]+)\.0+\z", "$1"),
    "unit_price": (r"^([0-9]+),([0-9]+)\z", "$1.$2"),
}


def respelled(raw: DataFrame) -> DataFrame:
    """The raw lines with a time, quantity or price in an unusual spelling, put in the usual one."""
    text = {c: F.col(c) if c == "order_ts" else F.trim(c) for c in RESPELLINGS}
    unusual = F.lit(False)
    for c, (pattern, _) in RESPELLINGS.items():
        unusual = unusual | F.coalesce(text[c].rlike(pattern), F.lit(False))
    return raw.where(unusual).withColumns({c: F.regexp_replace(text[c], p, usual) for c, (p, usual) in RESPELLINGS.items()})


def _spread(key: str) -> Column:
    """A join key whose NULLs match nothing and do not meet in one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.xxhash64("order_id", "sku", "order_ts", "line_total").cast("string")))


def recovered_customers(clean: DataFrame) -> DataFrame:
    """Clean lines without a customer, with the one that their order or e-mail address names.

    The order counts first. Several customers in one order, or at one address, are ambiguous.
    """
    lines = clean.withColumns({"_id": normalised_id(), "_email": normalised_email()})

    def named(key: str, found: str) -> DataFrame:
        known = lines.where(F.col("_id").isNotNull() & F.col(key).isNotNull())
        return known.groupBy(F.col(key).alias(f"_{found}_key")).agg(F.struct(
            F.min("_id").alias("lo"), F.max("_id").alias("hi"), F.lit(found).alias("source")).alias(f"_by_{found}"))

    missing = lines.where("_id is null").withColumns({"_order_at": _spread("order_id"), "_email_at": _spread("_email")})
    orders, emails = named("order_id", "order"), named("_email", "email")
    joined = missing.join(orders, F.col("_order_at") == F.col("_order_key"), "left").join(
        emails, F.col("_email_at") == F.col("_email_key"), "left").withColumn("_by", F.coalesce("_by_order", "_by_email"))
    single = F.col("_by.lo") == F.col("_by.hi")
    source = F.when(F.col("_by").isNull(), "none").when(single, F.col("_by.source")).otherwise("ambiguous")
    return joined.select("order_id", "sku", "order_ts", "status", "line_total",
                         F.when(single, F.col("_by.lo")).alias("recovered_id"), source.alias("source"))


def unpriced_lines(raw: DataFrame) -> DataFrame:
    """Completed lines that cleaning drops for nothing but their price; equal ones appear once."""
    no_price = F.col("unit_price").isNull() | (F.col("unit_price") <= 0) | (F.col("unit_price") == SENTINEL_PRICE)
    return completed_lines(parse_lines(raw)).where((F.col("qty") > 0) & F.col("order_ts").isNotNull() & no_price).distinct()


def estimated_revenue(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """EUR revenue of the unpriced lines, at the last price of the same product in the same currency.

    Of several prices at one time, the lowest counts. Without an earlier price, or without a rate,
    the estimate is NULL.
    """
    # The length keeps apart products and currencies that read alike when joined.
    product = F.concat(F.length("sku").cast("string"), F.lit(":"), "sku", "currency").alias("product")
    at = utc_micros("order_ts")
    # A repeated line has the same price, so repeats need not be merged to find the lowest.
    prices = parse_lines(raw).where(valid_line()).groupBy(product, at.alias("known_at")).agg(
        F.min("unit_price").alias("estimated_price"), F.first("order_ts").alias("priced_at")).where("product is not null")
    checkpoint_dir(raw.sparkSession)
    asked = unpriced_lines(raw).select("*", product, at.alias("asked_at")).checkpoint()
    priced = asof_join(asked, prices, by="product", left_on="asked_at", right_on="known_at", strategy="carry")
    converted = convert_currency(priced.withColumn("amount", F.col("qty") * F.col("estimated_price")), rates, amount="amount", out="eur")
    return converted.select("order_id", "sku", "currency", "order_ts", "qty", "priced_at", "estimated_price", round_money("eur").alias("estimated_eur"))
