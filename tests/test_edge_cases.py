"""A small hand-built order table pinning NULL handling, rounding and the threshold.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ordercraft.operators import reports as R
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import RAW_COLUMNS, clean_lines, rejected_lines

RATES = [(dt.date(2026, 8, 21), "RON", Decimal("5.0")), (dt.date(2026, 8, 24), "RON", Decimal("5.1")),
         (dt.date(2026, 8, 28), "RON", Decimal("5.2"))]

T = "2026-03-05T14:07:31"
# order_id, customer_id, order_ts, status, category, qty, unit_price, currency, country, fx_reference_date
LINES = [
    ("1", "1", T, "completed", "Books", "2", "10.50", "EUR", "RO", "2026-08-24"),
    ("1", "1", T, "completed", "Books", "2", "10.50", "EUR", "RO", "2026-08-24"),
    ("2", "1", "07/05/2026 09:15", "completed", "Electronics", "1", "100", "RON", "RO", "2026-08-23"),
    ("2", "1", "2026-05-07T09:15:00", "completed", "Electronics", "1", "100.00", "RON", "RO", "2026-08-23"),
    ("3", "2", "1779880215", "completed", "Books", "3", "17", "RON", "HU", "2026-08-24"),
    ("4", "2", T, "completed", None, "1", "52", "RON", "HU", "2026-09-03"),
    ("5", "3", T, "completed", "Books", "1", "50", "RON", "BG", "2026-08-20"),
    ("6", "", T, "completed", "Books", "1", "40000", "EUR", "DE", "2026-08-24"),
    ("7", None, T, "completed", "Electronics", "1", "39990.004", "EUR", "HU", "2026-08-24"),
    ("8", "1", T, "refunded", "Books", "1", "99", "EUR", "RO", "2026-08-24"),
    ("9", "4", T, "completed", "", "1", "2.345", "EUR", "RO", None),
    ("10", "4", T, "completed", "Sports", "1", "7", None, "RO", "2026-08-24"),
    ("11", "5", T, "test", "Books", "1", "10", "EUR", "RO", "2026-08-24"),
    ("12", "5", T, None, "Books", "1", "10", "EUR", "RO", "2026-08-24"),
    ("13", "5", T, "completed", "Books", "0", "10", "EUR", "RO", "2026-08-24"),
    ("14", "5", T, "completed", "Books", "1", "-5", "EUR", "RO", "2026-08-24"),
    ("15", "5", T, "completed", "Books", "1", "999999.00", "EUR", "RO", "2026-08-24"),
    ("16", "5", "2026-03-05 14:07:31", "completed", "Books", "1", "10", "EUR", "RO", "2026-08-24"),
]


@pytest.fixture(scope="module")
def frames(spark):
    rows = [
        (o, c, "someone@example.com", ts, st, "web", "SKU-1", "Item", cat, q, p, cur, cty, fx)
        for (o, c, ts, st, cat, q, p, cur, cty, fx) in LINES
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    rates = spark.createDataFrame(RATES, "rate_date date, currency string, rate_to_eur decimal(12,6)")
    clean = clean_lines(raw)
    return raw, clean, convert_currency(clean, rates), rates


def test_cleaning_counts(frames):
    raw, clean, _, _ = frames
    a = R.cleaning_audit(raw, clean).first().asDict()
    assert a == {"raw_rows": 18, "clean_rows": 10, "dropped_rows": 8, "null_customer": 2,
                 "refunded": 1, "unknown_category": 1}


def test_rejections_add_up(frames):
    raw, clean, _, _ = frames
    rej = rejected_lines(raw).collect()
    assert sum(r.copies for r in rej) == 8
    reasons = {r.order_id: r.reason for r in rej}
    assert reasons["11"] == "status" and reasons["12"] == "status" and reasons["13"] == "qty"
    assert reasons["14"] == "unit_price" and reasons["15"] == "sentinel" and reasons["16"] == "order_ts"
    assert reasons["1"] == "duplicate" and reasons["2"] == "duplicate"


def test_epoch_and_day_first_times(frames):
    _, clean, _, _ = frames
    times = {r.order_id: r.order_ts for r in clean.select("order_id", "order_ts").collect()}
    assert times["3"] == dt.datetime(2026, 5, 27, 11, 10, 15)
    assert times["2"] == dt.datetime(2026, 5, 7, 9, 15)


def test_customer_spend(frames):
    _, _, conv, _ = frames
    got = [(r.customer_id, r.total_spend_eur) for r in R.customer_spend(conv).collect()]
    assert got == [("3", None), ("1", Decimal("41.00")), ("2", Decimal("20.00")), ("4", Decimal("2.35"))]


def test_country_revenue_and_threshold(frames):
    _, _, conv, _ = frames
    allc = [(r.country, r.total_revenue_eur) for r in R.country_revenue(conv).collect()]
    assert allc == [("BG", None), ("DE", Decimal("40000.00")), ("HU", Decimal("40000.00")), ("RO", Decimal("41.00"))]
    above = [(r.country, r.total_revenue_eur) for r in R.country_revenue_above(conv).collect()]
    assert above == [("HU", Decimal("40000.00"))]


def test_both_asof_strategies_agree(spark, frames):
    _, clean, _, rates = frames
    a = convert_currency(clean, rates, strategy="calendar")
    b = convert_currency(clean, rates, strategy="carry")
    cols = ["order_id", "rate_date", "line_total_eur"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))
    assert a.count() == clean.count()


def test_top_customers_rank(frames):
    _, _, conv, _ = frames
    top = R.top_customers(R.customer_spend(conv), 2).collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, "3"), (2, "1")]


def test_threshold_report_is_a_subset(spark, data_dir):
    from ordercraft.plans import reports as plans

    root = f"{data_dir}/sf0.01"
    above = {tuple(r) for r in plans.country_category_revenue(spark, root).collect()}
    every = {tuple(r) for r in plans.country_revenue_all(spark, root).collect()}
    assert above <= every
    higher = {tuple(r) for r in R.country_revenue_above(
        convert_currency(clean_lines(spark.read.parquet(f"{root}/order_lines_raw.parquet")),
                         spark.read.parquet(f"{root}/fx_rates.parquet")), threshold=500000).collect()}
    assert higher <= above


def test_rate_validation_rejects_repeated_and_null_keys(spark):
    from ordercraft.operators.rates import InvalidRates, validate_rates

    schema = "rate_date date, currency string, rate_to_eur decimal(12,6)"
    day = dt.date(2026, 8, 21)
    validate_rates(spark.createDataFrame([(day, "RON", Decimal("5"))], schema))
    for bad in ([(day, "RON", Decimal("5")), (day, "RON", Decimal("5.1"))], [(day, "RON", None)]):
        with pytest.raises(InvalidRates):
            validate_rates(spark.createDataFrame(bad, schema))
