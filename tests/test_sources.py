"""Page landing, rate payload decoding and published-table behaviour.

Page bodies and payloads below are made up for the test.
"""

import datetime as dt
import json
import tracemalloc
from decimal import Decimal

import pyarrow as pa
import pytest

from ordercraft.operators import rates as X
from ordercraft.operators.cleaning import RAW_COLUMNS
from ordercraft.plans import jobs
from ordercraft.sources import pages as P
from ordercraft.sources.pages import audit_pages, decode_body, land_pages
from ordercraft.sources.rates import decode_rates, rate_entries
from ordercraft.sources.store import append_table, read_table, replace_table

FULL = {c: f"v-{c}" for c in RAW_COLUMNS}


def page(no, objs):
    return (no, dt.datetime(2026, 9, 1, 6, 0), json.dumps(objs, ensure_ascii=False))


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_no bigint, fetched_at timestamp, body string")


def test_numbers_keep_their_text():
    body = '[{"qty": 2, "unit_price": 19.90, "order_id": "7", "status": null, "coupon_code": "X"}]'
    (texts, missing, extra, non_text), = decode_body(body)
    row = dict(zip(RAW_COLUMNS, texts))
    assert row["unit_price"] == "19.90" and row["qty"] == "2" and row["order_id"] == "7"
    assert row["status"] is None and row["customer_email"] is None
    assert missing and extra and non_text


def test_land_and_audit_pages(spark):
    objs = [dict(FULL, product_name="Tigaie ă \"x\"", unit_price=12.5), dict(FULL), {"order_id": "9"}]
    df = pages_df(spark, [page(0, objs), page(1, objs[:1]), page(2, [])])
    landed = land_pages(df).collect()
    assert len(landed) == 4
    assert landed[0].product_name == "Tigaie ă \"x\"" and landed[0].unit_price == "12.5"
    audit = {r.page_no: (r.objects, r.missing_keys, r.extra_keys, r.non_text) for r in audit_pages(df).collect()}
    assert audit == {0: (3, 1, 0, 1), 1: (1, 0, 0, 1), 2: (0, 0, 0, 0)}


@pytest.mark.parametrize("decode", [P._audit_batches, P._decode_batches])
def test_one_page_at_a_time_is_in_memory(decode):
    body = json.dumps([dict(FULL, product_name="x" * 500_000)])
    batch = pa.RecordBatch.from_pydict({"page_no": list(range(40)), "body": [body] * 40})
    tracemalloc.start()
    try:
        assert sum(len(found) for found in decode(iter([batch]))) == 40
        assert tracemalloc.get_traced_memory()[1] < 8 * len(body)
    finally:
        tracemalloc.stop()


def test_malformed_page_fails_and_keeps_old_table(spark, scratch_dir):
    good = pages_df(spark, [page(0, [FULL])])
    first = jobs.ingest_pages(spark, good, scratch_dir)
    assert first.rows == 1
    bad = pages_df(spark, [page(0, [FULL]), (1, dt.datetime(2026, 9, 1), '[{"order_id": "1"')])
    with pytest.raises(Exception):
        jobs.ingest_pages(spark, bad, scratch_dir)
    assert read_table(spark, jobs.table(scratch_dir, "orders_raw")).count() == 1
    empty = pages_df(spark, [page(0, [])])
    assert jobs.ingest_pages(spark, empty, scratch_dir).published is None
    assert read_table(spark, jobs.table(scratch_dir, "orders_raw")).count() == 1


def test_replace_is_atomic_and_append_keeps_rows(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    replace_table(spark.range(3), target)
    with pytest.raises(Exception):
        replace_table(spark.range(5).selectExpr("raise_error('boom') AS id"), target)
    assert read_table(spark, target).count() == 3
    append_table(spark.range(10, 12), target)
    assert sorted(r.id for r in read_table(spark, target).collect()) == [0, 1, 2, 10, 11]
    replace_table(spark.range(1), target)
    assert read_table(spark, target).count() == 1


PAYLOAD_A = ('{"amount":1.0,"base":"EUR","rates":{"2026-08-20":{"RON":5.0,"HUF":400.1},'
             '"2026-08-21":{"RON":5.1,"HUF":null},"2026-08-20":{"RON":5.05}}}')
PAYLOAD_B = '{"amount":1.0,"base":"EUR","rates":{"2026-08-21":{"RON":5.1500,"HUF":401}}}'
PAYLOAD_EMPTY = '{"amount":1.0,"base":"EUR","rates":{}}'


def payloads(spark):
    rows = [
        (1, dt.datetime(2026, 8, 21, 6), "EUR", "RON,HUF", dt.date(2026, 8, 20), dt.date(2026, 8, 21), PAYLOAD_A),
        (2, dt.datetime(2026, 8, 22, 6), "EUR", "RON,HUF", dt.date(2026, 8, 21), dt.date(2026, 8, 21), PAYLOAD_B),
        (3, dt.datetime(2026, 8, 23, 6), "EUR", "RON,HUF", dt.date(2026, 8, 22), dt.date(2026, 8, 22), PAYLOAD_EMPTY),
    ]
    return spark.createDataFrame(rows, "fetch_id bigint, fetched_at timestamp, base string, symbols string, "
                                       "window_start date, window_end date, payload string")


def test_decode_keeps_repeats_and_text():
    entries = decode_rates(PAYLOAD_A)
    assert [e[1] for e in entries].count("2026-08-20") == 3
    assert ("2026-08-20", 2, True, "RON", "5.05") in [e[1:] for e in entries]
    assert ("2026-08-21", 1, True, "HUF", None) in [e[1:] for e in entries]


def test_latest_rates_and_audits(spark):
    entries = rate_entries(payloads(spark))
    rates = {(r.rate_date.isoformat(), r.currency): r.rate_to_eur for r in X.latest_rates(entries).collect()}
    assert rates == {("2026-08-20", "RON"): Decimal("5.050000"), ("2026-08-21", "RON"): Decimal("5.150000"),
                     ("2026-08-21", "HUF"): Decimal("401.000000")}
    viol = {(r.rate_date.isoformat(), r.currency): (r.n_entries, r.n_values, r.has_null)
            for r in X.rate_key_violations(entries).collect()}
    assert viol == {("2026-08-20", "RON"): (2, 2, False), ("2026-08-21", "HUF"): (2, 1, True),
                    ("2026-08-21", "RON"): (2, 2, False)}
    rev = [(r.fetch_id, r.old_rate, r.new_rate) for r in X.rate_revisions(entries).collect()]
    assert rev == [(2, Decimal("5.100000"), Decimal("5.150000"))]
    audit = {r.fetch_id: tuple(r)[1:] for r in X.payload_audit(payloads(spark), entries).collect()}
    assert audit[1] == (2, 1, 5, 1, dt.date(2026, 8, 20), dt.date(2026, 8, 21), 0)
    assert audit[3] == (0, 0, 0, 0, None, None, 0)


def test_rate_load_fails_on_empty_and_keeps_old(spark, scratch_dir):
    report = jobs.load_rates(spark, payloads(spark), scratch_dir)
    assert (report.rows, report.dropped_null_entries) == (3, 1)
    target = jobs.table(scratch_dir, "fx_rates")
    assert read_table(spark, target).count() == 3
    with pytest.raises(X.InvalidRates):
        jobs.load_rates(spark, payloads(spark).where("fetch_id = 3"), scratch_dir)
    assert read_table(spark, target).count() == 3


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([(dt.date(2026, 8, 19), "RON", Decimal("4.9")), (dt.date(2026, 8, 20), "RON", Decimal("1"))],
                                   "rate_date date, currency string, rate_to_eur decimal(12,6)")
    new = X.latest_rates(rate_entries(payloads(spark)))
    once = X.upsert_rates(stored, new)
    twice = X.upsert_rates(once, new)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {(r.rate_date.isoformat(), r.currency): r.rate_to_eur for r in once.collect()}
    assert got[("2026-08-20", "RON")] == Decimal("5.050000") and got[("2026-08-19", "RON")] == Decimal("4.900000")


def test_rates_in_window_keeps_last_earlier_rate(spark):
    rates = spark.createDataFrame(
        [(dt.date(2026, 8, 20), "RON", Decimal("5")), (dt.date(2026, 8, 21), "RON", Decimal("5.1")),
         (dt.date(2026, 8, 24), "RON", Decimal("5.2")), (dt.date(2026, 8, 24), "HUF", Decimal("400"))],
        "rate_date date, currency string, rate_to_eur decimal(12,6)")
    got = X.list_rates(X.rates_in_window(rates, symbols=("RON",), start="2026-08-23", end="2026-09-03")).collect()
    assert [(r.rate_date.isoformat(), r.currency) for r in got] == [("2026-08-21", "RON"), ("2026-08-24", "RON")]


def test_fetch_pages_in_parallel(spark):
    # A made-up source serving 2,500 rows in pages of 1,000 (the last one short).
    rows = [dict(FULL, order_id=str(i)) for i in range(2500)]

    def fetch(offset, limit):
        return json.dumps(rows[offset: offset + limit])

    from ordercraft.sources.pages import IncompleteFetch, check_row_total, fetch_pages

    pages = fetch_pages(spark, fetch, n_pages=4, page_size=1000)
    lines = land_pages(pages)
    assert check_row_total(lines, 2500) == 2500
    assert sorted(int(r.order_id) for r in lines.select("order_id").collect()) == list(range(2500))
    with pytest.raises(IncompleteFetch):
        check_row_total(lines, 2600)


def test_page_files_and_land_as_text(spark, scratch_dir):
    import os

    from ordercraft.sources.pages import land_as_text, read_page_files

    os.makedirs(f"{scratch_dir}/pages")
    for no, objs in [(0, [FULL]), (1, [])]:
        with open(f"{scratch_dir}/pages/{no}.json", "w") as fh:
            json.dump(objs, fh)
    pages = read_page_files(spark, f"{scratch_dir}/pages")
    assert sorted(r.page_no for r in pages.collect()) == [0, 1]
    assert land_pages(pages).count() == 1
    typed = spark.createDataFrame([(1, 2.5, "x")], "order_id int, unit_price double, coupon string")
    text = land_as_text(typed)
    assert text.columns == RAW_COLUMNS
    row = text.first()
    assert row.order_id == "1" and row.unit_price == "2.5" and row.currency is None


def test_strict_typing_fails_on_bad_values(spark):
    from ordercraft.operators.cleaning import CastFailure, fill_defaults, type_lines

    # Made-up raw lines: one with a quantity that cannot be typed.
    cols = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    ok = tuple("1" if c in ("qty", "order_id") else None for c in RAW_COLUMNS)
    bad = tuple("two" if c == "qty" else None for c in RAW_COLUMNS)
    assert type_lines(spark.createDataFrame([ok], cols), on_error="fail").count() == 1
    with pytest.raises(CastFailure):
        type_lines(spark.createDataFrame([ok, bad], cols), on_error="fail")
    assert type_lines(spark.createDataFrame([ok, bad], cols)).where("qty IS NULL").count() == 1
    filled = fill_defaults(spark.createDataFrame([(None,), ("",)], "category string"), {"category": "Unknown"})
    assert sorted(r.category for r in filled.collect()) == ["", "Unknown"]
