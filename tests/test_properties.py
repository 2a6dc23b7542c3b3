"""Property tests: random small inputs checked against plain-Python references."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordercraft.functions.parsing import parse_order_ts
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import clean_lines

BASE = dt.date(2026, 8, 1)
SLOW = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

rate_rows = st.lists(
    st.tuples(st.integers(0, 20), st.sampled_from(["RON", "HUF"]),
              st.decimals(min_value=Decimal("0.5"), max_value=Decimal("500"), places=4)),
    max_size=12, unique_by=lambda r: (r[0], r[1]),
)
line_rows = st.lists(
    st.tuples(st.sampled_from(["EUR", "RON", "HUF", "PLN", None]), st.one_of(st.none(), st.integers(-5, 30)),
              st.decimals(min_value=Decimal("0.01"), max_value=Decimal("999"), places=2)),
    min_size=1, max_size=25,
)


def brute_rate(rates, currency, day):
    if currency is None or currency == "EUR" or day is None:
        return None
    best = [r for r in rates if r[1] == currency and r[0] <= day]
    return max(best)[0] if best else None


@SLOW
@given(rates=rate_rows, lines=line_rows)
def test_asof_strategies_match_brute_force(spark, rates, lines):
    rate_df = spark.createDataFrame(
        [(BASE + dt.timedelta(d), c, v) for d, c, v in rates] or [(BASE, "XXX", Decimal("1"))],
        "rate_date date, currency string, rate_to_eur decimal(12,6)",
    )
    rows = [(str(i), c, None if d is None else BASE + dt.timedelta(d), v) for i, (c, d, v) in enumerate(lines)]
    line_df = spark.createDataFrame(rows, "order_id string, currency string, fx_reference_date date, line_total decimal(23,4)")
    rate_list = [(BASE + dt.timedelta(d), c, v) for d, c, v in rates]
    want = {oid: brute_rate(rate_list, c, d) for oid, c, d, _ in rows}
    for strategy, limit in (("calendar", 2_000_000), ("calendar", 0), ("carry", 0)):
        conv = convert_currency(line_df, rate_df, strategy=strategy, broadcast_rows=limit)
        got = conv.select("order_id", "rate_date").collect()
        assert len(got) == len(rows)
        assert {r.order_id: r.rate_date for r in got} == want


def reference_order_ts(text):
    """The order-time rules written out in plain Python."""
    if text is None:
        return None
    if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T", text):
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z)?", text)
        if not m:
            return "skip"
        try:
            base = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}:{m.group(3)}:{m.group(4)}")
        except ValueError:
            return None
        frac = m.group(5)
        return base + dt.timedelta(microseconds=int(frac[1:].ljust(6, "0"))) if frac else base
    if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", text):
        try:
            return dt.datetime.strptime(text, "%d/%m/%Y %H:%M")
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]+", text):
        secs = int(text)
        if secs > 253402300799:
            return "skip"
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=secs)
    return None


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
iso = st.builds(lambda y, mo, d, h, mi, s, frac, z: f"{y}-{mo}-{d}T{h}:{mi}:{s}{frac}{z}",
                st.integers(1990, 2030), two, two, two, two, two,
                st.sampled_from(["", ".5", ".123456", ".03"]), st.sampled_from(["", "Z"]))
day_first = st.builds(lambda d, mo, y, h, mi: f"{d}/{mo}/{y} {h}:{mi}", two, two, st.integers(1990, 2030), two, two)
epoch = st.integers(0, 4_000_000_000).map(str)
other = st.sampled_from(["", "not-a-date", "2026-03-05 14:07:31", "12/01/2026", "1.5", " 1779880215", "1779880215\n"])
order_ts = st.lists(st.one_of(iso, day_first, epoch, other, st.none()), min_size=1, max_size=60)


@SLOW
@given(texts=order_ts)
def test_order_time_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "order_ts string")
    got = [r.t for r in df.select(parse_order_ts("order_ts").alias("t")).collect()]
    for text, value in zip(texts, got):
        want = reference_order_ts(text)
        if want != "skip":
            assert value == want, text


@SLOW
@given(parts=st.integers(1, 7))
def test_clean_does_not_depend_on_partitioning(spark, data_dir, parts):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/order_lines_raw.parquet")
    a = clean_lines(raw)
    b = clean_lines(raw.repartition(parts, F.col("sku")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.distinct().count() == a.count()


# Made-up raw values, deliberately messy, to build random order lines from.
RAW_POOLS = {
    "order_id": ["1", "2", None], "customer_id": ["7", "", " 7", "C-7", None],
    "customer_email": ["a@x.example", None], "order_ts": ["2026-03-05T14:07:31", "05/03/2026 14:07", "1772719651",
                                                         "2026-03-05 14:07:31", "31/02/2026 10:00", "", None],
    "status": ["completed", "refunded", "test", "Completed", None], "channel": ["web", " web"],
    "sku": ["SKU-1", "SKU-2"], "product_name": ["Item"], "category": ["Books", "", None],
    "qty": ["1", "2", "0", "-1", "two", " 1", None], "unit_price": ["10.5", "10.50", "0", "999999.00", "12,50", None],
    "currency": ["EUR", "RON", "eur", None], "country": ["RO", "ro"],
    "fx_reference_date": ["2026-01-12", "2026-02-30", "12.01.2026", None],
}
raw_rows = st.lists(st.tuples(*[st.sampled_from(v) for v in RAW_POOLS.values()]), min_size=1, max_size=40)


@SLOW
@given(rows=raw_rows)
def test_quarantine_accounts_for_every_dropped_row(spark, rows):
    from ordercraft.operators.cleaning import RAW_COLUMNS, rejected_lines

    # Repeat some rows so that merges happen.
    rows = rows + rows[: len(rows) // 3]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    clean = clean_lines(raw).count()
    copies = rejected_lines(raw).agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    assert copies == len(rows) - clean


@SLOW
@given(parts=st.integers(1, 9))
def test_spend_does_not_depend_on_partitioning(spark, data_dir, parts):
    from ordercraft.operators.reports import customer_spend

    root = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{root}/order_lines_raw.parquet")
    rates = spark.read.parquet(f"{root}/fx_rates.parquet")
    base = sorted(map(tuple, customer_spend(convert_currency(clean_lines(raw), rates)).collect()))
    shuffled = raw.repartition(parts, F.col("customer_id"))
    assert sorted(map(tuple, customer_spend(convert_currency(clean_lines(shuffled), rates)).collect())) == base
