"""Winning back lines, customers and prices, on small invented rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordercraft.operators.cleaning import RAW_COLUMNS
from ordercraft.operators.ordering import latest_before
from ordercraft.operators.products import abc_classes
from ordercraft.operators.recovery import estimated_revenue, recovered_customers
from ordercraft.plans.jobs import publish_repaired, table
from ordercraft.sources.store import read_table

USUAL = dict(order_id="o1", customer_id="7", customer_email=None, order_ts="2025-02-03T04:05:06", status="completed", channel="web", sku="s",
             product_name="p", category="Books", qty="2", unit_price="12.50", currency="EUR", country="RO", fx_reference_date="2025-02-03")


def raw_lines(spark, *changes):
    rows = [tuple((USUAL | c)[k] for k in RAW_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_repaired_lines_are_added_once(spark, scratch_dir):
    raw = raw_lines(
        spark, {}, {"qty": "2.0"},  # the second is the first in another spelling
        {"order_id": "a", "qty": " 3.00 "}, {"order_id": "a", "qty": "3.0"}, {"order_id": "b", "unit_price": "12,50"},
        {"order_id": "c", "order_ts": "2025-02-03 04:05:06"}, {"order_id": "d", "unit_price": "999999,00"}, {"order_id": "e", "qty": "two"},
        {"order_id": "f", "order_ts": "2025-02-30 04:05:06"}, {"order_id": "g", "unit_price": "1,2,3"}, {"order_id": "h", "qty": "-2.0"},
        {"order_id": "i", "qty": "2.5"}, {"order_id": "j", "order_ts": "2025-02-03 04:05"})
    for _ in range(2):
        repaired = read_table(spark, publish_repaired(spark, raw, scratch_dir))
        assert sorted((r["order_id"], r["qty"], r["unit_price"]) for r in repaired.select("order_id", "qty", "unit_price").collect()) == [
            ("a", 3, Decimal("12.5")), ("b", 2, Decimal("12.5")), ("c", 2, Decimal("12.5"))]
        clean = read_table(spark, table(scratch_dir, "orders_clean"))
        assert sorted(r["order_id"] for r in clean.select("order_id").collect()) == ["a", "b", "c", "o1"]


def test_customers_are_found_by_order_then_address(spark):
    # Made-up customers and addresses.
    rows = [("o1", "C-7", "a@x.example"), ("o1", None, "b@x.example"), ("o2", "8", " B@x.example"), ("o3", " ", "b@X.example "),
            ("o4", "9", "a@x.example"), ("o5", None, "a@x.example"), ("o6", "1", None), ("o6", "2", None), ("o6", "", "b@x.example"),
            ("o7", None, None), (None, None, "b@x.example"), (None, "3", None), ("o8", " 7 ", None), ("o8", "C-7", None), ("o8", None, None)]
    lines = spark.createDataFrame(rows, "order_id string, customer_id string, customer_email string").select(
        "*", F.lit("s").alias("sku"), F.lit("t").alias("order_ts"), F.lit("new").alias("status"), F.lit(1).alias("line_total"))
    found = [(r["order_id"], r["recovered_id"], r["source"]) for r in recovered_customers(lines).collect()]
    assert sorted(found, key=str) == sorted([
        ("o1", "7", "order"), ("o3", "8", "email"), ("o5", None, "ambiguous"), ("o6", None, "ambiguous"), ("o7", None, "none"),
        (None, "8", "email"), ("o8", "7", "order")], key=str)


def test_raw_lines_are_read_before_prices_are_looked_up(spark, scratch_dir):
    path = f"{scratch_dir}/raw.parquet"
    unpriced = {"order_id": "u", "order_ts": "2025-02-04T00:00:00", "unit_price": None}
    raw_lines(spark, {}, {}, {"order_id": "o2", "unit_price": "11.00"}, unpriced, unpriced, unpriced | {"sku": None}).write.parquet(path)
    rates = spark.createDataFrame([], "currency string, rate_date date, rate_to_eur decimal(18,6)")
    found = estimated_revenue(spark.read.parquet(path), rates)
    assert not found.inputFiles()  # only what was read once is sorted and joined
    assert {(r["order_id"], r["sku"], r["estimated_eur"]) for r in found.collect()} == {("u", "s", Decimal("22.00")), ("u", None, None)}


def test_classes_at_their_exact_borders(spark):
    rows = [("a", "40.00"), ("b", "40.00"), ("c", "15.00"), ("d", "4.00"), ("é", "0.50"), ("z", "0.50"), ("none", "0.00"), (None, "9.00")]
    lines = spark.createDataFrame(rows, "sku string, amount string").select("sku", F.lit("completed").alias("status"), F.col("amount").cast("decimal(38,13)").alias("line_total_eur"))
    found = abc_classes(lines).orderBy("position").collect()
    assert [(r["position"], r["sku"], r["class"]) for r in found] == [
        (1, "a", "A"), (2, "b", "A"), (3, "c", "B"), (4, "d", "C"), (5, "z", "C"), (6, "é", "C")]
    assert found[-1]["cumulative_share"] == 1 and abc_classes(lines.limit(0)).count() == 0


def test_latest_value_of_earlier_rows(spark):
    rows = [(k // 3, (k * 37) % 101 if k % 4 else None) for k in range(300)]
    found = latest_before(spark.createDataFrame(rows, "at long, value long"), "at", "value", "mark", buckets=7).collect()
    assert len(found) == 300
    for r in found:
        assert r["mark"] == max((v for at, v in rows if at < r["at"] and v is not None), default=None)
