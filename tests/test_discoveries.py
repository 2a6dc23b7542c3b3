"""Late lines, restated revenue, baskets and placeholder prices on small invented rows."""

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.arrivals import late_lines
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import clean_lines
from ordercraft.operators.products import bought_together
from ordercraft.operators.rates import latest_rates
from ordercraft.operators.reports import completed_lines
from ordercraft.operators.restatement import revenue_by_fetch
from ordercraft.plans.rates import revenue_restatement_by_fetch
from ordercraft.sources.rates import rate_entries
from ordercraft.sources.store import read_input


@pytest.mark.parametrize("block_rows", [21, 64, 10_000])
def test_late_lines_across_block_borders(spark, block_rows):
    r = random.Random(block_rows)
    rows, times = [], {}
    for i in range(600):
        hour = i // 4 - r.choice([0, 0, 0, 0, 30, 70, 300])
        text = r.choice([None, "no time"]) if r.random() < 0.1 else str(1_700_000_000 + 3600 * hour)
        rows.append((i // 25, i, text))
        if text and text.isdigit():
            times[i] = 1_700_000_000 + 3600 * hour
    order = sorted(times)
    late = set()
    for k, i in enumerate(order):
        near = sorted(times[j] for j in order[max(k - 10, 0):k] + order[k + 1:k + 11])
        if times[i] < near[(len(near) - 1) // 2] - 48 * 3600:
            late.add(i)
    arrivals = spark.createDataFrame(rows, "s long, arrival_no long, order_ts string").select(
        F.timestamp_seconds("s").alias("landed_at"), "arrival_no", "order_ts").orderBy(F.xxhash64("arrival_no"))
    assert late and {x["arrival_no"] for x in late_lines(arrivals, block_rows=block_rows).collect()} == late


def cents(x):
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_revenue_after_each_fetch(spark):
    r = random.Random(3)
    lines = [(r.choice(["EUR", "RON", "RON", "HUF", "BGN", None]), r.choice([None, *range(1, 29)]), Decimal(r.randint(100, 99999)) / 100) for _ in range(400)]
    fetches = [(5, 1, '{"2024-01-10": {"RON": 5.0}}'), (3, 2, '{"2024-01-02": {"RON": 4.0, "HUF": null}}'), (4, 2, "{}"),
               (9, 4, '{"2024-01-10": {"RON": 5.5, "HUF": 390}, "2024-01-20": {"RON": 6}}'), (10, 5, '{"2024-01-10": {"RON": 5.5, "HUF": 390}, "2024-01-20": {"RON": 6}}'),
               (11, 6, '{"2024-01-15": {"RON": 5.8}, "2024-01-01": {"HUF": 400}}')]
    new = [{("RON", 10): "5"}, {("RON", 2): "4"}, {}, {("RON", 10): "5.5", ("HUF", 10): "390", ("RON", 20): "6"}, {}, {("RON", 15): "5.8", ("HUF", 1): "400"}]
    expected, known, last = [], {}, None
    for (fetch, _, _), rates in zip(fetches, new):
        known |= rates
        n, total = 0, Decimal(0)
        for currency, day, amount in lines:
            days = [d for c, d in known if c == currency and day and d <= day]
            if currency == "EUR" or days:
                n, total = n + 1, total + (amount if currency == "EUR" else amount / Decimal(known[currency, max(days)]))
        expected.append((fetch, n, cents(total), None if last is None else cents(total) - last))
        last = cents(total)
    clean = spark.createDataFrame(lines, "currency string, d int, line_total decimal(23,4)").withColumn("fx_reference_date", F.make_date(F.lit(2024), F.lit(1), "d"))
    payloads = spark.createDataFrame([(i, s, f'{{"rates": {p}}}') for i, s, p in fetches], "fetch_id long, s long, payload string").select(
        "fetch_id", F.timestamp_seconds("s").alias("fetched_at"), F.lit(None).cast("date").alias("window_start"),
        F.lit(None).cast("date").alias("window_end"), "payload")
    found = revenue_by_fetch(clean, rate_entries(payloads), payloads).drop("fetched_at").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    foreign = clean.where("currency = 'BGN'")
    assert {tuple(x) for x in revenue_by_fetch(foreign, rate_entries(payloads), payloads).select("converted_lines", "revenue_eur", "change_eur").collect()} == {(0, None, None)}


def test_restatement_equals_a_conversion_per_fetch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = revenue_restatement_by_fetch(spark, root).orderBy("fetched_at", "fetch_id").collect()
    payloads = read_input(spark, root, "rate_payloads")
    lines = completed_lines(clean_lines(read_input(spark, root, "order_lines_raw")))
    assert len(found) == payloads.count()
    for row in (found[0], found[len(found) // 2], found[-1]):
        same_time = (F.col("fetched_at") == row["fetched_at"]) & (F.col("fetch_id") <= row["fetch_id"])
        known = latest_rates(rate_entries(payloads.where((F.col("fetched_at") < row["fetched_at"]) | same_time)))
        n, total = convert_currency(lines, known).agg(F.count("line_total_eur"), F.sum("line_total_eur")).first()
        assert (row["converted_lines"], row["revenue_eur"]) == (n, cents(total))


def test_large_orders_are_cut_into_groups(spark):
    r = random.Random(5)
    skus = [f"SKU-{k}" for k in range(70)] + ["é", "z"]
    orders = {"huge": skus, **{f"o{k}": r.sample(skus, r.randint(1, 12)) for k in range(40)}}
    rows = [(o, s) for o, held in orders.items() for s in held for _ in range(r.randint(1, 2))] + [(None, "z"), ("o1", None)]
    both = {}
    for held in orders.values():
        for pair in combinations(sorted(held), 2):
            both[pair] = both.get(pair, 0) + 1
    single = {s: sum(s in held for held in orders.values()) for s in skus}
    found = bought_together(spark.createDataFrame(rows, "order_id string, sku string"), group_products=9).collect()
    assert {(x["sku_a"], x["sku_b"]): (x["orders_both"], x["orders_a"], x["orders_b"]) for x in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in both.items()}
    assert len(found) == len(both)
    assert all(x["lift"] == pytest.approx(x["orders_both"] * len(orders) / (x["orders_a"] * x["orders_b"])) for x in found)
