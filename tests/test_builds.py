"""Builds, counted refreshes and named warehouses, on the smallest sample and small invented rows."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from ordercraft.operators import rates as X
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import clean_lines
from ordercraft.operators.reports import customer_spend
from ordercraft.plans import jobs, pages, rates, reports, runs, streams
from ordercraft.plans.common import AS_OF
from ordercraft.sources import store
from ordercraft.sources.pages import land_pages
from ordercraft.sources.rates import rate_entries
from ordercraft.sources.store import append_table, read_input, read_table, replace_table, snapshot_folders
from tests.helpers import as_bag, spark_rows, utc


@pytest.fixture()
def warehouse(spark, scratch_dir):
    """A named warehouse for the jobs of one test."""
    spark.conf.set("spark.ordercraft.warehouse", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.ordercraft.warehouse")


def tables_of(spark, warehouse):
    return {name: snapshot_folders(spark, jobs.table(warehouse, name)) for name in pages.BUILT}


def test_build_from_pages(spark, data_dir, warehouse):
    root = f"{data_dir}/sf0.001"
    found = {r["table_name"]: (r["row_count"], r["total_eur"]) for r in pages.build_from_pages(spark, root).collect()}
    raw = land_pages(read_input(spark, root, "order_pages"))
    loaded = X.latest_rates(rate_entries(read_input(spark, root, "rate_payloads")))
    clean = clean_lines(raw)
    spend = customer_spend(convert_currency(clean, loaded))
    assert list(found) == list(pages.BUILT)
    assert found["orders_raw"] == (raw.count(), None) and found["orders_clean"] == (clean.count(), None)
    assert found["fx_rates"] == (loaded.count(), None)
    assert found["customer_spend_eur"] == spend.agg(F.count("*"), F.sum("total_spend_eur")).first()
    before = tables_of(spark, warehouse)
    again = {r["table_name"]: (r["row_count"], r["total_eur"]) for r in pages.build_from_pages(spark, root).collect()}
    assert again == found and all(a != b for a, b in zip(before.values(), tables_of(spark, warehouse).values()))


def test_a_failed_build_replaces_nothing(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    fetched, payloads = read_input(spark, root, "order_pages"), read_input(spark, root, "rate_payloads")
    assert jobs.build_from_pages(spark, fetched, payloads, scratch_dir)
    before = tables_of(spark, scratch_dir)
    assert not jobs.build_from_pages(spark, fetched.withColumn("body", F.lit("[]")), payloads, scratch_dir)
    cut_off = fetched.withColumn("body", F.when(F.col("page_no") == 1, "[{").otherwise(F.col("body")))  # made up: a page cut off half way
    with pytest.raises(Exception):
        jobs.build_from_pages(spark, cut_off, payloads, scratch_dir)
    with pytest.raises(X.InvalidRates):
        jobs.build_from_pages(spark, fetched, payloads.where("false"), scratch_dir)
    assert tables_of(spark, scratch_dir) == before and all(before.values())


def test_shrunken_tables_are_named(spark, data_dir, scratch_dir, caplog):
    root = f"{data_dir}/sf0.001"
    raw, payloads = read_input(spark, root, "order_lines_raw"), read_input(spark, root, "rate_payloads")
    first = jobs.refresh_with_counts(spark, raw, payloads, scratch_dir, utc(2026, 8, 30, 6), 0.5).collect()
    assert {r["table_name"]: r["row_count"] for r in first} == {
        n: read_table(spark, jobs.table(scratch_dir, n)).count() for n in ("orders_clean", "fx_rates", "customer_spend_eur", "country_category_revenue")}
    assert not any(r["shrunk"] for r in first) and {r["previous_count"] for r in first} == {None}
    few = raw.where(F.pmod(F.xxhash64("order_id"), F.lit(10)) == 0)
    with caplog.at_level(logging.WARNING, logger="ordercraft.plans.jobs"):
        second = jobs.refresh_with_counts(spark, few, payloads, scratch_dir, utc(2026, 8, 31, 6), 0.5).collect()
    shrunk = {r["table_name"] for r in second if r["shrunk"]}
    assert {"orders_clean", "customer_spend_eur"} <= shrunk and "fx_rates" not in shrunk
    assert shrunk == {r.getMessage().split()[0] for r in caplog.records if "shrank" in r.getMessage()}
    assert {r["table_name"]: r["previous_count"] for r in second} == {r["table_name"]: r["row_count"] for r in first}
    assert read_table(spark, jobs.table(scratch_dir, "count_history")).count() == 8
    with pytest.raises(X.InvalidRates):
        jobs.refresh_with_counts(spark, few, payloads.where("false"), scratch_dir, utc(2026, 9, 1, 6), 0.5)
    log = read_table(spark, jobs.table(scratch_dir, "pipeline_runs")).orderBy("id").collect()
    assert [r["status"] for r in log] == ["success", "success", "failure"]


def test_counts_compare_with_the_latest_earlier_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {r["table_name"]: r for r in runs.refresh_with_count_check(spark, root).collect()}
    history = [r for r in read_input(spark, root, "count_history").collect() if r["row_count"] is not None]
    assert len(found) == 4
    for name, row in found.items():
        then = max(r["run_at"] for r in history if r["table_name"] == name)
        assert row["previous_count"] == max(r["row_count"] for r in history if (r["table_name"], r["run_at"]) == (name, then))
        assert row["shrunk"] == (row["row_count"] < 0.5 * row["previous_count"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rates_for_orders_convert_like_all_rates(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    needed, every = rates.load_rates_for_orders(spark, root), rates.load_fx_rates(spark, root)
    assert 0 < needed.count() < every.count() and needed.exceptAll(every).isEmpty()
    clean = reports.clean_from(spark, root).where(F.col("fx_reference_date") <= F.lit(AS_OF))
    both = [convert_currency(clean, r).select(*clean.columns, "line_total_eur") for r in (needed, every)]
    assert both[0].exceptAll(both[1]).isEmpty()


def test_rates_before_and_after_a_window(spark):
    days = [dt.date(2024, 1, d) for d in (1, 5, 9, 12)]
    known = spark.createDataFrame([(d, c, 1.0) for d in days for c in ("RON", "HUF", "PLN", "ron")], "rate_date date, currency string, rate_to_eur double")
    window = spark.createDataFrame(
        [("RON", dt.date(2024, 1, 6), dt.date(2024, 1, 9)), ("HUF", dt.date(2023, 12, 1), dt.date(2024, 1, 2)), ("PLN", None, None)],
        "currency string, first_date date, last_date date")
    assert sorted((r["currency"], r["rate_date"].day) for r in X.rates_for_window(known, window).collect()) == [("HUF", 1), ("RON", 5), ("RON", 9)]


def test_an_overtaken_rate_merge_fails(spark, data_dir, scratch_dir, monkeypatch):
    """Rows that arrive between the merge's read and its write stay."""
    root, target = f"{data_dir}/sf0.001", jobs.table(scratch_dir, "fx_rates")
    replace_table(read_input(spark, root, "fx_rates"), target)
    added = spark.createDataFrame([(dt.date(2030, 1, 1), "RON", 5)], "rate_date date, currency string, r int").select(
        "rate_date", "currency", F.col("r").cast("decimal(12,6)").alias("rate_to_eur"))
    merge = X.upsert_rates

    def overtaken(stored, new):
        append_table(added, target)
        return merge(stored, new)

    monkeypatch.setattr(jobs.X, "upsert_rates", overtaken)
    with pytest.raises(RuntimeError, match="came first"):
        jobs.upsert_rates(spark, read_input(spark, root, "rate_payloads"), scratch_dir)
    assert read_table(spark, target).where("rate_date = date'2030-01-01'").count() == 1


def test_jobs_continue_in_a_named_warehouse(spark, data_dir, warehouse, tmp_path):
    root = f"{data_dir}/sf0.001"
    reports.clean_orders(spark, root)
    first = snapshot_folders(spark, f"{warehouse}/orders_clean")
    clean = reports.clean_orders(spark, root)
    assert len(first) == 1 and snapshot_folders(spark, f"{warehouse}/orders_clean") != first
    # A stream reads a published table, stops, and goes on with what was appended.
    raw = read_input(spark, root, "order_lines_raw")
    late = F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0
    published = f"{tmp_path}/order_lines_raw.parquet"
    replace_table(raw.where(~F.coalesce(late, F.lit(False))), published)
    half = streams.stream_clean_orders(spark, str(tmp_path)).count()
    append_table(raw.where(late), published)
    streamed = streams.stream_clean_orders(spark, str(tmp_path))
    assert 0 < half < streamed.count()
    assert as_bag(spark_rows(streamed)) == as_bag(spark_rows(clean))
    assert store.published_dir(spark, "any") == warehouse
