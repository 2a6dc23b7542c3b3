"""Publishing jobs on the smallest sample: refresh, run log and merges."""

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import clean_lines
from ordercraft.plans import jobs
from ordercraft.sources.pages import land_pages
from ordercraft.sources.store import read_input, read_table
from tests.helpers import utc


def test_refresh_publishes_and_logs(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    raw, payloads = read_input(spark, root, "order_lines_raw"), read_input(spark, root, "rate_payloads")
    row = jobs.refresh(spark, raw, payloads, scratch_dir, utc(2026, 8, 30, 6, 15)).first()
    assert (row.id, row.status, row.detail) == (1, "success", "")
    spend = read_table(spark, jobs.table(scratch_dir, "customer_spend_eur"))
    assert spend.count() > 0
    from ordercraft.operators.asof import convert_currency
    from ordercraft.operators.reports import country_revenue_above, customer_spend

    conv = convert_currency(clean_lines(raw), read_table(spark, jobs.table(scratch_dir, "fx_rates")))
    assert sorted(map(tuple, spend.collect())) == sorted(map(tuple, customer_spend(conv).collect()))
    published = read_table(spark, jobs.table(scratch_dir, "country_category_revenue"))
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, country_revenue_above(conv, threshold=40000).collect()))
    again = jobs.refresh(spark, raw, payloads, scratch_dir, utc(2026, 8, 31, 6, 15)).first()
    assert again.id == 2
    assert sorted(map(tuple, read_table(spark, jobs.table(scratch_dir, "customer_spend_eur")).collect())) == \
        sorted(map(tuple, spend.collect()))


def test_failed_refresh_logs_and_raises(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_input(spark, root, "order_lines_raw")
    no_rates = read_input(spark, root, "rate_payloads").where(F.lit(False))
    with pytest.raises(Exception):
        jobs.refresh(spark, raw, no_rates, scratch_dir, utc(2026, 8, 30, 6, 15))
    log = read_table(spark, jobs.table(scratch_dir, "pipeline_runs")).collect()
    assert len(log) == 1 and log[0].status == "failure" and log[0].detail.startswith("InvalidRates: ")


def test_log_run_creates_and_appends(spark, scratch_dir):
    log = f"{scratch_dir}/runs"
    jobs.log_run(spark, log, "success", "", utc(2026, 8, 30, 6, 4))
    jobs.log_run(spark, log, "failure", "KeyError: 'RON'", utc(2026, 8, 31, 6, 4))
    rows = sorted(read_table(spark, log).collect())
    assert [(r.id, r.status) for r in rows] == [(1, "success"), (2, "failure")]


def test_merge_equals_cleaning_everything(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_input(spark, root, "order_lines_raw")
    new_raw = land_pages(read_input(spark, root, "order_pages"))
    jobs.publish_clean(spark, raw, scratch_dir)
    added = jobs.merge_into_clean(spark, new_raw, scratch_dir)
    assert added > 0
    assert jobs.merge_into_clean(spark, new_raw, scratch_dir) == 0
    merged = read_table(spark, jobs.table(scratch_dir, "orders_clean"))
    expected = clean_lines(raw.unionByName(new_raw))
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
    rejected = read_table(spark, jobs.table(scratch_dir, "orders_rejected"))
    assert rejected.agg(F.sum("copies")).first()[0] == raw.count() - clean_lines(raw).count()


def test_clean_rerun_and_strict_failure_keep_tables(spark, data_dir, scratch_dir):
    from ordercraft.operators.cleaning import CastFailure

    raw = read_input(spark, f"{data_dir}/sf0.001", "order_lines_raw")
    jobs.publish_clean(spark, raw, scratch_dir)
    target = jobs.table(scratch_dir, "orders_clean")
    first = read_table(spark, target)
    n = first.count()
    jobs.publish_clean(spark, raw, scratch_dir)
    again = read_table(spark, target)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    # The raw sample holds values that cannot be typed, so a strict build stops
    # before publishing and the table stays as it was.
    with pytest.raises(CastFailure):
        jobs.publish_clean(spark, raw, scratch_dir, strict=True)
    assert read_table(spark, target).count() == n


def test_rate_upsert_job_and_load_report(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    payloads = read_input(spark, root, "rate_payloads")
    load = jobs.load_rates(spark, payloads, scratch_dir)
    assert load.rows > 0 and load.dropped_null_entries >= 0
    target = jobs.table(scratch_dir, "fx_rates")
    jobs.upsert_rates(spark, payloads, scratch_dir)
    once = sorted(map(tuple, read_table(spark, target).collect()))
    jobs.upsert_rates(spark, payloads, scratch_dir)
    assert sorted(map(tuple, read_table(spark, target).collect())) == once
    assert len(once) == load.rows


def test_a_replacement_that_another_write_overtook_fails(spark, scratch_dir):
    from ordercraft.sources import store

    target = f"{scratch_dir}/totals"
    store.append_versions(spark.range(3), target, 1)
    seen = store.last_version(spark, target)
    store.append_versions(spark.range(3, 5), target, 2)
    with pytest.raises(RuntimeError, match="came first"):
        store.replace_table(spark.range(1), target, seen)
    assert store.read_latest(spark, target, ["id"]).count() == 5
    store.compact_versions(spark, target, ["id"])
    assert store.read_table(spark, target).count() == 5


def test_every_probe_is_in_the_profile(spark, data_dir):
    from ordercraft.plans.profiling import profile_orders

    found = {r["probe"] for r in profile_orders(spark, f"{data_dir}/sf0.001").select("probe").distinct().collect()}
    assert {"sample_rows", "duplicate_key_rows", "duplicate_groups", "column_profile", "status_counts"} <= found


def test_conflicting_rates_and_times_are_refused(spark):
    from ordercraft.operators.asof import asof_join

    lines = spark.sql("select 'RON' as currency, date'2026-01-02' as day")
    rates = spark.sql("select 'RON' as currency, date'2026-01-01' as rate_date, explode(array(1, 2)) as rate")
    with pytest.raises(ValueError, match="different values"):
        asof_join(lines, rates, "currency", "day", "rate_date")
    with pytest.raises(TypeError, match="must be a date"):
        asof_join(lines.withColumn("day", lines.day.cast("timestamp")), rates, "currency", "day", "rate_date")
