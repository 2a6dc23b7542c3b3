"""The command line lists and runs queries and publishes results."""

from ordercraft.__main__ import main
from ordercraft.plans.catalog import jobs
from ordercraft.sources.store import read_table


def test_catalog_holds_the_core_reports():
    names = set(jobs())
    assert {"clean_orders", "customer_spend_eur", "country_category_revenue", "load_fx_rates",
            "profile_orders", "stream_clean_orders"} <= names


def test_run_publishes(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/status"
    assert main(["run", "status_counts", "--root", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert read_table(spark, out).count() > 0


def test_ingest_clean_refresh_from_the_command_line(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    assert main(["ingest", "--root", root, "--warehouse", scratch_dir]) == 0
    assert main(["clean", "--warehouse", scratch_dir]) == 0
    assert main(["merge", "--root", root, "--warehouse", scratch_dir]) == 0
    assert main(["refresh", "--root", root, "--warehouse", scratch_dir]) == 0
    log = read_table(spark, f"{scratch_dir}/pipeline_runs").collect()
    assert [r.status for r in log] == ["success"]
    assert read_table(spark, f"{scratch_dir}/customer_spend_eur").count() > 0
