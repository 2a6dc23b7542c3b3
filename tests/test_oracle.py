"""Every query with a DuckDB statement gives the same rows as that statement."""

import pytest

from ordercraft.plans import arrivals, customers, monitoring, products, profiling, rates, recovery, reports
from tests.helpers import as_bag, duck, duck_rows, spark_rows

MODULES = [reports, profiling, rates, monitoring, customers, products, arrivals, recovery]
CASES = [
    (m, name)
    for m in MODULES
    for name in dir(m)
    if callable(getattr(m, name)) and hasattr(m, name.upper() + "_SQL") and not name.startswith("_")
]


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, data_dir, con, module, name):
    got = spark_rows(getattr(module, name)(spark, f"{data_dir}/sf0.01"))
    want = duck_rows(con, getattr(module, name.upper() + "_SQL"))
    assert len(got) == len(want)
    assert as_bag(got) == as_bag(want)


def test_ordered_reports_keep_their_order(spark, data_dir, con):
    root = f"{data_dir}/sf0.01"
    for name in ["customer_spend_eur", "country_revenue_all", "top_customers", "top_skus_by_revenue"]:
        got = spark_rows(getattr(reports, name)(spark, root))
        want = duck_rows(con, getattr(reports, name.upper() + "_SQL"))
        assert got == want, name


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return duck(f"{data_dir}/odd")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_tables(spark, data_dir, odd_con, module, name):
    """The copy with nulls, repeated rows and repeated keys matches too."""
    got = spark_rows(getattr(module, name)(spark, f"{data_dir}/odd"))
    want = duck_rows(odd_con, getattr(module, name.upper() + "_SQL"))
    assert as_bag(got) == as_bag(want)


def test_profile_report_agrees_with_single_probes(spark, data_dir):
    from pyspark.sql import functions as F

    from ordercraft.operators import profiling as Q

    raw = spark.read.parquet(f"{data_dir}/sf0.01/order_lines_raw.parquet")
    report = Q.profile_report(raw)
    for probe, single in [("distinct_values", Q.distinct_values(raw)), ("pattern_violations", Q.pattern_violations(raw))]:
        got = report.where(F.col("probe") == probe).count()
        assert got == single.count()
    statuses = {r.status: r.rows for r in Q.value_counts(raw).collect()}
    rows = report.where("probe = 'status_counts'").select(F.get_json_object("detail", "$.status").alias("s"), "value")
    assert {r.s: int(r.value) for r in rows.collect()} == statuses
    total = report.where("probe = 'scalar' AND metric = 'row_count'").first().value
    assert int(total) == raw.count()
