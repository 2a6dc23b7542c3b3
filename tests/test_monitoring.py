"""Monitoring checks on small hand-built logs (all rows made up for the test)."""

import datetime as dt

from ordercraft.operators import monitoring as M
from tests.helpers import utc

RUNS = "id bigint, run_at timestamp, status string, detail string"


def runs(spark, rows):
    return spark.createDataFrame(rows, RUNS)


def test_missed_days_and_failures(spark):
    df = runs(spark, [
        (1, utc(2026, 8, 25, 6, 1), "success", ""),
        (2, utc(2026, 8, 26, 6, 2), "failure", "KeyError: 'RON'"),
        (3, utc(2026, 8, 26, 7, 0), "failure", "HTTPError: 502: Bad Gateway"),
        (4, utc(2026, 8, 27, 6, 0), "failure", "Timeout"),
        (5, utc(2026, 8, 27, 9, 0), "success", ""),
    ])
    missed = {(r.day, r.failures) for r in M.missed_refresh_days(df, dt.date(2026, 8, 29)).collect()}
    assert missed == {(dt.date(2026, 8, 26), 2), (dt.date(2026, 8, 28), 0), (dt.date(2026, 8, 29), 0)}
    kinds = {r.error_type: r.failures for r in M.failure_summary(df).collect()}
    assert kinds == {"KeyError": 1, "HTTPError": 1, "Timeout": 1}
    sla = {r.day: (r.attempts, r.minutes_late, r.failures_before_success) for r in M.refresh_sla_by_day(df).collect()}
    assert sla[dt.date(2026, 8, 25)] == (1, 1.0, 0)
    assert sla[dt.date(2026, 8, 26)] == (2, None, 2)
    assert sla[dt.date(2026, 8, 27)] == (2, 180.0, 1)


def test_staleness_by_run_time_not_id(spark):
    # The run recorded late has the larger id but the earlier time.
    df = runs(spark, [(1, utc(2026, 8, 30, 6, 0), "success", ""), (2, utc(2026, 8, 29, 6, 0), "success", "")])
    r = M.run_staleness(df, utc(2026, 8, 30, 12, 0), 26).first()
    assert r.hours_since_success == 6.0 and r.stale is False
    none = M.run_staleness(runs(spark, [(1, utc(2026, 8, 30, 6, 0), "failure", "X: y")]), utc(2026, 8, 30, 12, 0), 26)
    assert none.first().stale is True


def test_row_count_drift(spark):
    rows = [
        (utc(2026, 8, 1, 6), "orders_clean", 100), (utc(2026, 8, 1, 6), "orders_clean", 100),
        (utc(2026, 8, 2, 6), "orders_clean", None), (utc(2026, 8, 3, 6), "orders_clean", 40),
        (utc(2026, 8, 4, 6), "orders_clean", 100), (utc(2026, 8, 1, 6), "fx_rates", 0),
        (utc(2026, 8, 2, 6), "fx_rates", 0),
    ]
    df = spark.createDataFrame(rows, "run_at timestamp, table_name string, row_count bigint")
    got = [(r.table_name, r.previous_count, r.row_count, r.ratio) for r in M.row_count_drift(df, 0.5).collect()]
    assert got == [("orders_clean", 100, 40, 0.4)]
