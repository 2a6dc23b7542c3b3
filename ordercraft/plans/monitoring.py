"""Monitoring jobs over the refresh log and the row-count history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators import monitoring as M
from ordercraft.plans.common import AS_OF
from ordercraft.sources.store import read_input

# Health-check parameters: the check time and how old a success may get.
CHECK_TIME = dt.datetime(2026, 8, 30, 12, 0, 0, tzinfo=dt.timezone.utc)
MAX_AGE_HOURS = 26
MIN_RATIO = 0.5


def run_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the refresh job's latest success is more than 26 hours old."""
    return M.run_staleness(read_input(spark, root, "refresh_runs"), CHECK_TIME, MAX_AGE_HOURS)


RUN_STALENESS_SQL = """
SELECT max(run_at) AS last_run_at, max(run_at) FILTER (WHERE status = 'success') AS last_success_at,
       epoch(TIMESTAMPTZ '2026-08-30 12:00:00+00' - max(run_at) FILTER (WHERE status = 'success')) / 3600.0
         AS hours_since_success,
       coalesce(epoch(TIMESTAMPTZ '2026-08-30 12:00:00+00' - max(run_at) FILTER (WHERE status = 'success'))
                / 3600.0 > 26, true) AS stale
FROM refresh_runs
"""


def row_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Published tables whose row count fell below half of the previous run's."""
    return M.row_count_drift(read_input(spark, root, "count_history"), MIN_RATIO)


ROW_COUNT_DRIFT_SQL = """
SELECT table_name, run_at, previous_count, row_count, row_count / previous_count AS ratio FROM (
  SELECT *, lag(row_count) OVER (PARTITION BY table_name ORDER BY run_at) AS previous_count
  FROM (SELECT DISTINCT * FROM count_history WHERE row_count IS NOT NULL) d
) x WHERE row_count < 0.5 * previous_count
"""


def missed_refresh_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the daily refresh never succeeded."""
    return M.missed_refresh_days(read_input(spark, root, "refresh_runs"), AS_OF)


MISSED_REFRESH_DAYS_SQL = f"""
WITH per_day AS (
  SELECT CAST(timezone('UTC', run_at) AS DATE) AS day,
         count(*) FILTER (WHERE status = 'success') AS successes,
         count(*) FILTER (WHERE status = 'failure') AS failures
  FROM refresh_runs GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM per_day), DATE '{AS_OF.isoformat()}',
                                     INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT d.day, coalesce(p.failures, 0) AS failures FROM days d LEFT JOIN per_day p USING (day)
WHERE coalesce(p.successes, 0) = 0
"""


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed refresh runs by error type."""
    return M.failure_summary(read_input(spark, root, "refresh_runs"))


FAILURE_SUMMARY_SQL = """
SELECT CASE WHEN strpos(detail, ': ') > 0 THEN substr(detail, 1, strpos(detail, ': ') - 1) ELSE detail END
         AS error_type,
       count(*) AS failures, min(run_at) AS first_at, max(run_at) AS last_at
FROM refresh_runs WHERE status = 'failure' GROUP BY 1
"""


def refresh_sla_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: refresh attempts, first success, minutes past 06:00 UTC, failures before it."""
    return M.refresh_sla_by_day(read_input(spark, root, "refresh_runs"))


REFRESH_SLA_BY_DAY_SQL = """
WITH d AS (SELECT *, CAST(timezone('UTC', run_at) AS DATE) AS day FROM refresh_runs),
p AS (SELECT day, count(*) AS attempts, min(run_at) FILTER (WHERE status = 'success') AS first_success_at
      FROM d GROUP BY day)
SELECT p.day, p.attempts, p.first_success_at,
       (epoch(p.first_success_at) - epoch(CAST(p.day AS TIMESTAMP) + INTERVAL 6 HOUR)) / 60.0 AS minutes_late,
       (SELECT count(*) FROM d WHERE d.day = p.day AND d.status = 'failure'
          AND (p.first_success_at IS NULL OR d.run_at < p.first_success_at)) AS failures_before_success
FROM p
"""
