"""Run-log jobs over a folder of tables.

The given ``refresh_runs`` table seeds a log in a fresh working folder (the
input folder is never written), the job appends to it, and the result is read
back from the published log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.plans.common import raw_lines
from ordercraft.plans.jobs import log_run as append_run
from ordercraft.plans.jobs import refresh, refresh_with_counts, seed_log, table
from ordercraft.sources.store import published_dir, read_input, read_table, replace_table

LOG_RUN_AT = dt.datetime(2026, 8, 30, 6, 4, 0, tzinfo=dt.timezone.utc)
MIN_RATIO = 0.5
REFRESH_RUN_AT = dt.datetime(2026, 8, 30, 6, 15, 0, tzinfo=dt.timezone.utc)


def log_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run log after appending one successful run."""
    log = table(published_dir(spark, "run-log"), "pipeline_runs")
    seed_log(spark, read_input(spark, root, "refresh_runs"), log)
    append_run(spark, log, "success", "", LOG_RUN_AT)
    return read_table(spark, log)


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily refresh and return the run row it appended to the log."""
    warehouse = published_dir(spark, "refresh")
    log = table(warehouse, "pipeline_runs")
    seed_log(spark, read_input(spark, root, "refresh_runs"), log)
    refresh(spark, raw_lines(spark, root), read_input(spark, root, "rate_payloads"), warehouse, REFRESH_RUN_AT)
    runs = read_table(spark, log)
    newest = runs.agg(F.max("id").alias("id"))
    return runs.join(newest, "id", "left_semi")


def refresh_with_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily refresh, record the rows of each published table and flag those that shrank by half.

    The given log and row-count history are copied to the working folder first, and continued there.
    """
    warehouse = published_dir(spark, "refresh")
    seed_log(spark, read_input(spark, root, "refresh_runs"), table(warehouse, "pipeline_runs"))
    replace_table(read_input(spark, root, "count_history"), table(warehouse, "count_history"))
    return refresh_with_counts(spark, raw_lines(spark, root), read_input(spark, root, "rate_payloads"), warehouse, REFRESH_RUN_AT, MIN_RATIO)
