"""Publishing jobs: ingest, clean, load rates, refresh reports, log runs.

Every published table is written with :func:`ordercraft.sources.store.replace_table`
or :func:`~ordercraft.sources.store.append_table`, so a failed step leaves the
previous version visible and a rerun after a failure publishes the same
tables as one uninterrupted run.

A warehouse is a folder holding the published tables by name:
``orders_raw``, ``orders_clean``, ``orders_rejected``, ``fx_rates``,
``customer_spend_eur``, ``country_category_revenue`` and ``pipeline_runs``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ordercraft.operators import rates as X
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import RAW_COLUMNS, check_castable, clean_lines, rejected_lines
from ordercraft.operators.monitoring import compared_counts
from ordercraft.operators.recovery import respelled
from ordercraft.operators.reports import completed_lines, report_totals, revenue_above_from_totals, spend_from_totals
from ordercraft.sources.pages import RAW_SCHEMA, land_pages
from ordercraft.sources.rates import rate_entries
from ordercraft.sources.store import (
    append_table,
    is_snapshot_table,
    read_table,
    replace_table,
    settled_version,
    show_staged,
    stage_table,
    write_snapshot_json,
)

LOG = logging.getLogger(__name__)

LOG_SCHEMA = StructType([
    StructField("id", LongType(), False), StructField("run_at", TimestampType(), False),
    StructField("status", StringType(), False), StructField("detail", StringType(), True),
])


def table(warehouse: str, name: str) -> str:
    """Path of published table ``name`` in ``warehouse``."""
    return warehouse.rstrip("/") + "/" + name


def replace_counted(df: DataFrame, target: str) -> int:
    """Replace a table and return its number of rows, counted while they are written."""
    seen = Observation()
    replace_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), target)
    return seen.get["rows"]


# --- ingest -----------------------------------------------------------------------

@dataclass
class IngestResult:
    """Outcome of a landing run: rows landed, snapshot folder, published folder (None if empty)."""

    rows: int
    snapshot: str
    published: str | None


def ingest_pages(spark: SparkSession, pages: DataFrame, warehouse: str,
                 snapshot_root: str | None = None) -> IngestResult:
    """Land fetched pages as the all-text raw table.

    Steps: decode every page (a malformed page fails here, before anything is
    published), save the records as a JSON snapshot, then load the snapshot.
    An empty fetch leaves the existing raw table untouched.
    """
    snapshot = (snapshot_root or table(warehouse, "_snapshots")).rstrip("/") + f"/orders-{uuid.uuid4().hex}"
    write_snapshot_json(land_pages(pages), snapshot)
    landed = spark.read.schema(RAW_SCHEMA).json(snapshot).select(*RAW_COLUMNS)
    n = landed.count()
    if n == 0:
        return IngestResult(0, snapshot, None)
    return IngestResult(n, snapshot, replace_table(landed, table(warehouse, "orders_raw")))


# --- clean ------------------------------------------------------------------------

def publish_clean(spark: SparkSession, raw: DataFrame, warehouse: str, strict: bool = False) -> None:
    """Replace ``orders_clean`` and write the quarantined rows beside it.

    With ``strict`` the build stops before publishing if any raw value cannot
    be typed, as a database cast would.
    """
    if strict:
        check_castable(raw)
    replace_table(clean_lines(raw), table(warehouse, "orders_clean"))
    replace_table(rejected_lines(raw), table(warehouse, "orders_rejected"))


# Largest number of new clean lines sent to every task when merging (about 50 MB).
MERGE_BROADCAST_ROWS = 200_000


def merge_new_lines(existing_clean: DataFrame, new_raw: DataFrame,
                    new_rows: int | None = None, broadcast_rows: int = MERGE_BROADCAST_ROWS) -> DataFrame:
    """Clean lines of ``new_raw`` that the clean table does not hold yet.

    Cleaning is row-local up to the final merge of equal rows, so cleaning the
    union of old and new raw lines equals the old clean table plus the new
    clean lines it lacks. Only those are computed: an anti join on all 14
    typed columns (NULLs equal), with no rewrite of the existing table.

    When the number of new clean lines is known (``new_rows``) and small, the
    existing table is first narrowed to rows equal to some new line with a
    broadcast semi join, so the large table is scanned once and never
    shuffled; the anti join then runs against that handful of rows.
    """
    new_clean = clean_lines(new_raw)
    candidates = existing_clean
    if new_rows is not None and new_rows <= broadcast_rows:
        probe = F.broadcast(new_clean.select(*RAW_COLUMNS))
        cond = [existing_clean[c].eqNullSafe(probe[c]) for c in RAW_COLUMNS]
        candidates = existing_clean.join(probe, cond, "left_semi")
    cond = [new_clean[c].eqNullSafe(candidates[c]) for c in RAW_COLUMNS]
    return new_clean.join(candidates, cond, "left_anti")


def publish_repaired(spark: SparkSession, raw: DataFrame, warehouse: str) -> str:
    """Write the lines that only an unusual spelling kept out as ``orders_repaired``; returns its path.

    Those that ``orders_clean`` lacks are added to it in one step, so a second run adds nothing.
    Without a clean table, it is built first.
    """
    clean, repaired = table(warehouse, "orders_clean"), table(warehouse, "orders_repaired")
    if not is_snapshot_table(spark, clean):
        publish_clean(spark, raw, warehouse)
    spelled = respelled(raw)
    n = spelled.count()
    replace_table(merge_new_lines(clean_lines(raw), spelled, n), repaired)
    new = merge_new_lines(read_table(spark, clean), spelled, n)
    if not new.isEmpty():
        append_table(new, clean)
    return repaired


def publish_report(report: DataFrame, warehouse: str, name: str, total: str, key: str) -> DataFrame:
    """Replace one published report and return it in its order: largest total first, then by key."""
    target = table(warehouse, name)
    replace_table(report, target)
    return read_table(report.sparkSession, target).orderBy(F.desc_nulls_first(total), F.asc_nulls_first(key))


def merge_into_clean(spark: SparkSession, new_raw: DataFrame, warehouse: str) -> int:
    """Append the new clean lines to ``orders_clean`` in one step; a repeated
    merge of the same lines appends nothing."""
    target = table(warehouse, "orders_clean")
    staged_raw = new_raw.persist()
    try:
        new_rows = clean_lines(staged_raw).count()
        fresh = merge_new_lines(read_table(spark, target), staged_raw, new_rows).persist()
        try:
            n = fresh.count()
            if n:
                append_table(fresh, target)
        finally:
            fresh.unpersist()
        return n
    finally:
        staged_raw.unpersist()


# --- rates -----------------------------------------------------------------------

@dataclass
class RateLoad:
    """Outcome of a rate load: rows published and null-rate entries dropped."""

    rows: int
    dropped_null_entries: int


def load_rates(spark: SparkSession, payloads: DataFrame, warehouse: str, window: DataFrame | None = None) -> RateLoad:
    """Flatten, validate and replace ``fx_rates``.

    With a ``window`` (currency, first_date, last_date), only the rates that it needs are
    loaded. Null-rate entries are dropped and reported in the log. An empty or invalid
    result raises before anything is published, so the old rate table stays.
    """
    entries = rate_entries(payloads).persist()
    try:
        dropped = X.dropped_null_entries(entries).count()
        if dropped:
            LOG.warning("dropped %d rate entries without a value", dropped)
        rates = X.latest_rates(entries)
        rates = (rates if window is None else X.rates_for_window(rates, window)).persist()
        try:
            n = X.validate_rates(rates)
            replace_table(rates, table(warehouse, "fx_rates"))
        finally:
            rates.unpersist()
        return RateLoad(n, dropped)
    finally:
        entries.unpersist()


def upsert_rates(spark: SparkSession, payloads: DataFrame, warehouse: str) -> None:
    """Merge the payload rates into ``fx_rates`` (new keys added, revisions win).

    Raises if the table is written to meanwhile, and leaves that write in place.
    """
    target = table(warehouse, "fx_rates")
    seen = settled_version(spark, target)
    merged = X.upsert_rates(read_table(spark, target), X.latest_rates(rate_entries(payloads)))
    replace_table(merged, target, seen)


# --- run log ---------------------------------------------------------------------

def log_run(spark: SparkSession, log_table: str, status: str, detail: str = "",
            run_at: dt.datetime | None = None) -> DataFrame:
    """Append one run record (id = largest id + 1, 1 for a new log).

    Creates the log when it does not exist; existing rows are never rewritten.
    Returns the appended row.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    if run_at.tzinfo is None:
        run_at = run_at.replace(tzinfo=dt.timezone.utc)
    if is_snapshot_table(spark, log_table):
        next_id = read_table(spark, log_table).agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    else:
        next_id = 1
    micros = int(run_at.timestamp() * 1_000_000)
    row = spark.createDataFrame([(int(next_id), micros, status, detail)],
                                "id long, run_at long, status string, detail string")
    # From epoch microseconds, so the session time zone cannot shift the instant.
    row = row.select("id", F.timestamp_micros("run_at").alias("run_at"), "status", "detail")
    append_table(row, log_table)
    return row


def seed_log(spark: SparkSession, existing: DataFrame, log_table: str) -> None:
    """Start a log table from existing run records."""
    replace_table(existing.select(*LOG_SCHEMA.fieldNames()), log_table)


# --- daily refresh ---------------------------------------------------------------

def _rebuild(spark: SparkSession, lines: DataFrame, payloads: DataFrame, warehouse: str) -> dict[str, int]:
    """Reload the rates and replace both reports on them; returns the rows of each table."""
    counts = {"fx_rates": load_rates(spark, payloads, warehouse).rows}
    rates = read_table(spark, table(warehouse, "fx_rates"))
    totals = report_totals(convert_currency(completed_lines(lines), rates)).persist()
    try:
        for name, report in (("customer_spend_eur", spend_from_totals), ("country_category_revenue", revenue_above_from_totals)):
            counts[name] = replace_counted(report(totals), table(warehouse, name))
    finally:
        totals.unpersist()
    return counts


def refresh(spark: SparkSession, raw: DataFrame | None, payloads: DataFrame, warehouse: str,
            run_at: dt.datetime | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Daily refresh: reload rates, rebuild both EUR reports, log the run.

    Pass the published clean table as ``clean`` to skip re-cleaning the raw
    history (and its de-duplicating shuffle) every day; otherwise ``raw`` is
    cleaned first.

    Orders are not re-landed. One grouping-sets aggregation computes both
    reports' totals; only that small result is cached, and both reports are
    published from it. On any error a ``failure`` row with ``Type: message`` is
    logged and the error is raised again. Returns the appended log row.
    """
    log = table(warehouse, "pipeline_runs")
    try:
        _rebuild(spark, clean if clean is not None else clean_lines(raw), payloads, warehouse)
    except Exception as exc:
        log_run(spark, log, "failure", f"{type(exc).__name__}: {exc}", run_at)
        raise
    return log_run(spark, log, "success", "", run_at)


def refresh_with_counts(spark: SparkSession, raw: DataFrame, payloads: DataFrame, warehouse: str,
                        run_at: dt.datetime, min_ratio: float) -> DataFrame:
    """Clean and refresh, then record how many rows each published table holds.

    The counts are appended to ``count_history``. A table with fewer than ``min_ratio`` of
    its rows at the previous run is named in a warning, since a report that shrank this much is more
    often a broken feed than a change in business. Returns the comparison.
    """
    log, history = table(warehouse, "pipeline_runs"), table(warehouse, "count_history")
    try:
        target = table(warehouse, "orders_clean")
        counts = {"orders_clean": replace_counted(clean_lines(raw), target)}
        counts |= _rebuild(spark, read_table(spark, target), payloads, warehouse)
    except Exception as exc:
        log_run(spark, log, "failure", f"{type(exc).__name__}: {exc}", run_at)
        raise
    log_run(spark, log, "success", "", run_at)
    rows = [(int(run_at.timestamp() * 1_000_000), name, n) for name, n in counts.items()]
    now = spark.createDataFrame(rows, "run_at long, table_name string, row_count long").withColumn("run_at", F.timestamp_micros("run_at"))
    earlier = read_table(spark, history) if is_snapshot_table(spark, history) else now.limit(0)
    compared = compared_counts(now, earlier, min_ratio)
    shrunk = [r for r in compared.collect() if r.shrunk]  # one row per published table
    append_table(now, history)
    for r in shrunk:
        LOG.warning("%s shrank from %d to %d rows", r.table_name, r.previous_count, r.row_count)
    return compared


def build_from_pages(spark: SparkSession, pages: DataFrame, payloads: DataFrame, warehouse: str) -> bool:
    """Build all tables from a fetched extract; returns whether it held any row.

    The five tables ``orders_raw``, ``orders_clean``, ``fx_rates`` and the two reports are all
    written and checked before the first is replaced. A malformed page, an invalid rate
    table or an empty fetch therefore leaves every table as it was.
    """
    snapshot = table(warehouse, f"_snapshots/orders-{uuid.uuid4().hex}")
    write_snapshot_json(land_pages(pages), snapshot)
    landed = spark.read.schema(RAW_SCHEMA).json(snapshot).select(*RAW_COLUMNS)
    if landed.isEmpty():
        return False
    staged = {}

    def stage(name: str, rows: DataFrame) -> DataFrame:
        staged[name] = stage_table(rows, table(warehouse, name))
        return spark.read.parquet(staged[name])

    rates = stage("fx_rates", X.latest_rates(rate_entries(payloads)))
    X.validate_rates(rates)
    clean = stage("orders_clean", clean_lines(stage("orders_raw", landed)))
    totals = report_totals(convert_currency(completed_lines(clean), rates)).persist()
    try:
        stage("customer_spend_eur", spend_from_totals(totals))
        stage("country_category_revenue", revenue_above_from_totals(totals))
    finally:
        totals.unpersist()
    for folder in staged.values():
        show_staged(spark, folder)
    return True
