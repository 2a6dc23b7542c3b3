"""Structured Streaming jobs: land pages, clean lines, keep EUR totals and rates current.

Sources are folders of parquet files (new files are new input); a glob picks
the table's files. Every query keeps its progress in a checkpoint folder, so
a restarted query resumes where it stopped with nothing lost or counted
twice:

* landing and cleaning append to file-sink tables, whose commit log makes each
  micro-batch visible exactly once;
* running totals and rates are kept in Spark's state store; ``foreachBatch``
  appends each batch's changed keys, with their absolute values, to an upsert
  table that readers resolve to the newest version per key
  (:func:`ordercraft.sources.store.read_latest`). A batch writes only what it
  changed, and replaying it after a failure appends identical versions.

Repeated lines are merged with ``dropDuplicates`` on all 14 typed columns and
no watermark, as the batch clean does: a repeat is recognised however late it
arrives. That state grows with the number of distinct clean lines; on a
cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so it lives on local disk
and in checkpoints rather than in executor memory. Late lines update their own
day, since the totals keep all keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.functions.parsing import round_money
from ordercraft.operators import rates as X
from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import RAW_COLUMNS, add_line_total, parse_lines, valid_line
from ordercraft.operators.reports import REPORT_CATEGORIES, attributable_lines, completed_lines, revenue_lines
from ordercraft.sources.pages import RAW_SCHEMA, land_pages
from ordercraft.sources.rates import rate_entries
from ordercraft.sources.store import append_versions

PAGE_SCHEMA = "page_no bigint, fetched_at timestamp, body string"
PAYLOAD_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp, base string, symbols string, "
    "window_start date, window_end date, payload string"
)


def file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files in ``folder`` (optionally matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def clean_stream(raw: DataFrame) -> DataFrame:
    """Clean lines of a raw-line stream, repeats merged across all batches."""
    parsed = parse_lines(raw).where(valid_line())
    return add_line_total(parsed.dropDuplicates(RAW_COLUMNS))


def _upsert(target: str):
    """foreachBatch writer: append the batch's new key versions to ``target``.

    Only the keys a batch changed are written; the table is never rewritten,
    so a batch costs the size of its changes, not of the table.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        append_versions(batch, target, epoch_id)

    return write


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and progress."""

    output: str
    checkpoint: str


def start_ingest_pages(pages: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines of each arriving page to the raw table (file sink)."""
    writer = (
        land_pages(pages).writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint).outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(paths.output)


def start_clean(raw: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append each new clean line to the clean table exactly once."""
    writer = (
        clean_stream(raw).writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint).outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start(paths.output)


def _start_totals(totals: DataFrame, paths: StreamPaths, finish, trigger) -> StreamingQuery:
    upsert = _upsert(paths.output)

    def write(batch: DataFrame, epoch_id: int) -> None:
        upsert(finish(batch), epoch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _money(col: str, name: str) -> Column:
    return round_money(F.col(col)).alias(name)


def start_customer_spend(raw: DataFrame, rates: DataFrame, paths: StreamPaths,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep per-customer completed EUR spend current in the spend table."""
    lines = attributable_lines(convert_currency(clean_stream(raw), rates))
    totals = lines.groupBy("customer_id").agg(F.sum("line_total_eur").alias("_total"))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("customer_id", _money("_total", "total_spend_eur"))

    return _start_totals(totals, paths, finish, trigger)


def start_country_revenue(raw: DataFrame, rates: DataFrame, paths: StreamPaths,
                          categories=REPORT_CATEGORIES, trigger: dict | None = None) -> StreamingQuery:
    """Keep completed Books and Electronics EUR revenue per country current."""
    lines = revenue_lines(convert_currency(clean_stream(raw), rates), categories)
    totals = lines.groupBy("country").agg(F.sum("line_total_eur").alias("_total"))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("country", _money("_total", "total_revenue_eur"))

    return _start_totals(totals, paths, finish, trigger)


def start_daily_revenue(raw: DataFrame, rates: DataFrame, paths: StreamPaths,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep completed EUR revenue per order day current; late lines update their day."""
    lines = completed_lines(convert_currency(clean_stream(raw), rates))
    totals = lines.groupBy(F.col("order_ts").cast("date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total_eur").alias("_total")
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.select("order_day", "lines", _money("_total", "revenue_eur"))

    return _start_totals(totals, paths, finish, trigger)


def start_rate_payloads(payloads: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Upsert arriving rate fetches into the rate table; the latest fetch wins
    whatever order fetches arrive in."""
    eff = X.effective_entries(rate_entries(payloads))
    latest = eff.groupBy(*X.KEY).agg(
        F.max_by("rate_to_eur", F.struct("fetched_at", "fetch_id")).alias("rate_to_eur")
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.select(*X.KEY, "rate_to_eur")

    return _start_totals(latest, paths, finish, trigger)


__all__ = [
    "PAGE_SCHEMA", "PAYLOAD_SCHEMA", "RAW_SCHEMA", "StreamPaths", "clean_stream", "file_stream",
    "start_clean", "start_country_revenue", "start_customer_spend", "start_daily_revenue",
    "start_ingest_pages", "start_rate_payloads",
]
