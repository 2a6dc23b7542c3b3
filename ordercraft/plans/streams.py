"""Streaming jobs over a folder of tables, run until all present input is processed.

Each function streams one table file of ``root`` (picked by name), runs its
query with an ``availableNow`` trigger and a checkpoint of its own, and returns what
the query has published. Set ``spark.ordercraft.warehouse`` to have a later call
resume where the last one stopped; without it, each call starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.plans.common import stored_rates
from ordercraft.sources.pages import land_pages
from ordercraft.sources.store import is_folder, is_snapshot_table, published_dir, read_latest, snapshot_folders
from ordercraft.streaming import pipelines as S


def _paths(spark: SparkSession, name: str) -> S.StreamPaths:
    base = f"{published_dir(spark, name)}/stream_{name}"
    return S.StreamPaths(output=f"{base}/{name}", checkpoint=f"{base}/_checkpoint")


def _table_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Stream table ``name`` of ``root``: the current data of a published table, a
    folder of part files, or a single file picked out of ``root`` by name."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if is_snapshot_table(spark, path):
        folders = ",".join(f.rsplit("/", 1)[1] for f in snapshot_folders(spark, path))
        return S.file_stream(spark, f"{path}/{{{folders}}}", schema, glob="*.parquet")
    if is_folder(spark, path):
        return S.file_stream(spark, path, schema, glob="*.parquet")
    return S.file_stream(spark, root, schema, glob=f"{name}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_order_pages(spark: SparkSession, root: str) -> DataFrame:
    """Order pages landed as a stream into the all-text raw table."""
    paths = _paths(spark, "orders_raw")
    _run(S.start_ingest_pages(_table_stream(spark, root, "order_pages", S.PAGE_SCHEMA), paths))
    return spark.read.schema(S.RAW_SCHEMA).parquet(paths.output)


def stream_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines cleaned incrementally; equals the batch clean table."""
    paths = _paths(spark, "orders_clean")
    _run(S.start_clean(_table_stream(spark, root, "order_lines_raw", S.RAW_SCHEMA), paths))
    return spark.read.parquet(paths.output)


def stream_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer EUR spend kept current as raw lines stream in."""
    paths = _paths(spark, "customer_spend_eur")
    raw = _table_stream(spark, root, "order_lines_raw", S.RAW_SCHEMA)
    _run(S.start_customer_spend(raw, stored_rates(spark, root), paths))
    return read_latest(spark, paths.output, ["customer_id"])


def stream_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Books and Electronics EUR revenue per country kept current."""
    paths = _paths(spark, "country_revenue")
    raw = _table_stream(spark, root, "order_lines_raw", S.RAW_SCHEMA)
    _run(S.start_country_revenue(raw, stored_rates(spark, root), paths))
    return read_latest(spark, paths.output, ["country"])


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed EUR revenue per order day kept current, late lines included."""
    paths = _paths(spark, "daily_revenue")
    raw = _table_stream(spark, root, "order_lines_raw", S.RAW_SCHEMA)
    _run(S.start_daily_revenue(raw, stored_rates(spark, root), paths))
    return read_latest(spark, paths.output, ["order_day"])


def stream_rate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Rate fetches applied as they arrive; the latest fetch wins per key."""
    paths = _paths(spark, "fx_rates")
    _run(S.start_rate_payloads(_table_stream(spark, root, "rate_payloads", S.PAYLOAD_SCHEMA), paths))
    return read_latest(spark, paths.output, ["rate_date", "currency"])


def stream_pages_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer EUR spend kept current straight from arriving order pages:
    landing, cleaning, conversion and totals in one checkpointed query."""
    paths = _paths(spark, "page_spend")
    pages = _table_stream(spark, root, "order_pages", S.PAGE_SCHEMA)
    _run(S.start_customer_spend(land_pages(pages), stored_rates(spark, root), paths))
    return read_latest(spark, paths.output, ["customer_id"])
