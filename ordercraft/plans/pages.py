"""Page jobs over a folder of tables: land, audit and merge fetched pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import RAW_COLUMNS
from ordercraft.plans import jobs
from ordercraft.plans.common import clean_from
from ordercraft.sources.pages import RAW_SCHEMA, audit_pages, land_pages
from ordercraft.sources.store import is_snapshot_table, published_dir, read_input, read_table, replace_table


def ingest_order_pages(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the fetched pages and replace the all-text raw table by their lines; returns it.

    An empty fetch publishes nothing, and the result is empty.
    """
    warehouse = published_dir(spark, "ingest")
    done = jobs.ingest_pages(spark, read_input(spark, root, "order_pages"), warehouse)
    if done.published is None:
        return spark.createDataFrame([], RAW_SCHEMA).select(*RAW_COLUMNS)
    return read_table(spark, jobs.table(warehouse, "orders_raw"))


def page_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per page: objects, missing keys, extra keys and non-text values."""
    return audit_pages(read_input(spark, root, "order_pages"))


def merge_pages_into_clean(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean lines of ``root``, then append those that the new pages add; returns the table.

    Equals cleaning the old and new raw lines together. The history is cleaned once.
    """
    warehouse = published_dir(spark, "merge")
    target = jobs.table(warehouse, "orders_clean")
    replace_table(clean_from(spark, root), target)
    jobs.merge_into_clean(spark, land_pages(read_input(spark, root, "order_pages")), warehouse)
    return read_table(spark, target)


#: The tables that a build publishes, and the column of each report that adds up.
BUILT = {"orders_raw": None, "orders_clean": None, "fx_rates": None,
         "customer_spend_eur": "total_spend_eur", "country_category_revenue": "total_revenue_eur"}


def build_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Build raw lines, clean lines, rates and both EUR reports from the fetched pages alone.

    Returns the rows of each table afterwards and the total of each report.
    """
    warehouse = published_dir(spark, "build")
    jobs.build_from_pages(spark, read_input(spark, root, "order_pages"), read_input(spark, root, "rate_payloads"), warehouse)

    def summary(name: str, total: str | None) -> DataFrame:
        target = jobs.table(warehouse, name)
        rows = read_table(spark, target) if is_snapshot_table(spark, target) else spark.range(0)
        amount = F.sum(total) if total in rows.columns else F.lit(None)
        return rows.agg(F.count(F.lit(1)).alias("row_count"), amount.cast("decimal(38,2)").alias("total_eur")).select(
            F.lit(name).alias("table_name"), "row_count", "total_eur")

    return reduce(DataFrame.union, [summary(*item) for item in BUILT.items()])
