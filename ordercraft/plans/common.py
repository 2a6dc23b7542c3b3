"""Shared inputs of the jobs: the clean lines and their EUR conversion.

Every job reads its tables from a folder ``root`` holding one parquet table per
name (``order_lines_raw``, ``fx_rates``, ...), so the same code runs against a
local sample or a cluster-wide warehouse path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators.asof import convert_currency
from ordercraft.operators.cleaning import clean_lines
from ordercraft.sources.store import read_input

# The data's "today": reports that look at the clock take it as a parameter.
AS_OF = dt.date(2026, 8, 30)


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The all-text raw order lines of ``root``."""
    return read_input(spark, root, "order_lines_raw")


def stored_rates(spark: SparkSession, root: str) -> DataFrame:
    """The stored rate table of ``root``."""
    return read_input(spark, root, "fx_rates")


def clean_from(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines of the raw table in ``root``."""
    return clean_lines(raw_lines(spark, root))


def converted_from(spark: SparkSession, root: str, rates: DataFrame | None = None) -> DataFrame:
    """Clean lines with their EUR amounts, using ``rates`` or the stored rate table."""
    rates = stored_rates(spark, root) if rates is None else rates
    return convert_currency(clean_from(spark, root), rates)
