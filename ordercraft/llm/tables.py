"""Reading the tables of a folder, and settings that several operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder with a Parquet table per name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lowest_hashed(rows: DataFrame, key: str, most: int) -> DataFrame:
    """A repeatable sample of up to ``most`` rows: those whose keys have the lowest hashes.

    Of a larger table, only about twice as many rows are sorted, so the one task that merges
    them gets no more when the table grows.
    """
    place = F.xxhash64(key)
    n = rows.count()
    if n > 2 * most:
        rows = rows.where(place < (2 * most << 64) // n - (1 << 63))
    return rows.orderBy(place, *rows.columns).limit(most)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of the given folder, or of the one that TOKENIZER_DIR names.

    It is read where the job is planned and sent to the tasks, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
