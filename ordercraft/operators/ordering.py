"""Work that follows the order of a whole table, without one task that holds the table.

Rows are dealt to buckets by ranges of their order key, so each bucket can be sorted on its own
and only small facts (a count, a last row) pass from one bucket to the next. The ranges are fixed
once from a sample and become part of the plan. A row's bucket therefore depends on its key
alone, and a task that is run again deals its rows as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys per bucket; more make the buckets more even.
SAMPLED = 50

BUCKET = "_bucket"


def bucketed(rows: DataFrame, order: list[str], buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: rows of a later bucket come after all rows of an earlier one.

    ``order`` names columns, NULL first. Rows that are equal in all of them share a bucket, so
    end with a column that tells ties apart where they may be many. Buckets are numbered from 0
    and there are at most ``buckets``, by default as many as shuffle partitions. About
    :data:`SAMPLED` keys a bucket are gathered to choose the ranges.
    """
    buckets = buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.struct(*order).alias("key"))
    wanted = SAMPLED * buckets
    sample = keys.sample(min(1.0, wanted / max(keys.count(), 1)), seed=1)
    bounds = F.slice(F.filter(F.sort_array(F.collect_list("key")), lambda _, i: i % SAMPLED == SAMPLED - 1), 1, buckets - 1)
    found = sample.agg(F.to_json(bounds).alias("bounds"), F.size(bounds).alias("n")).first()
    if not found.n:
        return rows.withColumn(BUCKET, F.lit(0))
    # Sorted again, since text may hold a key less exactly than the column did.
    limits = F.sort_array(F.from_json(F.lit(found.bounds), f"array<{keys.schema['key'].dataType.simpleString()}>"))
    steps = [1 << k for k in reversed(range(found.n.bit_length()))]

    def search(at: Column, step: Column) -> Column:
        return F.when((at + step <= found.n) & (F.get(limits, at + step - 1) <= F.col("_key")), at + step).otherwise(at)

    keyed = rows.withColumn("_key", F.struct(*order))
    return keyed.withColumn(BUCKET, F.reduce(F.array(*map(F.lit, steps)), F.lit(0), search)).drop("_key")


def running_total(rows: DataFrame, order: list[str], value: str | None = None, by: str | None = None,
                  name: str = "before", buckets: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order``.

    Without ``value`` rows are counted, which numbers them from 0. With ``by``, every group has
    totals of its own; a group may be of any size, as it is spread over buckets. ``order`` must
    tell rows apart, or equal ones may swap their totals.
    """
    amount = F.lit(1).cast("long") if value is None else F.coalesce(F.col(value), F.lit(0)).cast("long")
    grouped = rows.withColumns({"_group": F.struct(F.col(by) if by else F.lit(0).alias("all")), "_amount": amount})
    placed = bucketed(grouped, ["_group", *order], buckets)
    # One row per bucket: its first and last group, and what each adds up to there.
    sums = placed.groupBy(BUCKET, "_group").agg(F.sum("_amount").alias("total"))
    edges = sums.groupBy(BUCKET).agg(F.min("_group").alias("first"), F.max(F.struct("_group", "total")).alias("last")).orderBy(BUCKET).collect()
    earlier, open_group, total = {}, None, 0
    for edge in edges:
        if edge["first"] == open_group:
            earlier[edge[BUCKET]] = total
        same = edge["last"]["_group"] == open_group
        open_group, total = edge["last"]["_group"], edge["last"]["total"] + (total if same else 0)
    carried = F.get(F.lit([earlier.get(b, 0) for b in range(max(earlier) + 1)]).cast("array<bigint>"), F.col(BUCKET)) if earlier else F.lit(None)
    in_bucket = Window.partitionBy(BUCKET).orderBy("_group", *order)
    in_group = Window.partitionBy(BUCKET, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.withColumn("_first", F.first("_group").over(in_bucket)).withColumn("_here", F.sum("_amount").over(in_group))
    before = F.coalesce("_here", F.lit(0)) + F.when(F.col("_first") == F.col("_group"), F.coalesce(carried, F.lit(0))).otherwise(0)
    return counted.withColumn(name, before.cast("long")).drop("_group", "_amount", "_first", "_here", BUCKET)


def latest_before(rows: DataFrame, order: str, value: str, name: str, buckets: int | None = None) -> DataFrame:
    """Add the greatest ``value`` among rows with a smaller ``order``, a whole number; NULL if none."""
    placed = bucketed(rows, [order], buckets)
    # One row per bucket meets in this window, however many rows the buckets hold.
    tops = placed.groupBy(BUCKET).agg(F.max(value).alias("_top"))
    earlier = tops.select(BUCKET, F.max("_top").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    here = F.max(value).over(Window.partitionBy(BUCKET).orderBy(order).rangeBetween(Window.unboundedPreceding, -1))
    return placed.join(F.broadcast(earlier), BUCKET).withColumn(name, F.greatest("_earlier", here)).drop(BUCKET, "_earlier")
