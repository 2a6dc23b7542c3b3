"""Lines that arrive late, judged by their neighbours in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions.parsing import parse_order_ts, utc_date, utc_micros
from ordercraft.operators.ordering import latest_before, running_total

#: Rows of arrival order that are looked at together.
BLOCK_ROWS = 200_000
DAY_MICROS = 86_400_000_000


def late_lines(arrivals: DataFrame, hours: int = 48, neighbours: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Lines whose order time is over ``hours`` before the median of their neighbours' order times.

    Neighbours are the nearest so many lines before and after in arrival order, which is
    ``landed_at``, then ``arrival_no``. Lines without an order time are neither late nor
    neighbours. Of two middle times, the earlier is the median.

    Arrival order is cut into blocks. Each block also gets the few lines beyond its borders that are
    neighbours of its own lines, so no task holds the table and no border hides a neighbour.
    """
    if block_rows <= 2 * neighbours:
        raise ValueError(f"a block must hold more than {2 * neighbours} rows")
    timed = arrivals.withColumn("order_time", parse_order_ts("order_ts")).where("order_time is not null")
    numbered = running_total(timed, ["landed_at", "arrival_no"], name="_place")
    blocks = [F.floor((F.col("_place") + shift) / block_rows) for shift in (-neighbours, 0, neighbours)]
    shared = numbered.withColumn("_home", blocks[1]).withColumn("_block", F.explode(F.array_distinct(F.array(*blocks))))
    order = Window.partitionBy("_block").orderBy("_place")
    near = F.sort_array(F.concat(F.collect_list("order_time").over(order.rowsBetween(-neighbours, -1)),
                                 F.collect_list("order_time").over(order.rowsBetween(1, neighbours))))
    seen = shared.withColumn("_near", near).where("_block = _home and size(_near) > 0")
    median = F.get("_near", F.floor((F.size("_near") - 1) / 2).cast("int"))
    return seen.withColumn("usual_order_time", median).where(
        F.col("order_time") < F.timestamp_add("HOUR", F.lit(-hours), "usual_order_time")
    ).drop("_place", "_home", "_block", "_near")


def late_line_counts(arrivals: DataFrame, late: DataFrame) -> DataFrame:
    """Per UTC day of landing: all lines, the late ones and the oldest order time among those."""
    day = utc_date("landed_at").alias("arrival_day")
    days = arrivals.groupBy(day).agg(F.count(F.lit(1)).alias("lines"))
    found = late.groupBy(day).agg(F.count(F.lit(1)).alias("late"), F.min("order_time").alias("oldest_order_ts"))
    return days.join(found, "arrival_day", "left").select(
        "arrival_day", "lines", F.coalesce("late", F.lit(0)).cast("bigint").alias("late_lines"), "oldest_order_ts")


def lines_by_wait(arrivals: DataFrame) -> DataFrame:
    """How many lines come how many days late, and how many a stream loses that waits so long.

    A line is late by the whole days between its order time and the latest order time that had
    arrived before it. Order times in the future of their own arrival are errors and do not
    count as the latest. Lines that arrive together do not wait for each other.
    """
    timed = arrivals.select(F.unix_micros("landed_at").alias("landed"), utc_micros(parse_order_ts("order_ts")).alias("ordered"))
    counted = timed.where("ordered is not null").groupBy("landed", "ordered").agg(F.count(F.lit(1)).alias("n"))
    steps = counted.groupBy("landed").agg(F.max(F.when(F.col("ordered") <= F.col("landed"), F.col("ordered"))).alias("latest"))
    marks = latest_before(steps, "landed", "latest", "mark").select("landed", "mark")
    days = F.floor((F.col("mark") - F.col("ordered")) / F.lit(DAY_MICROS))
    late = counted.join(marks, "landed", "left").groupBy(F.greatest(days, F.lit(0)).cast("int").alias("delay_days")).agg(F.sum("n").alias("lines"))
    # One row per day of delay is left.
    longer = F.coalesce(F.sum("lines").over(Window.orderBy(F.desc("delay_days")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = F.sum("lines").over(Window.partitionBy())
    return late.select("delay_days", "lines", longer.alias("lost_lines"), (longer / everything).alias("lost_share"))
