"""Jobs over the landing log of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators.arrivals import late_line_counts, late_lines, lines_by_wait
from ordercraft.plans.jobs import table
from ordercraft.plans.reports import ORDER_TS_TYPED_SQL
from ordercraft.sources.store import published_dir, read_input, read_table, replace_table


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lines that arrived late as table ``late_lines``; returns their number per day of arrival."""
    arrivals = read_input(spark, root, "line_arrivals")
    target = table(published_dir(spark, "arrivals"), "late_lines")
    replace_table(late_lines(arrivals), target)
    return late_line_counts(arrivals, read_table(spark, target))


LATE_LINE_REPORT_SQL = f"""
WITH timed AS (SELECT landed_at, arrival_no, {ORDER_TS_TYPED_SQL} AS t FROM line_arrivals),
near AS (
  SELECT *, list(t) OVER (ORDER BY landed_at, arrival_no ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS ts
  FROM timed WHERE t IS NOT NULL
), late AS (SELECT * FROM near WHERE len(ts) > 0 AND t < list_sort(ts)[(len(ts) + 1) // 2] - INTERVAL 48 HOUR)
SELECT CAST(a.landed_at AS DATE) AS arrival_day, count(*) AS lines, count(l.t) AS late_lines, min(l.t) AS oldest_order_ts
FROM line_arrivals a LEFT JOIN late l USING (arrival_no) GROUP BY 1
"""


def late_lines_by_wait(spark: SparkSession, root: str) -> DataFrame:
    """Lines that a stream would lose for each number of days it waits, to choose how long it keeps its state."""
    return lines_by_wait(read_input(spark, root, "line_arrivals"))


LATE_LINES_BY_WAIT_SQL = f"""
WITH timed AS (
  SELECT epoch_us(landed_at) AS landed, epoch_us({ORDER_TS_TYPED_SQL}) AS ordered FROM line_arrivals
), marked AS (
  SELECT *, max(CASE WHEN ordered <= landed THEN ordered END) OVER (
    ORDER BY landed RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM timed WHERE ordered IS NOT NULL
), late AS (
  SELECT CASE WHEN mark > ordered THEN CAST((mark - ordered) // 86400000000 AS INTEGER) ELSE 0 END AS delay_days, count(*) AS lines
  FROM marked GROUP BY 1
)
SELECT delay_days, lines, coalesce(sum(lines) OVER w, 0)::BIGINT AS lost_lines,
       coalesce(sum(lines) OVER w, 0)::DOUBLE / (sum(lines) OVER ())::DOUBLE AS lost_share
FROM late WINDOW w AS (ORDER BY delay_days DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
