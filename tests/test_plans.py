"""Physical plan shapes the jobs rely on at scale."""

import contextlib
import io

from ordercraft.operators.reports import customer_spend
from ordercraft.plans import profiling
from ordercraft.plans.common import clean_from, converted_from
from ordercraft.plans.jobs import merge_new_lines
from ordercraft.sources.pages import land_pages
from ordercraft.sources.store import read_input
from tests.helpers import as_bag, spark_rows


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_spend_broadcasts_the_rate_calendar(spark, data_dir):
    plan = plan_of(customer_spend(converted_from(spark, f"{data_dir}/sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan


def test_clean_shuffles_once(spark, data_dir):
    plan = plan_of(clean_from(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_duplicate_rows_use_a_semi_join_not_a_window(spark, data_dir):
    plan = plan_of(profiling.duplicate_key_rows(spark, f"{data_dir}/sf0.01"))
    assert "LeftSemi" in plan and "Window" not in plan


def test_merge_narrows_history_with_broadcast(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    new = land_pages(read_input(spark, root, "order_pages"))
    plan = plan_of(merge_new_lines(clean_from(spark, root), new, new.count()))
    assert "LeftSemi, BuildRight" in plan and "LeftAnti, BuildRight" in plan


def test_large_calendar_falls_back_to_a_shuffle_join(spark, data_dir):
    from ordercraft.operators.asof import convert_currency
    from ordercraft.plans.common import stored_rates

    root = f"{data_dir}/sf0.01"
    cols = ["order_id", "sku", "order_ts", "rate_date", "line_total_eur"]
    small = convert_currency(clean_from(spark, root), stored_rates(spark, root)).select(cols)
    expected = as_bag(spark_rows(small))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = convert_currency(clean_from(spark, root), stored_rates(spark, root), broadcast_rows=0).select(cols)
        plan = plan_of(big)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert as_bag(spark_rows(big)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
