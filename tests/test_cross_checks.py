"""Queries without a SQL statement, checked against independent computations."""

import duckdb
from pyspark.sql import functions as F

from ordercraft.operators.asof import convert_currency
from ordercraft.operators.reports import customer_spend
from ordercraft.plans import profiling, rates
from ordercraft.plans.common import clean_from, stored_rates


def test_spend_change_equals_two_separate_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clean = clean_from(spark, root)
    old = {r.customer_id: r.total_spend_eur for r in customer_spend(convert_currency(clean, stored_rates(spark, root))).collect()}
    new = {r.customer_id: r.total_spend_eur
           for r in customer_spend(convert_currency(clean, rates.load_fx_rates(spark, root))).collect()}
    want = {c: (old.get(c), new.get(c)) for c in set(old) | set(new) if old.get(c) != new.get(c)}
    got = {r.customer_id: (r.old_total, r.new_total, r.change)
           for r in rates.spend_change_after_rate_reload(spark, root).collect()}
    assert {c: v[:2] for c, v in got.items()} == want
    for old_total, new_total, change in got.values():
        assert change == (None if old_total is None or new_total is None else new_total - old_total)


def test_column_profile_matches_schema(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{root}/order_lines_raw.parquet")
    got = [(r.position, r.column_name, r.data_type, r.row_count)
           for r in profiling.column_profile(spark, root).orderBy("position").collect()]
    n = raw.count()
    assert got == [(i, f.name, "string", n) for i, f in enumerate(raw.schema.fields, start=1)]


def test_landed_pages_match_an_independent_json_reader(spark, data_dir):
    """DuckDB's JSON reader gives the same objects at the same positions. It
    re-renders numbers, so JSON numbers are compared by value and strings as
    exact text."""
    from ordercraft.operators.cleaning import RAW_COLUMNS
    from ordercraft.sources.pages import page_lines
    from ordercraft.sources.store import read_input

    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    select = ", ".join(f"o->>'{c}' AS {c}, json_type(o->'{c}') AS {c}_t" for c in RAW_COLUMNS)
    rows = con.sql(f"""
        SELECT page_no, i - 1 AS line_no, {select} FROM (
          SELECT page_no, unnest(generate_series(1, len(arr))) AS i, unnest(arr) AS o
          FROM (SELECT page_no, from_json(body, '["json"]') AS arr FROM '{root}/order_pages.parquet')
        ) x
    """)
    want = {(r[0], r[1]): r[2:] for r in rows.fetchall()}
    got = {(r.page_no, r.line_no): r for r in page_lines(read_input(spark, root, "order_pages")).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        for i, c in enumerate(RAW_COLUMNS):
            text, kind = values[2 * i], values[2 * i + 1]
            landed = getattr(got[key], c)
            if kind in ("DOUBLE", "BIGINT", "UBIGINT"):
                assert float(landed) == float(text), (key, c)
            else:
                assert landed == text, (key, c)
