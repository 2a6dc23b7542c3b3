"""Running totals over many buckets equal a plain loop over the sorted rows."""

import random

import pytest

from ordercraft.operators.ordering import bucketed, running_total

COLUMNS = "g string, t long, i long, v long"


def rows_of(seed, n):
    r = random.Random(seed)
    groups = ["hot"] * 12 + ["b", "c", None, "é", ""]
    return [(r.choice(groups), r.choice([None, *range(30)]), i, r.choice([None, *range(9)])) for i in range(n)]


def in_order(rows, *keys):
    return sorted(rows, key=lambda r: [(r[k] is not None, r[k].encode() if isinstance(r[k], str) else r[k] or 0) for k in keys])


@pytest.mark.parametrize("n,buckets", [(0, 4), (1, 4), (700, 1), (3000, 13)])
def test_totals_within_groups(spark, n, buckets):
    rows = rows_of(n, n)
    found = running_total(spark.createDataFrame(rows, COLUMNS), ["t", "i"], "v", "g", buckets=buckets).collect()
    expected, totals = {}, {}
    for g, _, i, v in in_order(rows, 0, 1, 2):
        expected[i] = totals.get(g, 0)
        totals[g] = expected[i] + (v or 0)
    assert {r["i"]: r["before"] for r in found} == expected


def test_rows_are_numbered_over_all_buckets(spark):
    rows = rows_of(5, 2000)
    found = running_total(spark.createDataFrame(rows, COLUMNS), ["t", "g", "i"], name="place", buckets=9).collect()
    assert {r["i"]: r["place"] for r in found} == {r[2]: k for k, r in enumerate(in_order(rows, 1, 0, 2))}


def test_buckets_are_ranges_of_about_equal_size(spark):
    found = bucketed(spark.range(20000).selectExpr("id", "date_add(date'2020-01-01', cast(id as int)) as day"), ["day"], 10)
    sizes = {r["_bucket"]: (r["n"], r["lo"], r["hi"]) for r in found.groupBy("_bucket").agg({"*": "count", "id": "min"}).selectExpr(
        "_bucket", "`count(1)` as n", "`min(id)` as lo", "`min(id)` + `count(1)` - 1 as hi").collect()}
    assert found.selectExpr("max(id) - min(id) + 1 = count(*)").first()[0] and len(sizes) >= 9
    assert all(sizes[b][1] == sizes[b - 1][2] + 1 for b in sizes if b) and max(n for n, _, _ in sizes.values()) < 6000
