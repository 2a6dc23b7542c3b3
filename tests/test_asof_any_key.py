"""As-of joins on times of any type equal a look-up row by row."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.asof import asof_join

KINDS = {
    "timestamp_ntz": lambda c: F.timestamp_add("MICROSECOND", c * 7, F.lit("2024-03-31 00:59:59.999990").cast("timestamp_ntz")),
    "timestamp": lambda c: F.timestamp_micros(1711846799999990 + c * 7),
    "date": lambda c: F.date_add(F.lit("2024-02-20").cast("date"), c.cast("int")),
    "double": lambda c: c / 3,
    "string": lambda c: F.lpad(c.cast("string"), 5, "0"),
}


@pytest.mark.parametrize("kind", KINDS)
def test_carried_rows_equal_look_up(spark, kind):
    r = random.Random(7)
    keys = ["hot"] * 30 + ["a", "b", "é", "", None, "unknown"]
    left = [(i, r.choice(keys), r.choice([None, 250, *range(500)]), r.random() < 0.8) for i in range(4000)]
    right = [(k, t, t * 10 + n) for n, k in enumerate(["hot", "a", "b", "é", ""]) for t in r.sample(range(500), 1 + 60 * (n == 0))]
    known = {k: sorted((t, v) for j, t, v in right if j == k) for k, _, _ in right}

    def latest(k, t):
        at = bisect_right(known[k], (t, 10 ** 9)) if k in known and t is not None else 0
        return known[k][at - 1] if at else (None, None)

    time = KINDS[kind]
    found = asof_join(
        spark.createDataFrame(left, "i long, k string, n long, on boolean").repartition(5).withColumn("t", time(F.col("n"))),
        spark.createDataFrame([*right, right[0], (None, 3, 1), ("a", None, 2)], "k string, m long, v long").withColumn("at", time(F.col("m"))),
        by="k", left_on="t", right_on="at", when=F.col("on"), strategy="carry")
    assert found.columns == ["i", "k", "n", "on", "t", "at", "m", "v"]
    assert {x["i"]: (x["m"], x["v"]) for x in found.collect()} == {i: latest(k, t) if on else (None, None) for i, k, t, on in left}
    assert found.count() == len(left)


def test_no_rows_on_either_side(spark):
    rows = spark.createDataFrame([(1, "a", 5)], "i long, k string, t long")
    known = spark.createDataFrame([("a", 5, 7)], "k string, at long, v long")
    assert asof_join(rows.limit(0), known, "k", "t", "at", strategy="carry").collect() == []
    assert asof_join(rows, known.limit(0), "k", "t", "at", strategy="carry").first()["v"] is None


def test_unclear_input_is_refused(spark):
    rows = spark.createDataFrame([(1, "a", 5)], "i long, k string, t long")
    twice = spark.createDataFrame([("a", 5, 7), ("a", 5, 8)], "k string, at long, v long")
    with pytest.raises(ValueError, match="different values"):
        asof_join(rows, twice, "k", "t", "at", strategy="carry")
    with pytest.raises(TypeError, match="one type"):
        asof_join(rows, twice.withColumn("at", F.col("at").cast("string")), "k", "t", "at", strategy="carry")
    with pytest.raises(TypeError, match="must be a date"):
        asof_join(rows, twice, "k", "t", "at")
