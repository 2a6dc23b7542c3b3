"""Identity groups against a brute-force union-find; sketches within their bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import RAW_COLUMNS
from ordercraft.operators.identity import identity_groups
from ordercraft.plans import customers, reports


def brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = {}
    for cid, email, oid in rows:
        if cid is None:
            continue
        n = cid.strip(" ")
        n = n[2:] if n.startswith("C-") else n
        if not n:
            continue
        parent.setdefault(n, n)
        if oid is not None:
            links.setdefault(("o", oid), []).append(n)
        if email is not None and email.strip(" ").lower():
            links.setdefault(("e", email.strip(" ").lower()), []).append(n)
    for ids in links.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {x: find(x) for x in parent}
    sizes = Counter(roots.values())
    return {(x, roots[x], sizes[roots[x]]) for x in parent}


def test_identity_groups_small(spark):
    # Made-up ids and addresses: 1-2 share an order, 2-3 share an e-mail (case and
    # spaces differ), ' C-3' normalises to 3, 9 stands alone, '' and NULL give no id.
    rows = [
        ("o1", "1", "a@x.example"), ("o1", "2", None), ("o2", "3", " B@x.example"),
        ("o3", "2", "b@x.example "), ("o4", " C-3", None), ("o5", "9", "z@x.example"),
        ("o6", "", "b@x.example"), ("o7", None, "a@x.example"),
    ]
    cols = {c: None for c in RAW_COLUMNS}
    data = [tuple({**cols, "order_id": o, "customer_id": c, "customer_email": e}[k] for k in RAW_COLUMNS)
            for o, c, e in rows]
    raw = spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {tuple(r) for r in identity_groups(raw).collect()}
    assert got == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("9", "9", 1)}


def test_identity_groups_sample(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw = spark.read.parquet(f"{root}/order_lines_raw.parquet")
    expected = brute_force_groups([(r.customer_id, r.customer_email, r.order_id) for r in raw.collect()])
    got = {tuple(r) for r in customers.customer_identity_groups(spark, root).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_customers_within_bounds(spark, root):
    clean = reports.clean_orders(spark, root).where("status = 'completed' AND customer_id IS NOT NULL")
    day = F.col("order_ts").cast("date").cast("string")
    exact = dict(clean.groupBy(day.alias("d")).agg(F.count_distinct("customer_id")).collect())
    approx = dict(customers.approx_distinct_customers_daily(spark, root)
                  .select(F.col("order_day").cast("string"), "customers").collect())
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert approx[d] == n if n <= 20 else abs(approx[d] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, root):
    conv = reports.orders_clean_eur(spark, root).where("status = 'completed' AND line_total_eur IS NOT NULL")
    amounts = {}
    for r in conv.select("country", F.col("line_total_eur").cast("double").alias("x")).collect():
        amounts.setdefault(r.country, []).append(r.x)
    for r in customers.approx_eur_line_quantiles(spark, root).collect():
        xs = sorted(amounts[r.country])
        assert r.lines == len(xs)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = xs[max(0, int((q - 0.01) * len(xs)) - 1)]
            hi = xs[min(len(xs) - 1, int((q + 0.01) * len(xs)))]
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_top_skus_within_bounds(spark, root):
    clean = reports.clean_orders(spark, root).where("status = 'completed' AND sku IS NOT NULL")
    exact = dict(clean.groupBy("sku").count().collect())
    top = customers.approx_top_skus(spark, root).collect()
    c = sorted(exact.values(), reverse=True)[19]
    assert len(top) == 20
    returned = {r.sku for r in top}
    assert all(exact[s] >= 0.9 * c for s in returned)
    assert all(s in returned for s, n in exact.items() if n > 1.1 * c)


def test_long_chain_converges_in_few_rounds(spark):
    """Ids 0-1-2-...-99 linked pairwise (made up): one group within 12 rounds."""
    from ordercraft.operators.identity import connected_ids

    n = 100
    left = spark.range(n).select(F.format_string("%03d", "id").alias("id"), F.col("id").cast("string").alias("c"))
    right = spark.range(1, n + 1).select(F.format_string("%03d", "id").alias("id"),
                                         (F.col("id") - 1).cast("string").alias("c"))
    edges = left.unionByName(right)
    out = connected_ids(edges, edges.select("id").distinct(), max_rounds=12).collect()
    assert len(out) == n + 1 and {r.group_id for r in out} == {"000"}
