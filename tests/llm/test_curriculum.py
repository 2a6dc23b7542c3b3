"""Mixtures of small invented sources against a plain computation of targets and positions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercraft.llm.curriculum import alternating_schedule, mix, training_order

COLUMNS = "doc_id long, source string, text string, size string, target int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    rows, n = [], 0
    for source, count, words in (("a", 900, 30), ("b", 40, 12), ("ß", 15, 300), ("Z", 5, 4), (None, 70, 20), ("blank", 6, 0)):
        for k in range(count):
            rows.append((n, source, " \n".join(["w\x85é"] * (words + k % 7 if words else 0)), "x", 1))
            n += 1
    return rows + [(n, "b", None, None, None), (n + 1, None, "", None, None), (3, "a", rows[3][2], "x", 1)]


def targets(sizes):
    """Shares by weight, resharing what exceeds twice a source's size until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, open_names, found = 1.5 * sum(sizes.values()), set(names), {}
    while open_names:
        level = left / sum(weight[s] for s in open_names)
        full = {s for s in open_names if level * weight[s] > 2 * sizes[s]}
        if not full:
            return found | {s: level * weight[s] for s in open_names}
        found |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_names -= full
    return found


def test_targets_and_sizes(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, COLUMNS)
    size = [len(WORD.findall(t or "")) for _, _, t, *_ in rows]
    sizes = {s: sum(n for n, r in zip(size, rows) if r[1] == s) for s in {r[1] for r in rows}}
    expected = targets(sizes)
    found = mix(docs, alternating_schedule(docs)).collect()
    assert sorted((r["doc_id"], r["size"], r["source_size"]) for r in found) == sorted((r[0], n, sizes[r[1]]) for r, n in zip(rows, size))
    source = {r[0]: r[1] for r in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r["target"] == pytest.approx(expected[source[r["doc_id"]]])
        assert r["taken"] == len(r["positions"]) * r["size"] <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    longest = {s: max(n for n, r in zip(size, rows) if r[1] == s) for s in sizes}
    assert all(abs(taken[s] - expected[s]) <= longest[s] / 2 + 1e-6 for s in sizes)
    again = mix(docs.repartition(7), alternating_schedule(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_sources_follow_their_weights_over_time(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("source"),
                                    F.lit("one two three").alias("text"))
    # The first source falls to nothing half way and stays there; the second rises throughout.
    schedule = spark.createDataFrame([("early", [(0.0, 2.0), (0.5, 0.0), (1.0, 0.0)]), ("late", [(1.0, 1.0), (0.0, 0.0)])],
                                     "source string, points array<struct<time: double, weight: double>>")
    order = training_order(mix(docs, schedule, ratio=1.0)).collect()
    times = [r["position"] for r in order]
    assert times == sorted(times) and 0 <= times[0] and times[-1] < 1
    for parity, share in ((0, lambda t: np.where(t < 0.5, 4 * t - 4 * t * t, 1)), (1, lambda t: t * t)):
        own = np.array([r["position"] for r in order if r["doc_id"] % 2 == parity])
        assert len(own) == 4000
        assert np.abs(share(own) - (np.arange(4000) + 0.5) / 4000).max() < 1e-6


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame(corpus(), COLUMNS)
    assert mix(docs.limit(0), alternating_schedule(docs.limit(0))).count() == 0
    unknown = mix(docs, alternating_schedule(docs).where("source = 'a'")).where("target = 0 and taken > 0 or target > 0 and source_size < 900")
    assert unknown.count() == 0
    assert mix(docs.where("source = 'blank'"), alternating_schedule(docs)).agg(F.sum("taken")).first()[0] == 0
