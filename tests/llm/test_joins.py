"""Similarity operators against brute force over small invented rows."""

import random
import tracemalloc
from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_near_duplicates
from ordercraft.llm import ngram_join
from ordercraft.llm.components import components
from ordercraft.llm.line_dedup import dedup_lines
from ordercraft.llm.ngram_join import ngram_components
from ordercraft.llm.permutation_index import nearest_neighbours
from tests.llm.samples import odd_rows, prose


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def test_ngram_components_equal_brute_force(spark):
    rows = []
    for seed in range(60):
        base = prose(seed, 3 + seed * seed % 90)
        for copy in range(4):
            words = list(base)
            for k in range(copy):
                words[(k * 37 + seed) % len(words)] = "changed" + str(seed % 7 + copy)
            rows.append((len(rows), " ".join(words + prose(999, seed % 3 * 8))))
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and len(set(expected.values())) < len(rows)
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["component_id"] == expected[r["doc_id"]] for r in found)


def test_ngram_components_of_odd_rows(spark):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_components(odd_rows(spark)).collect()}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[4] == (1, 4) and found[5] == (1, 4) and len(found) == 9
    assert ngram_components(odd_rows(spark).limit(0)).count() == 0


def test_lines_stay_once(spark):
    line = " ".join(prose(5, 40))
    near = line + " " + prose(6, 1)[0]
    rows = [(1, f"first of all\n{line}"), (2, f"{near}\nquite another line"), (3, line), (4, "short\nshort"), (5, None)]
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (f"first of all\n{line}", 0), 2: ("quite another line", 1), 3: ("", 1), 4: ("short\nshort", 0), 5: (None, 0)}


def test_lines_without_spaces_are_compared_whole(spark):
    # Made-up lines and addresses.
    start, url = "今日は天気がとても良いので公園まで散歩に", "https://example.org/articles/"
    rows = [(1, start + "行きましたが誰もいませんでした"), (2, start + "出かける前に昼ご飯を食べておきます"),
            (3, url + "winter-in-the-mountains"), (4, url + "how-to-bake-good-bread")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["text"]) for r in found.collect()} == set(rows)


def test_near_copies_meet_among_lines_with_a_common_phrase(spark):
    phrase = " ".join(prose(7, 30))
    rows = []
    for k in range(150):
        own = prose(100 + k, 24)
        rows += [(2 * k, " ".join([phrase, *own])), (2 * k + 1, " ".join([phrase, *own[:-1], "changed"]))]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 1")
    assert {r["doc_id"] for r in found.collect()} == {2 * k + 1 for k in range(150)}


def test_similar_lines_are_found_like_by_brute_force(spark):
    r, lines = random.Random(11), []
    for k in range(220):
        words = prose(300 + k, 30)
        lines.append(" ".join(words))
        for _ in range(r.randint(0, 2)):
            copy = list(words)
            for at in r.sample(range(30), r.randint(1, 3)):
                copy[at] = "x" + copy[at][1:]
            lines.append(" ".join(copy))
    sets = [{line[k:k + 5] for k in range(len(line) - 4)} for line in lines]
    links = [(a, b) for a, b in combinations(range(len(lines)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = {k for k, root in groups(range(len(lines)), links).items() if k != root}
    found = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).where("lines_removed = 1")
    removed = {x["doc_id"] for x in found.collect()}
    assert removed <= expected and len(removed) >= 0.97 * len(expected) > 100


def test_pairs_at_the_limit_are_found(spark):
    def shingles(line):
        return {line[k:k + 5] for k in range(len(line) - 4)}

    rows = []
    for k in range(600):
        line = near = " ".join(prose(1000 + k, 24))
        r = random.Random(k)
        while True:
            at = r.randrange(len(near))
            changed = near[:at] + "x" + near[at + 1:]
            a, b = shingles(line), shingles(changed)
            if len(a & b) < 0.8 * len(a | b):
                break
            near = changed
        rows += [(2 * k, line), (2 * k + 1, near)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_removed = 1")
    assert {r["doc_id"] for r in found.collect()} == {2 * k + 1 for k in range(600)}


def test_short_lines_count_if_asked(spark):
    rows = [(1, "ab\n\nab"), (2, "ab\n\nabc"), (3, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["text"], r["lines_removed"]) for r in dedup_lines(docs, least_characters=0).collect()) == [("\nabc", 1), (" ", 0), ("ab\n", 1)]
    assert dedup_lines(docs).where("lines_removed > 0").count() == 0


def test_near_duplicates_without_or_with_repeated_ids(spark):
    a, b, c, d = (" ".join(prose(k, 60)) for k in range(4))
    rows = [(None, a), (1, b), (1, b), (2, c), (2, d), (3, d + " more"), (None, b)]
    found = without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r["text"], r["doc_id"]) for r in found.collect()) == sorted([(a, None), (b, 1), (c, 2), (d, 2)])


def test_lines_of_odd_rows(spark):
    found = dedup_lines(odd_rows(spark))
    assert set(found.columns) == set(odd_rows(spark).columns)
    assert sorted((r["text"], r["lines_removed"]) for r in found.where("doc_id = 9").collect()) == [("same line here", 1)] * 2
    assert found.count() == 10 and dedup_lines(odd_rows(spark).limit(0)).count() == 0


@pytest.mark.parametrize("copies", [0, 400])
def test_neighbours_reach_nine_tenths_of_brute_force(spark, copies):
    r = np.random.default_rng(3)
    vectors = r.standard_normal((1500, 16)).astype(np.float32)
    vectors[:copies] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16)]
    found = defaultdict(list)
    df = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0)
    for row in df.orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(1500), distance)) if k != query][:10]
        assert len(found[query]) == 10
        hits += len(set(best) & set(found[query]))
    assert hits >= 0.9 * 150 and len(found) == 15


def test_neighbours_without_vectors(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty, F.lit(True)).count() == 0


def test_dealing_shingles_holds_few_copies_of_the_text(monkeypatch):
    monkeypatch.setattr(ngram_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    numbers = np.random.default_rng(1).integers(0, 10**6, (300, 3000)).tolist()
    texts = [" ".join(map(str, own)) for own in numbers]
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        for _ in ngram_join._deal(16, 5)(iter([batch] * 2)):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 15 * sum(map(len, texts))
