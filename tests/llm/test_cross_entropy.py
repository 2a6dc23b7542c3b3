"""Cross-entropy differences against a model in plain Python, made anew without each text."""

from collections import Counter
from math import log

import numpy as np
import pytest

from ordercraft.llm import cross_entropy
from tests.llm.samples import prose

P, S = cross_entropy.PRIOR, cross_entropy.SHARED


def counted(texts):
    words, pairs, n = Counter(), Counter(), 0
    for own in texts:
        words.update(own + ["<begin>"])
        pairs.update(zip(["<begin>", *own], own))
        n += len(own)
    return words, pairs, n


def plain_score(texts, target, k):
    size = [sum(len(t) for i, t in texts.items() if (i in target) == side) for side in (False, True)]
    scale = [min(size) / n if min(size) else 1.0 for n in size]
    everything = Counter(w for t in texts.values() for w in t)
    total = 0.0
    for side, sign in ((True, 1), (False, -1)):
        words, pairs, n = counted([t for i, t in texts.items() if (i in target) == side and i != k and t])
        for a, b in zip(["<begin>", *texts[k]], texts[k]):
            word = (scale[side] * words[b] + S * everything[b] / sum(size)) / (scale[side] * n + S)
            total -= sign * log((scale[side] * pairs[a, b] + P * word) / (scale[side] * words[a] + P))
    return total / max(len(texts[k]), 1)


@pytest.mark.parametrize("target", [set(range(0, 60, 4)), set(), set(range(70))])
def test_scores_equal_a_plain_model(spark, target):
    texts = {k: prose(k % 9, 30 + k % 13) + prose(500 + k, k % 17) for k in range(60)} | {60: [], 61: ["once"], 62: ["a"] * 50}
    rows = [(k, " ".join(t)) for k, t in texts.items()] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    ids = spark.createDataFrame([(k,) for k in target], "doc_id long")
    found = {r["doc_id"]: r for r in cross_entropy.difference(docs, ids).collect()}
    assert len(found) == len(texts)
    for k, text in texts.items():
        assert found[k]["n_words"] == len(text)
        assert found[k]["score"] == pytest.approx(plain_score(texts, target, k), abs=1e-5)


@pytest.mark.parametrize("width", [3, 4])
def test_numbers_keep_their_value_in_few_bytes(width):
    numbers = np.array([1, 2, 1, 255, 256, 70_000, (1 << (8 * width)) - 1])
    packed = cross_entropy._planes(numbers, width)
    assert len(packed) == width * len(numbers)
    assert cross_entropy._from_planes(packed, len(numbers)).tolist() == numbers.tolist()
    assert cross_entropy._from_planes(b"", 0).tolist() == []
