"""Tokenising, packing, fingerprints, licences and models on small invented rows."""

import hashlib
import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import in_a_language
from ordercraft.llm import byte_bpe, cross_entropy, fingerprints, language_id, license_scan, packing, toxicity
from ordercraft.llm.stretches import encoder
from ordercraft.llm.tables import lowest_hashed, tokenizer_file
from tests.llm.samples import ODD, odd_rows, prose


def test_byte_bpe_equals_the_reference_library_and_decodes(spark):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, special_tokens={},
                              mergeable_ranks={t: k for k, t in enumerate(byte_bpe.read_ranks(ranks))})
    texts = dict(ODD)
    for r in byte_bpe.encode_texts(odd_rows(spark), ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text) and r["n_tokens"] == len(r["ids"])
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_stretches_are_cut_little_by_little():
    cut = []

    def split(text):
        cut.append(text)
        return text.split()

    encode = encoder(split, lambda new: [w.encode() for w in new], kept=2)
    texts = [f"a b {k} " + " " * 600_000 + f"c{k}" for k in range(4)]
    found = encode(pa.array([*texts, None]))
    assert next(found) == b"ab0c0" and len(cut) < 4
    assert list(found) == [b"ab1c1", b"ab2c2", b"ab3c3", b""]


def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = ODD + [(100 + k, " ".join(prose(k, k * 7 % 900))) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack(docs, tokenizer_file("word_bpe_49k.json")).collect()
    room = {}
    for r in found:
        room.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in room.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    texts = dict(rows)
    for r in found:
        ids = own.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert r["start"] == 4096 * r["piece"] and r["ids_crc32"] == zlib.crc32(part.tobytes())
    total = sum(r["length"] for r in found)
    assert len(room) <= -(-total // 4096) + 1


def test_packing_plan_uses_each_length_as_often_as_given():
    counts = np.bincount(np.random.default_rng(1).integers(1, 60, 400), minlength=65)
    used = np.zeros_like(counts)
    plan = packing.plan(counts, 64)
    for pattern, many in plan:
        assert sum(pattern) <= 64
        np.add.at(used, list(pattern), many)
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= sum(n for _, n in packing._best_fit(counts, 64))


def test_fingerprints_of_edited_and_next_texts(spark):
    rows = [(k * 3, " ".join(prose(k % 50, 80 + k % 50))) for k in range(200)] + [(1000, None), (1001, "")]
    found = {r["doc_id"]: r for r in fingerprints.compare(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = [t or "" for _, t in rows]
    for (doc, _), text, other in zip(rows, texts, texts[1:] + texts[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + other[:quarter]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc]["n_chars"] == len(text)
    assert found[0]["fingerprint"] == found[150]["fingerprint"] and found[1000]["near_next"] == 1.0
    some = [r for r in found.values() if r["n_chars"]]
    assert np.mean([r["near_edited"] for r in some]) > 0.4 > 0.1 > np.mean([r["near_next"] for r in some])
    assert fingerprints.compare(odd_rows(spark)).count() == len(ODD) and fingerprints.compare(odd_rows(spark).limit(0)).count() == 0


def test_sample_by_lowest_hashes(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    whole = [r[0] for r in rows.orderBy(F.xxhash64("doc_id")).limit(300).collect()]
    assert [r[0] for r in lowest_hashed(rows, "doc_id", 300).collect()] == whole
    assert lowest_hashed(rows.limit(5), "doc_id", 300).count() == 5
    assert lowest_hashed(rows.limit(0), "doc_id", 300).count() == 0


def test_license_notices(spark):
    rows = [(1, "Some words first.\nReleased under the MIT License.\nMore."), (2, "released under the mit license"),
            (3, "The license of this restaurant was released under pressure."), (4, None), (5, ""),
            (6, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "MIT"), (2, "MIT"), (6, "GPL-3.0-or-later")]
    assert license_scan.scan(odd_rows(spark)).count() == 0


def test_license_notices_within_longer_lines(spark):
    rows = [(1, "Copyright 2024 Acme. Released under the MIT License."),
            (2, " ".join(prose(1, 200)) + ". This work is licensed under the GNU General Public License, version 3. " + " ".join(prose(2, 200))),
            (3, "The terms of the work are under the license of the museum, and the work is free.")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["notice"]) for r in found) == [
        (1, "MIT", "Released under the MIT License."),
        (2, "GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3.")]


def test_every_notice_has_a_telling_bigram():
    templates, part = [["a b", "b c", "c d"], ["a b", "x y", "y z", "z a", "longer words"]], 2 / 3
    found = set(license_scan.telling_bigrams(templates, part))
    for own in templates:
        for n in range(len(own) + 1):
            assert n < part * len(own) or all(found & set(some) for some in combinations(own, n))
    assert "longer words" in found and len(found) < 6


def test_language_is_learned_from_text(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, root).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    model = language_id.LanguageModel(["a", "b"], np.zeros((language_id.COLUMNS, 2), np.float32), np.array([0.0, 1.0]), 1.0)
    odd = {r["doc_id"]: r for r in language_id.identify(odd_rows(spark), model).collect()}
    assert [odd[k]["lang_pred"] for k in (1, 2, 3, 4)] == ["und", "und", "und", "b"] and odd[1]["score"] == 0


def test_toxicity_gradients_equal_differences():
    r = np.random.default_rng(0)
    network = toxicity.Network(np.empty(0, np.uint64), np.empty(0, np.uint32))
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    mask = (np.arange(6)[:, None] < np.array([6, 3, 1])).astype(float)
    x, error = r.standard_normal((2, 6, 3, 24)), r.standard_normal(3)
    keep = []
    network.forward(x, mask, keep)
    found, dx = network.gradients(x, mask, error, keep)

    def slope(array, at):
        ends = []
        for step in (1e-3, -1e-3):
            array[at] += step
            ends.append(network.forward(x, mask) @ error)
            array[at] -= step
        return (ends[0] - ends[1]) / 2e-3

    for array, gradient in [(network.p[k], found[k]) for k in ("state", "look", "weigh", "out", "level")] + [(x, dx)]:
        at = tuple(r.integers(0, n) for n in array.shape)
        assert abs(slope(array, at) - gradient[at]) < 1e-3


def test_toxic_word_is_found_in_a_long_text(spark):
    # Made-up texts; "zorkwad" stands for an insult.
    clean = [" ".join(prose(k, 60)) for k in range(240)]
    toxic = [" ".join(prose(k + 1000, 30) + ["zorkwad"] + prose(k + 2000, 10)) for k in range(240)]
    network = toxicity.fit(clean + toxic, np.repeat([0, 1], 240))
    long = prose(9999, 3000)
    found = toxicity.score(network, pa.array([" ".join(long), " ".join(long[:1500] + ["zorkwad"] + long[1500:]), "", None]))
    assert found[1] > 0.5 > found[0] and found[2] == found[3] < 0.5
    assert toxicity.score_texts(odd_rows(spark), network).where("score between 0 and 1").count() == len(ODD)


def test_cross_entropy_difference_prefers_the_target(spark):
    rows = [(k, " ".join(prose(k % 3, 50) if k % 2 else prose(100 + k % 6, 50))) for k in range(80)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.where("doc_id % 2 = 1 and doc_id < 40").select("doc_id")
    found = {r["doc_id"]: r for r in cross_entropy.difference(docs, target).collect()}
    assert all((found[k]["score"] < 0) == (k % 2 == 1) for k in range(40, 80))
    assert found[500]["score"] == found[501]["score"] == 0 and found[0]["n_words"] == 50
    assert cross_entropy.difference(odd_rows(spark), target).count() == 9
    assert cross_entropy.difference(docs.limit(0), target).select(F.count("*")).first()[0] == 0


def test_languages_without_labels_and_rare_ones(spark):
    rows = [(i, " ".join(prose(i, 20)), "a") for i in range(400)] + [(400 + i, "zyx wvu " * 9, "rare") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_on(docs, documents=40)
    assert model.languages == ["a", "rare"]
    found = language_id.identify(docs, model).where("doc_id >= 400").select("lang_pred").distinct().collect()
    assert [r["lang_pred"] for r in found] == ["rare"]
    nothing = docs.withColumn("lang", F.lit(None).cast("string"))
    found = language_id.identify(nothing, language_id.fit_on(nothing)).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0)]
    assert in_a_language(spark, nothing, "").count() == len(rows)
