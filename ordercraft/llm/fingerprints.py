"""I-Match fingerprints: hashes of the terms that tell documents apart.

The lexicon holds the terms whose document frequency lies within a band, so neither stop words
nor typing errors count. A fingerprint has one hash for each of several randomised families of
lexicon subsets. A family is nested: each subset keeps half of the one before. A document uses
the sparsest subset that still has a term of its own, and hashes its sorted distinct terms in
it. So long and short texts alike are hashed by a few terms each time, and an edit changes only
the hashes of families whose few terms it touched. The likeness of two fingerprints is the part
of hashes that are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import shuffle_partitions, table
from ordercraft.llm.words import mixed, portions, slices, text_bytes, word_hashes

#: Parts of all documents that a lexicon term occurs in. The lower bound also bounds the lexicon:
#: documents with 500 distinct terms on average give at most a million.
RAREST, COMMONEST = 0.0005, 0.2
FAMILIES = 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, FAMILIES, dtype=np.uint64) | np.uint64(1)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct terms of each text, and how many each has."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    own = [np.unique(hashes[e - n:e]) for e, n in zip(ends.tolist(), counts.tolist())]
    return np.concatenate([np.empty(0, np.uint64), *own]), np.array([len(x) for x in own], np.int64)


def lexicon(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of all terms within the band, counted over all rows of (text)."""
    def count(batches):
        for batch in portions(batches, 0):
            terms, times = np.unique(_terms(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(times.astype(np.int32))], names=["term", "times"])

    n = docs.count()
    found = docs.select("text").mapInArrow(count, "term long, times int").groupBy("term").agg(F.sum("times").alias("times"))
    found = found.where(F.col("times").between(max(2, RAREST * n), COMMONEST * n)).select("term").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def fingerprint(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """One row of 16-bit hashes per text.

    A text without a lexicon term is hashed by all its terms, and one without terms is all zeros.
    """
    out = []
    _, offsets = text_bytes(texts)
    for i, j in slices(offsets):
        own, counts = _terms(texts.slice(i, j - i))
        text = np.repeat(np.arange(j - i), counts)
        inside = np.zeros(len(own), bool)
        if len(terms):
            inside = terms[np.minimum(np.searchsorted(terms, own), len(terms) - 1)] == own
        some = np.bincount(text[inside], minlength=j - i) > 0
        used = inside | ~some[text]
        own, text = own[used], text[used]
        hashes = np.zeros((j - i, FAMILIES), np.uint16)
        filled, starts = np.unique(text, return_index=True)
        if len(filled):
            which = np.repeat(np.arange(len(filled)), np.diff(np.append(starts, len(text))))
            for k, factor in enumerate(_FACTORS):
                spread = (own * factor) >> np.uint64(32)
                least = np.minimum.reduceat(spread, starts)
                # The sparsest subset with a term: values below the next power of two.
                below = np.exp2(np.floor(np.log2(np.maximum(least, 1).astype(np.float64))) + 1).astype(np.uint64)
                total = np.add.reduceat(np.where(spread < below[which], mixed(own), np.uint64(0)), starts)
                hashes[filled, k] = mixed(total + factor).astype(np.uint16)
        out.append(hashes)
    return np.concatenate(out) if out else np.zeros((0, FAMILIES), np.uint16)


def as_text(hashes: np.ndarray) -> list[str]:
    """Fingerprints as lowercase hex, four characters per hash."""
    return [row.astype(">u2").tobytes().hex() for row in hashes]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Part of the hashes that are equal, for each pair of rows."""
    return (a == b).mean(axis=1)


def with_next(docs: DataFrame) -> DataFrame:
    """Deal rows of (doc_id, text) out in order of their ids, so that each finds the next in its own part.

    Adds part and guest. The first row of each part is also a guest at the end of the part
    before, and the first of all at the end of the last. Rows with one id stay together.
    """
    parts = shuffle_partitions(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 10000)).first()[0] or []
    part = F.size(F.filter(F.lit(sorted(set(cuts))), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    placed = docs.withColumn("part", part)
    firsts = sorted((r["first"], r["part"]) for r in placed.groupBy("part").agg(F.min("doc_id").alias("first")).collect())
    before = {first: firsts[k - 1][1] for k, (first, _) in enumerate(firsts)}  # one entry per part
    own = F.array(F.struct(F.col("part").alias("p"), F.lit(False).alias("guest")))
    if before:
        host = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        guest = F.array(F.struct(F.element_at(host, F.col("doc_id")).alias("p"), F.lit(True).alias("guest")))
        own = F.when(F.col("doc_id").isin(list(before)), F.concat(own, guest)).otherwise(own)
    return placed.select("doc_id", "text", F.explode(own).alias("x")).select("doc_id", "text", F.col("x.p").alias("part"), "x.guest").repartition(
        parts, "part").sortWithinPartitions("part", "guest", "doc_id", "text")


def edited(text: str, other: str) -> str:
    """The text with its last quarter replaced by as much of another's beginning."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + other[:quarter]


def compare(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, its edited form, and compare both and the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. The edited form takes its end from the next document by id; the last takes it
    from the first. A null text is empty. Rows without an id have no place in that order and
    are left out; rows that repeat an id follow each other in order of their texts. Other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).where("doc_id is not null")
    terms = lexicon(texts)

    def run(batches):
        held = None
        for batch in portions(batches):
            rows = batch if held is None else pa.concat_batches([held, batch])
            n = len(rows) - 1
            held = rows.slice(n)
            if n < 1:
                continue
            ids, part, guest = (rows.column(k).to_numpy(zero_copy_only=False) for k in (0, 2, 3))
            text = rows.column(1).to_pylist()
            own = fingerprint(rows.column(1), terms)
            # A row is compared with the one after it, unless it is a guest itself.
            at = np.flatnonzero(~guest[:-1] & (part[1:] == part[:-1]))
            changed = [edited(text[k], text[k + 1]) for k in at.tolist()]
            new = fingerprint(pa.array(changed, pa.string()), terms)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[at]), pa.array([len(text[k]) for k in at.tolist()], pa.int64()),
                pa.array([hashlib.sha256(c.encode()).hexdigest() for c in changed], pa.string()),
                pa.array(as_text(own[at]), pa.string()), pa.array(as_text(new), pa.string()),
                pa.array(likeness(own[at], new)), pa.array(likeness(own[at], own[at + 1]))], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_next(texts).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited and with next documents."""
    return compare(table(spark, root, "documents"))
