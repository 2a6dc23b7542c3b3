"""Documents that share most of their word n-grams, found by a size-aware Jaccard join.

A document's set holds its distinct shingles of five words. Two documents link when the
Jaccard similarity of their sets reaches a threshold. The join is exact, in these steps:

1. *Count.* Shingles are dealt by hash, and each document learns how many of its own occur
   elsewhere. A partner must share at least the threshold's part of a set, so a document
   with fewer such shingles has no link. On ordinary text this settles most documents.
2. *Light sets* are small. Each lists all its subsets of the size that a link needs.
   Sets with a subset in common are linked, with nothing left to verify.
3. *Heavy sets* scan inverted lists, of the rarest shingles of each set only: sets that
   link share one of these. Pairs that may still link are verified on their whole sets.
4. The boundary between light and heavy is where listing subsets starts to cost more than
   scanning lists, by counts taken from the small sets themselves.

Equal sets are one node, so copies never meet in pairs. Near copies are first linked to one
of their number; after that, lists only yield pairs whose ends are not connected yet.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.components import components
from ordercraft.llm.tables import shuffle_partitions, table
from ordercraft.llm.words import mixed, portions, shingle_sets, sums_of, word_hashes
from ordercraft.sources.store import checkpoint_dir

WORDS = 5
PERCENT = 75
#: Largest set that may be light; listing subsets of larger ones costs more than any scan.
LARGEST_LIGHT = 12
#: Shingles whose frequency is known when a set's rarest are chosen (3 MB). It only steers the order.
COMMON = 1 << 18
_NOBODY = np.iinfo(np.int64).min


def _needed(n: int, m: int, percent: int) -> int:
    """Smallest intersection that links sets of n and m shingles."""
    return -(-percent * (n + m) // (100 + percent))


def _dealt(batch: pa.RecordBatch, block: int, parts: int, words: int) -> pa.RecordBatch:
    """A batch's shingles by group, with what is known of its documents. Arrays go as soon as they are used."""
    ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    shingles, sizes = shingle_sets(*word_hashes(batch.column(1)), words)
    sums = [sums_of(shingles, sizes).view(np.int64), sums_of(mixed(shingles), sizes).view(np.int64)]
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    order = np.argsort(shingles)
    ordered = shingles[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, bool)
    del ordered
    shared = ~(first & np.concatenate((first[1:], [True]))) if len(first) else first
    here = np.zeros(len(shingles), bool)
    here[order] = shared
    known = np.bincount(owner[here], minlength=len(ids))
    # One nameless entry stands for a shingle that several documents of the batch share.
    nameless = np.zeros(len(shingles), bool)
    nameless[order[first & shared]] = True
    del order, first, shared
    send = ~here | nameless
    shingles, own = shingles[send], np.where(nameless[send], _NOBODY, ids[owner[send]])
    del owner, here, nameless, send
    part = (shingles % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int32)
    by_part = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[by_part], np.arange(parts + 1))
    own, low = own[by_part], (shingles >> np.uint64(16))[by_part]
    del shingles, part, by_part
    low32, low16 = low.astype(np.uint32), (low >> np.uint64(32)).astype(np.uint16)
    del low
    facts = np.stack([ids, sizes, *sums, known], axis=1)
    spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    home = int(ids[0] % parts)
    columns = [pa.array([k for k, _, _ in spans] + [home], pa.int32()), pa.array([block] * (len(spans) + 1), pa.int64())]
    columns += [pa.array([values[a:b].tobytes() for _, a, b in spans] + [b""], pa.binary()) for values in (own, low32, low16)]
    columns.append(pa.array([b""] * len(spans) + [facts.tobytes()], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, names=["part", "block", "owners", "low32", "low16", "facts"])


def _deal(parts: int, words: int):
    """Deal each batch's shingles to ``parts`` groups, with what is known of its documents."""

    def deal(batches):
        start = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(portions(batches), start):
            yield _dealt(batch, block, parts, words)

    return deal


_FACTS = ["doc_id", "n_shingles", "sum_a", "sum_b", "shared"]


def _count(group: pa.Table) -> pa.Table:
    """For each block, its documents with shingles of this group that others have too, and how many."""
    def all_of(name, kind):
        return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

    owners = all_of("owners", np.int64)
    keys = all_of("low32", np.uint32).astype(np.uint64) | (all_of("low16", np.uint16).astype(np.uint64) << np.uint64(32))
    order = np.argsort(keys)
    keys = keys[order]
    shared = np.zeros(len(keys), bool)
    if len(keys):
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        shared[order] = ~(first & np.concatenate((first[1:], [True])))
    shared &= owners != _NOBODY
    ends = np.cumsum([len(x) // 8 for x in group.column("owners").to_pylist()])[:-1]
    found = [np.unique(own[of], return_counts=True) for own, of in zip(np.split(owners, ends), np.split(shared, ends))]
    ids, counts = ([x[k].astype(np.int64).tobytes() for x in found] for k in (0, 1))
    return pa.table({"block": group.column("block"), "facts": group.column("facts"),
                     "owners": pa.array(ids, pa.binary()), "counts": pa.array(counts, pa.binary())})


def _settle(group: pa.Table) -> pa.Table:
    """The facts of a block's documents, with the shared shingles that all groups counted for them."""
    facts, owners, counts = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.int64) for c in ("facts", "owners", "counts"))
    facts = facts.reshape(-1, 5).copy()
    ids, at = np.unique(facts[:, 0], return_index=True)
    facts[at, 4] += np.bincount(np.searchsorted(ids, owners), counts, len(ids)).astype(np.int64)
    return pa.table({name: facts[:, k] for k, name in enumerate(_FACTS)})


def _facts(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, two sums that tell sets apart, and shingles found elsewhere."""
    parts = 2 * shuffle_partitions(docs.sparkSession)
    dealt = docs.mapInArrow(_deal(parts, words), "part int, block long, owners binary, low32 binary, low16 binary, facts binary")
    answers = dealt.groupBy("part").applyInArrow(_count, "block long, facts binary, owners binary, counts binary")
    counted = answers.groupBy("block").applyInArrow(_settle, ", ".join(f"{c} long" for c in _FACTS))
    own = F.max(F.struct("n_shingles", "sum_a", "sum_b"))
    return counted.groupBy("doc_id").agg(own.alias("own"), F.sum("shared").alias("shared")).select("doc_id", "own.*", "shared")


def _sets(words: int):
    """(doc_id, n, sorted shingles as bytes); a row whose text is not the one counted is left out."""

    def sets(batches):
        for batch in portions(batches, "text"):
            shingles, sizes = shingle_sets(*word_hashes(batch.column("text")), words)
            same = (sums_of(shingles, sizes).view(np.int64) == batch.column("sum_a").to_numpy()) & (
                sums_of(mixed(shingles), sizes).view(np.int64) == batch.column("sum_b").to_numpy())
            ends = np.cumsum(sizes)
            blobs = [shingles[e - n:e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(blobs, pa.binary())],
                                             names=["doc_id", "n", "shingles"])
            yield out.filter(pa.array(same))

    return sets


def _each_set(batches, rows_of, names, kinds):
    """Arrow batches of the rows that ``rows_of(doc_id, set)`` gives as a tuple of arrays."""
    for batch in batches:
        found = [rows_of(i, np.frombuffer(s, np.uint64))
                 for i, s in zip(batch.column("doc_id").to_pylist(), batch.column("shingles").to_pylist())]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(k)) for c, k in zip(zip(*found), kinds)], names=names)


def _subsets(lightest: int, percent: int):
    """Every subset that suffices for a link, by the sizes (lo, hi) of the two sets it would link."""

    def of(doc, own):
        n, keys, los, his = len(own), [], [], []
        spread = mixed(own)
        for m in range(max(1, -(-percent * n // 100)), min(lightest, 100 * n // percent) + 1):
            size = _needed(n, m, percent)
            if size <= min(n, m):
                chosen = np.array(list(combinations(range(n), size)))
                keys.append(mixed(spread[chosen].sum(axis=1, dtype=np.uint64)))
                los += [min(n, m)] * len(chosen)
                his += [max(n, m)] * len(chosen)
        keys = np.concatenate(keys).view(np.int64)
        return keys, np.array(los), np.array(his), np.full(len(keys), doc), np.full(len(keys), n)

    names = ["subset", "lo", "hi", "doc_id", "n"]
    return lambda batches: _each_set(batches, of, names, [np.int64] * 5)


def _light_links(sets: DataFrame, lightest: int, percent: int) -> DataFrame:
    """Links between light sets. In a group, each is linked to one set of the smaller size:
    a shared subset suffices for those, while two of the larger size might need more."""
    rows = sets.where(F.col("n") <= lightest).mapInArrow(
        _subsets(lightest, percent), "subset long, lo long, hi long, doc_id long, n long")
    key = ["subset", "lo", "hi"]
    hubs = rows.where("n = lo").groupBy(key).agg(F.min("doc_id").alias("b"))
    return rows.join(hubs, key).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _boundary(sets: DataFrame, percent: int) -> int:
    """Largest light size, where the whole work on small sets is least.

    A light set costs the subsets it lists. A heavy one costs the entries in the lists that
    it scans, which are counted here over the small sets.
    """
    def entries(batches):
        def of(doc, own):
            n = len(own)
            return own[:n - -(-percent * n // 100) + 1].view(np.int64), np.full(n - -(-percent * n // 100) + 1, n)
        return _each_set(batches, of, ["shingle", "n"], [np.int64] * 2)

    small = sets.where(F.col("n") <= LARGEST_LIGHT).mapInArrow(entries, "shingle long, n long")
    by_list = small.groupBy("shingle", "n").count()
    lengths = by_list.groupBy("shingle").agg(F.sum("count").alias("length"))
    scans = by_list.join(lengths, "shingle").groupBy("n").agg(F.sum(F.col("count") * F.col("length")).alias("entries"))
    scan = {r["n"]: r["entries"] * r["n"] for r in scans.collect()}  # at most LARGEST_LIGHT rows
    count = {r["n"]: r["count"] for r in sets.where(F.col("n") <= LARGEST_LIGHT).groupBy("n").count().collect()}

    def cost(lightest: int) -> int:
        listed = sum(count.get(n, 0) * comb(n, min(n, _needed(n, m, percent)))
                     for n in range(1, lightest + 1)
                     for m in range(-(-percent * n // 100), min(lightest, 100 * n // percent) + 1))
        return listed + sum(c for n, c in scan.items() if n > lightest)

    return min(range(LARGEST_LIGHT + 1), key=cost)


def _common(sets: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarest first; at most :data:`COMMON`."""
    def frequent(batches):
        for batch in batches:
            found, counts = np.unique(np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64), return_counts=True)
            often = counts >= 4
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "times"])

    rows = sets.mapInArrow(frequent, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = rows.orderBy(F.desc("times"), "shingle").limit(COMMON).toArrow()
    return top.column("shingle").to_numpy()[::-1].copy().view(np.uint64)


def _lists(common: np.ndarray, percent: int):
    """Inverted-list entries: of each set the rarest shingles, one of which any partner shares."""
    by_hash = np.argsort(common)
    ordered = common[by_hash]

    def of(doc, own):
        n = len(own)
        rank = np.zeros(n, np.int64)
        if len(ordered):
            at = np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)
            rank = np.where(ordered[at] == own, by_hash[at] + 1, 0)
        length = n - -(-percent * n // 100) + 1
        kept = own[np.argsort(rank, kind="stable")[:length]]
        return kept.view(np.int64), np.full(length, doc), np.full(length, n), np.arange(length)

    return lambda batches: _each_set(batches, of, ["shingle", "doc_id", "n", "place"], [np.int64] * 4)


def _sketches(sets: DataFrame) -> DataFrame:
    """256 bits per set, each the parity of the shingles that fall on it: (doc_id, bits0 to bits3).

    Sets differ in at least as many shingles as their sketches differ in bits.
    """
    def sketch(batches):
        for batch in batches:
            blobs = batch.column("shingles").to_pylist()
            row = np.repeat(np.arange(len(blobs)), [len(b) // 8 for b in blobs])
            bit = (np.frombuffer(b"".join(blobs), np.uint64) >> np.uint64(56)).astype(np.int64)
            odd = np.bincount(row * 256 + bit, minlength=256 * len(blobs)).reshape(-1, 256) & 1
            found = np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T.copy())],
                                             names=["doc_id", *(f"bits{k}" for k in range(4))])

    return sets.mapInArrow(sketch, "doc_id long, bits0 long, bits1 long, bits2 long, bits3 long").dropDuplicates(["doc_id"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole sets reach the threshold."""
    def verify(batches):
        for batch in batches:
            a, b = (batch.column(k).to_pylist() for k in ("set_a", "set_b"))
            keep = []
            for x, y in zip(a, b):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                same = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(verify, "a long, b long")


def _heavy_links(sets: DataFrame, lightest: int, percent: int) -> DataFrame:
    """Links that connect all sets which a chain of links connects, if one end is heavy."""
    least = -(-percent * (lightest + 1) // 100)
    sets = sets.where(F.col("n") >= least)

    def lowest(batches):
        return _each_set(batches, lambda doc, own: (own[:3].view(np.int64), np.full(min(3, len(own)), doc)),
                         ["shingle", "a"], [np.int64] * 2)

    keys = sets.mapInArrow(lowest, "shingle long, a long")
    hubs = keys.groupBy("shingle").agg(F.min("a").alias("b"))
    near = _verified(keys.join(hubs, "shingle").where("a <> b").select("a", "b").distinct(), sets, percent).checkpoint()
    group = components(near)

    entries = sets.mapInArrow(_lists(_common(sets), percent), "shingle long, doc_id long, n long, place long")
    entries = entries.join(group, entries["doc_id"] == group["node"], "left").select(
        "shingle", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("group"))
    several = entries.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y")
    entries = entries.join(several, "shingle").drop("x", "y").join(_sketches(sets), "doc_id").checkpoint()
    # Groups meet first, documents after, so members of one group never meet in pairs.
    bits = [f"bits{k}" for k in range(4)]
    groups = entries.groupBy("shingle", "group").agg(
        F.min("n").alias("lo"), F.max("n").alias("hi"), F.max(F.col("n") - F.col("place")).alias("rest"),
        F.count("n").alias("members"), *[F.min(c).alias(c) for c in bits])
    single = entries.select("shingle", "group", "doc_id", F.col("n").alias("lo"), F.col("n").alias("hi"),
                            (F.col("n") - F.col("place")).alias("rest"), F.lit(1).alias("members"), *bits)

    def may_link(x, y):
        n = F.col(f"{x}.hi") + F.col(f"{y}.hi")
        apart = sum((F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in bits), F.lit(0))
        return (
            (100 * F.col(f"{x}.hi") >= percent * F.col(f"{y}.lo")) & (100 * F.col(f"{y}.hi") >= percent * F.col(f"{x}.lo"))
            & (F.greatest(f"{x}.hi", f"{y}.hi") > lightest)
            & ((100 + percent) * F.least(f"{x}.rest", f"{y}.rest") >= percent * (F.col(f"{x}.lo") + F.col(f"{y}.lo")))
            & ((F.col(f"{x}.members") > 1) | (F.col(f"{y}.members") > 1) | ((100 + percent) * apart <= (100 - percent) * n)))

    a, b = groups.alias("a"), groups.alias("b")
    meet = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") < F.col("b.group")) & may_link("a", "b")).select(
        "a.shingle", F.col("a.group").alias("ga"), F.col("b.group").alias("gb"))
    a, b, meet = single.alias("a"), single.alias("b"), meet.alias("m")
    pairs = meet.join(a, (F.col("m.shingle") == F.col("a.shingle")) & (F.col("ga") == F.col("a.group"))).join(
        b, (F.col("m.shingle") == F.col("b.shingle")) & (F.col("gb") == F.col("b.group")) & may_link("a", "b"))
    pairs = pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    return near.union(_verified(pairs, sets, percent))


def ngram_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents by links of similar n-gram sets: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest id that links reach, the document's own included. Words
    are separated by space and \\x09-\\x0D, with A-Z in lower case. A text with fewer words
    than a shingle has one shingle, all of it. A null, empty or blank text has an empty set
    and no link. Rows without an id are left out, since nothing could name them. Repeated
    rows count once; of different texts under one id, the one with the largest set counts.
    Other columns are ignored. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    facts = _facts(docs, words).checkpoint()
    same = ["n_shingles", "sum_a", "sum_b"]
    distinct = facts.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first"), F.max("shared").alias("shared"))
    open_sets = distinct.where(F.col("shared") * 100 >= F.col("n_shingles") * percent).select(F.col("first").alias("doc_id"), "sum_a", "sum_b")
    sets = docs.join(open_sets, "doc_id").mapInArrow(_sets(words), "doc_id long, n long, shingles binary").checkpoint()
    lightest = _boundary(sets, percent)
    links = _light_links(sets, lightest, percent).union(_heavy_links(sets, lightest, percent))
    found = components(links)
    named = distinct.select(*same, "first").join(found, F.col("first") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first").alias("component"))
    return facts.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by five-word shingles and a similarity of 0.75."""
    return ngram_components(table(spark, root, "documents"))
