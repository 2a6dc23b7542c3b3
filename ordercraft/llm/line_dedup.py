"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

A line's shingles are its stretches of five characters, at every offset, so lines of any script
are compared whole. Bands of five MinHash values put similar lines into common buckets. A pair
with a similarity of 0.8 shares a band with a chance of 0.8**5, so it misses all 20 once in
2,800 times; at 0.85 that is once in 110,000.

Each line is first compared with one line of each of its buckets, which connects most copies.
Then all lines of a bucket that are not connected yet are compared with each other. One bit of
each MinHash value and the parity of their shingles rule most pairs out. The others are verified by
the exact Jaccard similarity of their shingles, links become components by distributed union-find, and each
component keeps its first line.

Shingles are hashed and compared in numpy, slice by slice. Spark deals the buckets, joins and
groups. Equal lines are one node throughout, so a line that fills a third of the corpus has
one entry per batch of documents in each bucket.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.components import components
from ordercraft.llm.tables import shuffle_partitions, table
from ordercraft.llm.words import joined, mixed, portions
from ordercraft.sources.store import checkpoint_dir

SIMILARITY = 0.8
#: Shorter lines repeat by chance and stay.
LEAST_CHARACTERS = 10
CHARACTERS = 5
#: Bucket keys of a line, and MinHash values in each.
BANDS, VALUES = 20, 5
#: Characters that are hashed at once, to bound memory.
SLICE_CHARACTERS = 1 << 15
#: Pairs of lines that are verified at once.
SLICE_PAIRS = 1 << 11
#: Numbers of 64 bits that hold the parity of a line's shingles.
PARITIES = 16
#: Texts of up to so many documents are fetched by a broadcast of their keys (about 100 MB).
BROADCAST_ROWS = 500_000

_LINES = r"\r?\n"
_GAP = "\n" * (CHARACTERS - 1)
_REST = np.uint64(52)
_FACTORS = mixed(np.arange(1, BANDS * VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the stretches of five characters at every offset, line after line, and where each line's begin.

    A shorter line is one stretch. Equal stretches of a line are repeated.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    codes = np.frombuffer((_GAP.join(lines) + _GAP).encode("utf-32-le"), np.uint32).astype(np.uint64)
    number = np.maximum(lengths - CHARACTERS + 1, 1)
    begins = np.cumsum(number) - number
    starts = np.cumsum(lengths + CHARACTERS - 1) - lengths - CHARACTERS + 1
    if not len(lines):
        return np.empty(0, np.uint64), begins
    return joined(codes, CHARACTERS)[np.repeat(starts - begins, number) + np.arange(number.sum())], begins


def _signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One bucket key for each line and band, and one bit of each MinHash value, in two numbers."""
    lowest = np.empty((BANDS * VALUES, len(lines)), np.uint32)
    ends = np.cumsum([len(line) for line in lines])
    first = 0
    while first < len(lines):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_CHARACTERS, "right")))
        hashes, begins = shingle_hashes(lines[first:last])
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        product = np.empty_like(hashes)
        for k, factor in enumerate(_FACTORS):
            np.minimum.reduceat(np.multiply(hashes, factor, out=product), begins, out=lowest[k, first:last])
        first = last
    keys = np.stack([joined(lowest[k:k + VALUES].T.astype(np.uint64).ravel(), VALUES)[::VALUES] + np.uint64(k)
                     for k in range(0, BANDS * VALUES, VALUES)], axis=1) if lines else np.empty((0, BANDS), np.uint64)
    bits = np.zeros((len(lines), 128), np.uint8)
    bits[:, :BANDS * VALUES] = (lowest & np.uint32(1)).T
    return mixed(keys), np.packbits(bits, axis=1).view(np.int64)


def _signed_lines(docs: DataFrame, least: int) -> DataFrame:
    """(row, doc_id, place, node, lots, keys, bits_a, bits_b) of every line that may repeat.

    Of equal lines in a batch, only the first has keys and bits. A key has 32 bits, and 16 more deal it to a group.
    """
    cut = re.compile(_LINES)

    def sign(batches):
        for batch in portions(batches, "text"):
            numbers: dict[str, int] = {}
            at, places, own = [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                for place, line in enumerate(cut.split(text) if text else ()):
                    line = line.strip(" ")
                    if len(line) >= least and line:
                        at.append(k)
                        places.append(place)
                        own.append(numbers.setdefault(line, len(numbers)))
            lines = list(numbers)
            nodes = pa.array([blake2b(line.encode(), digest_size=16).digest() for line in lines], pa.binary())
            keys, bits = _signatures(lines)
            lots, keys = (pa.array([x.tobytes() for x in k], pa.binary()) for k in (keys.astype(np.uint16), (keys >> np.uint64(32)).astype(np.uint32)))
            own = np.array(own, np.int64)
            first = np.zeros(len(own), bool)
            first[np.unique(own, return_index=True)[1]] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(at, pa.int64())), batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(places, pa.int32()),
                 nodes.take(pa.array(own)), *(x.take(pa.array(own, mask=~first)) for x in (lots, keys, pa.array(bits[:, 0]), pa.array(bits[:, 1])))],
                names=["row", "doc_id", "place", "node", "lots", "keys", "bits_a", "bits_b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"row binary, doc_id {kind}, place int, node binary, lots binary, keys binary, bits_a long, bits_b long")


def _fetched(docs: DataFrame, lines: DataFrame, needed: DataFrame) -> DataFrame:
    """(id, node, line) of the lines with the needed ids, each read once, from its first document."""
    firsts = lines.where("keys is not null").select(F.xxhash64("node").alias("id"), "node", "row", "place").join(needed, "id").groupBy("id").agg(
        F.min(F.struct("row", "place", "node")).alias("at"))
    wanted = firsts.groupBy("at.row").agg(F.collect_list(F.struct("at.place", "id", "at.node")).alias("wanted")).checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    # The inner function gets the split text as a value, so it is split once for all wanted lines.
    fetched = F.transform(F.array(F.split("text", _LINES)), lambda lines: F.transform(
        "wanted", lambda w: F.struct(w["id"].alias("id"), w["node"].alias("node"), F.trim(F.get(lines, w["place"])).alias("line"))))
    return docs.join(wanted, "row").select(F.explode(F.flatten(fetched)).alias("w")).select("w.*").dropDuplicates(["id"])


def _distinct(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles, each as the line's number (up to 4,096) and 52 bits of the hash, and those numbers alone."""
    hashes, begins = shingle_hashes(lines)
    own = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(np.append(begins, len(hashes))))
    found = np.sort(own << _REST | hashes >> np.uint64(12))
    found = found[np.concatenate(([True], found[1:] != found[:-1]))]
    return found, (found >> _REST).astype(np.int64)


def similar(left: list[str], right: list[str], similarity: float) -> np.ndarray:
    """Whether each line on the left has at least this Jaccard similarity to the one beside it on the right."""
    n = len(left)
    found, own = _distinct(left + right)
    sizes = np.bincount(own, minlength=2 * n)
    # The same shingle on both sides of a pair stands twice, once the sides have one number.
    found = np.sort(np.where(own < n, found, found - (np.uint64(n) << _REST)))
    shared = np.bincount((found[1:][found[1:] == found[:-1]] >> _REST).astype(np.int64), minlength=n)
    return shared >= similarity * (sizes[:n] + sizes[n:] - shared)


def _possible(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) without those whose lines differ in too many shingles.

    Each shingle flips one of 1,024 bits of its line, so two lines differ in at least as many
    shingles as their bits do. No similar pair is lost.
    """
    def mark(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_PAIRS):
                part = batch.slice(first, SLICE_PAIRS)
                found, own = _distinct(part.column("line").to_pylist())
                odd = np.bincount(own * 64 * PARITIES + (found % np.uint64(64 * PARITIES)).astype(np.int64), minlength=part.num_rows * 64 * PARITIES) & 1
                bits = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, PARITIES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.bincount(own, minlength=part.num_rows)), *(pa.array(x) for x in bits.T.copy())], names=names)

    names = ["id", "n", *(f"p{k}" for k in range(PARITIES))]
    marks = texts.select("id", "line").mapInArrow(mark, ", ".join(f"{c} long" for c in names)).checkpoint()
    left, right = (marks.select(F.col("id").alias(c), F.struct(*names[1:]).alias(f"of_{c}")) for c in ("a", "b"))
    if marks.count() <= BROADCAST_ROWS // 4:
        left, right = F.broadcast(left), F.broadcast(right)
    differing = sum(F.bit_count(F.col(f"of_a.{c}").bitwiseXOR(F.col(f"of_b.{c}"))) for c in names[2:])
    most = (1 - similarity) / (1 + similarity) * (F.col("of_a.n") + F.col("of_b.n")) + 1e-6
    return pairs.join(left, "a").join(right, "b").where(differing <= most).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose lines are similar."""
    def verify(batches):
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("line_a", "line_b"))
            ends = np.cumsum([len(x) + len(y) for x, y in zip(left, right)])
            keep, first = [np.empty(0, bool)], 0
            while first < len(left):
                most = (ends[first - 1] if first else 0) + 8 * SLICE_CHARACTERS
                last = min(max(first + 1, int(np.searchsorted(ends, most, "right"))), first + SLICE_PAIRS)
                keep.append(similar(left[first:last], right[first:last], similarity))
                first = last
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(keep)))

    left, right = (texts.select(F.col("id").alias(c), F.col("line").alias(f"line_{c}")) for c in ("a", "b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "line_a", "line_b")
    # Spread, as little text is much work here.
    return both.repartition(shuffle_partitions(pairs.sparkSession), "a", "b").mapInArrow(verify, "a long, b long")


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """(key, id) of the lines in each bucket that holds different ones.

    Most lines are alone in their buckets, so keys travel in arrays, and only shared ones become
    rows. In each group, two keys with the same 32 bits are one bucket, which only adds comparisons.
    """
    parts = min(2 * shuffle_partitions(signed.sparkSession), (1 << 16) - 1)

    def deal(batches):
        for batch in batches:
            lots, keys = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("lots", np.uint16), ("keys", np.uint32)))
            part = lots % np.uint16(parts)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            ids, keys = np.repeat(batch.column("id").to_numpy(), BANDS)[order], keys[order]
            rows = [(k, keys[a:b].tobytes(), ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.binary(), pa.binary()])], names=["part", "keys", "ids"])

    def meet(group: pa.Table) -> pa.Table:
        keys, ids = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("ids", np.int64)))
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        shared = np.repeat(several, np.diff(np.append(starts, len(keys))))
        keys, ids = keys[shared], ids[shared]
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        return pa.table({"key": keys[new].astype(np.int64) | group.column("part")[0].as_py() << 32, "id": ids[new]})

    dealt = signed.select("id", "lots", "keys").mapInArrow(deal, "part long, keys binary, ids binary")
    return dealt.groupBy("part").applyInArrow(meet, "key long, id long")


def _similar_groups(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of the lines that a chain of verified links connects.

    Pairs are taken on trust of 64 bits of a line's hash. Only the line whose text was verified
    gets the component, so another one with the same bits is left alone.
    """
    signed = lines.where("keys is not null").withColumn("id", F.xxhash64("node"))
    line = F.struct("id", "bits_a", "bits_b")
    met = _shared_buckets(signed).join(signed.select("id", "bits_a", "bits_b").distinct(), "id").select("key", line.alias("line")).checkpoint()
    # Different shingles have the same bit half of the time. A pair at the limit falls below this by five deviations only.
    size = BANDS * VALUES
    equal = (1 + similarity) / 2
    least = equal * size - 5 * (size * equal * (1 - equal)) ** 0.5
    alike = size - F.bit_count(F.col("line.bits_a").bitwiseXOR(F.col("other.bits_a"))) - F.bit_count(
        F.col("line.bits_b").bitwiseXOR(F.col("other.bits_b")))

    def texts_of(pairs: DataFrame) -> DataFrame:
        return _fetched(docs, lines, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()).checkpoint()

    # First, each line and the likest of those with the smallest ids in its buckets.
    hubs = met.groupBy("key").agg(F.min("line").alias("other"))
    likest = met.join(hubs, "key").where("line.id <> other.id").select(F.col("line.id").alias("b"), F.col("other.id").alias("a"), alike.alias("alike")).where(
        F.col("alike") >= least).groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")).select("a", "b").checkpoint()
    texts = texts_of(likest)
    links = _verified(likest, texts, similarity).checkpoint()
    known = components(links).withColumnRenamed("node", "id").checkpoint()
    # Then all pairs of a bucket that are not connected yet. One component, the largest there, isn't compared with itself.
    placed = met.join(known, F.col("line.id") == F.col("id"), "left").select("key", "line", F.coalesce("component", "line.id").alias("of"))
    largest = placed.groupBy("key", "of").count().groupBy("key").agg(F.max(F.struct("count", "of")).alias("top"), F.count("*").alias("n")).where("n > 1")
    placed = placed.join(largest.select("key", F.col("top.of").alias("main")), "key").checkpoint()
    others = placed.where("of <> main").select("key", F.col("line").alias("other"), F.col("of").alias("other_of"))
    pairs = placed.join(others, "key").where((F.col("of") != F.col("other_of")) & ((F.col("of") == F.col("main")) | (F.col("line.id") < F.col("other.id"))) & (alike >= least))
    pairs = pairs.select(F.least("line.id", "other.id").alias("a"), F.greatest("line.id", "other.id").alias("b")).distinct().join(
        likest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti").checkpoint()
    texts = texts_of(pairs.union(likest))
    more = _verified(_possible(pairs, texts, similarity), texts, similarity).checkpoint()
    found = known if more.isEmpty() else components(links.union(more)).withColumnRenamed("node", "id")
    return found.join(texts, "id").select("node", "component")


def _row(doc_id: Column, text: Column) -> Column:
    """128 bits that tell rows apart by id and text."""
    return F.unhex(F.md5(F.concat_ws(":", doc_id.isNull().cast("string"), doc_id.cast("string"), text)))


def dedup_lines(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text",
                least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Keep one line of each group of similar lines; adds lines_removed to all rows and columns.

    The line that stays is the one in the smallest id, at the smallest place. Lines are compared
    without outer spaces; those with fewer than ``least_characters`` and blank ones always stay. A
    null text stays null and an empty one empty; a text may become empty when all its lines stand
    elsewhere. Rows with equal id and text count as one document, so all of them keep the same
    lines. A column named lines_removed is replaced; other columns are passed through.
    """
    checkpoint_dir(docs.sparkSession)
    row = _row(F.col(id_column), F.col(text_column))
    texts = docs.select(row.alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lines = _signed_lines(texts, least_characters).checkpoint()
    groups = _similar_groups(texts, lines, similarity)
    nodes = lines.select("row", "doc_id", "place", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce(F.unhex(F.hex("component")), "node"))
    place = F.struct("doc_id", "row", "place")
    repeated = nodes.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    removed = nodes.join(repeated, "group").where(place != F.col("first")).groupBy(F.col("row").alias("_row")).agg(
        F.collect_set("place").alias("_removed")).checkpoint()
    if (removed.agg(F.sum(F.size("_removed"))).first()[0] or 0) <= 4 * BROADCAST_ROWS:
        removed = F.broadcast(removed)
    kept = F.array_join(F.filter(F.split(text_column, _LINES), lambda line, k: ~F.array_contains("_removed", k)), "\n")
    found = docs.drop("lines_removed").withColumn("_row", row).join(removed, "_row", "left")
    changed = F.col("_removed").isNotNull()
    return found.withColumn(text_column, F.when(changed, kept).otherwise(F.col(text_column))).withColumn(
        "lines_removed", F.when(changed, F.size("_removed")).otherwise(0)).drop("_row", "_removed")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated lines."""
    return dedup_lines(table(spark, root, "documents"))
