"""Merkle manifest of a corpus: one digest for all of it, and a proof for every document.

The documents of each source are the leaves of a tree with three children a node, and the
roots of these trees are the leaves of one more. Nodes are addressed by their content: the
manifest holds records from a digest to the digests of its children. Records are stored in
packs of up to six levels, so a tree over billions of documents is a few packs deep.

A leaf is proved by descending from the root. The digits of its rank, in base three, say
which child to follow, and the other children are collected. Reversed, they lead from the leaf
to the root. All leaves of a pack are asked for together, so no digest is requested more often
than it has packs below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import table
from ordercraft.operators.ordering import running_total
from ordercraft.sources.store import checkpoint_dir

CHILDREN = 3
#: Levels in a pack, which then has at most 3**6 = 729 leaves.
LEVELS = 6
PACK = CHILDREN ** LEVELS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

_RECORDS = "array<struct<digest: string, children: array<string>>>"
_PATH = "array<struct<left: string, right: string>>"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row's values, each after its length in bytes; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_of(source: Column) -> Column:
    """Name of a source's tree. Names sort as sources do: null first, then by their bytes."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _pack(digests: list[str], first: bool) -> tuple[str, int, list[dict]]:
    """Top digest, depth and records over the leaves of one pack.

    Only a tree's first pack may end early, at a single node. The others reach up to the same
    level whatever they hold, so that all leaves of a tree are equally deep.
    """
    depth, records = 0, {}
    while len(digests) > 1 or (not first and depth < LEVELS):
        runs = [digests[k:k + CHILDREN] for k in range(0, len(digests), CHILDREN)]
        digests = [_hash("".join(run)) for run in runs]
        records.update(zip(digests, runs))
        depth += 1
    return digests[0], depth, [{"digest": d, "children": c} for d, c in records.items()]


def _packs(nodes: DataFrame) -> DataFrame:
    """(tree, block, top, depth, records) over the nodes (tree, place, digest) of one level."""
    kinds = {"tree": pa.string(), "block": pa.int64(), "top": pa.string(), "depth": pa.int32(),
             "records": pa.list_(pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))]))}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree, block, digests = (batch.column(k).to_pylist() for k in range(3))
            found = [_pack(d, b == 0) for b, d in zip(block, digests)]
            columns = [tree, block, *([f[k] for f in found] for k in range(3))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / PACK).alias("block")).agg(ordered["digest"].alias("digests"))
    return blocks.mapInArrow(pack, f"tree string, block long, top string, depth int, records {_RECORDS}")


def _trees(nodes: DataFrame, kind: str) -> DataFrame:
    """Packs of all levels over leaves (tree, place, digest), until every tree has one root."""
    stored, level = None, 0
    while True:
        packs = _packs(nodes).select(F.lit(kind).alias("kind"), F.lit(level).alias("level"), "*").checkpoint()
        stored = packs if stored is None else stored.union(packs)
        if not packs.agg(F.max("block")).first()[0]:
            return stored
        nodes, level = packs.select("tree", F.col("block").alias("place"), F.col("top").alias("digest")), level + 1


def _tops(manifest: DataFrame, kind: str) -> DataFrame:
    """(tree, digest) of the root of every tree."""
    packs = manifest.where(F.col("kind") == kind)
    return packs.where(F.col("level") == (packs.agg(F.max("level")).first()[0] or 0)).select("tree", F.col("top").alias("digest"))


def placed_leaves(rows: DataFrame) -> DataFrame:
    """Number the rows (tree, doc_id, leaf, ...) of each tree from 0, by id: adds ``place``.

    Rows without an id come first. Rows that share an id are ordered by their digest.
    """
    checkpoint_dir(rows.sparkSession)
    # Rows with equal digests can stand for each other; the last column only spreads them.
    told_apart = rows.checkpoint().withColumn("_row", F.monotonically_increasing_id())
    return running_total(told_apart, ["doc_id", "leaf", "_row"], by="tree", name="place").drop("_row").checkpoint()


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Packs of digest-to-children records over leaves (tree, place, leaf), to be written as a table.

    Columns: kind ('documents' or 'sources'), level, tree, block, top, depth and records. The one
    top of the highest level of 'sources' is the root. No leaves give an empty manifest.
    """
    checkpoint_dir(leaves.sparkSession)
    documents = _trees(leaves.select("tree", "place", F.col("leaf").alias("digest")), "documents")
    roots = running_total(_tops(documents, "documents"), ["tree"], name="place")
    return documents.union(_trees(roots.select(F.lit("").alias("tree"), "place", "digest"), "sources"))


def _ways(records: dict[str, list[str]], node: str, place: int, depth: int) -> tuple[str, list[dict]]:
    """The node at a place below ``node``, and what is left and right of the way at each step."""
    way = []
    for level in reversed(range(depth)):
        digit, children = place // CHILDREN ** level % CHILDREN, records[node]
        way.append({"left": "".join(children[:digit]), "right": "".join(children[digit + 1:])})
        node = children[digit]
    return node, way


def _below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places under the requested packs: (tree, block, digest, path, subroot) for the next level."""
    path = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            records = {x["digest"]: x["children"] for x in r["records"]}
            for place in r["places"]:
                node, way = _ways(records, r["digest"], place % PACK, r["depth"])
                rows.append((r["tree"], place, node, r["path"] + way, r["subroot"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.string(), pa.int64(), pa.string(), path, pa.string()])],
            names=["tree", "block", "digest", "path", "subroot"])


def _proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of each requested leaf, and the root that follows from its claimed digest."""
    names = ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            records, above = {x["digest"]: x["children"] for x in r["records"]}, r["path"][::-1]
            tail = "".join(w["left"] + w["right"] for w in above)
            for asked in r["asked"]:
                leaf, way = _ways(records, r["digest"], asked["place"] % PACK, r["depth"])
                way.reverse()
                folded = asked["claimed"]
                for step in way + above:
                    folded = _hash(step["left"] + folded + step["right"])
                siblings = "".join(w["left"] + w["right"] for w in way) + tail
                rows.append((asked["doc_id"], leaf, r["subroot"], _hash(siblings), folded))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.int64()] + [pa.string()] * 4)], names=names)


def _descend(manifest: DataFrame, kind: str, at: DataFrame, lowest: int) -> DataFrame:
    """Follow every way from requests (tree, block, digest, path, subroot) down to level ``lowest``."""
    packs = manifest.where(F.col("kind") == kind)
    for level in range(packs.agg(F.max("level")).first()[0] or 0, lowest - 1, -1):
        here = packs.where(F.col("level") == level)
        # A pack's leaves are the packs below it, or the trees of the sources.
        below = packs.where(F.col("level") == level - 1).select("tree", F.col("block").alias("place")) if level else None
        if below is None:
            below = _tops(manifest, "documents").select(F.lit("").alias("tree"), F.col("tree").alias("name"))
            below = running_total(below, ["name"], name="place").select("tree", "place")
        places = below.groupBy("tree", F.floor(F.col("place") / PACK).alias("block")).agg(F.collect_list("place").alias("places"))
        at = at.join(places, ["tree", "block"]).join(_records(here), "digest").mapInArrow(
            _below, f"tree string, block long, digest string, path {_PATH}, subroot string")
    return at


def _records(packs: DataFrame) -> DataFrame:
    """Packs by the digest at their top; equal ones are one."""
    return packs.select(F.col("top").alias("digest"), "depth", "records").dropDuplicates(["digest"])


def prove(manifest: DataFrame, requests: DataFrame) -> DataFrame:
    """Proofs of leaves: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).

    ``requests`` has tree, place, doc_id and ``claimed``, the digest that a document has now.
    ``proof_sha256`` is the hash of all digests beside the way from the leaf to the root.
    Folding them with the claimed digest gives the root only if the document is unchanged.
    """
    checkpoint_dir(manifest.sparkSession)
    root = _tops(manifest, "sources").select("digest").first()
    start = manifest.sparkSession.createDataFrame(
        [("", 0, root["digest"], [], None)] if root else [], f"tree string, block long, digest string, path {_PATH}, subroot string")
    names = running_total(_tops(manifest, "documents"), ["tree"], name="block")
    sources = _descend(manifest, "sources", start, 0).drop("tree", "subroot").join(names.select("tree", "block"), "block")
    tops = sources.select("tree", F.lit(0).cast("long").alias("block"), "digest", "path", F.col("digest").alias("subroot"))
    packs = _descend(manifest, "documents", tops, 1)
    asked = requests.groupBy("tree", F.floor(F.col("place") / PACK).alias("block")).agg(
        F.collect_list(F.struct("place", "doc_id", "claimed")).alias("asked"))
    lowest = _records(manifest.where("kind = 'documents' and level = 0"))
    proved = packs.join(asked, ["tree", "block"]).join(lowest, "digest").mapInArrow(
        _proved, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proved.select("doc_id", "leaf", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
                         "proof_sha256", "folded_root").withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_audit(docs: DataFrame, now: Column) -> DataFrame:
    """Prove every document against the manifest of ``docs``, with ``now`` as its present text.

    Any value may be null. Repeated rows are leaves of their own, and an empty table gives an
    empty result. Columns other than :data:`FIELDS` do not count.
    """
    digest = row_digest([F.col(c) for c in FIELDS])
    changed = row_digest([F.col(c) for c in FIELDS[:-1]] + [now])
    rows = docs.select(tree_of(F.col("source")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), digest.alias("leaf"),
                       F.when(now.eqNullSafe(F.col("text")), digest).otherwise(changed).alias("claimed"))
    leaves = placed_leaves(rows)
    return prove(build_manifest(leaves), leaves)


def documents_with_altered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audit all documents after line breaks were deleted from those with an even CRC-32 of their id."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    now = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest_audit(table(spark, root, "documents"), now)
