"""Merkle manifests against a plain recursion over small invented rows."""

from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from ordercraft.llm.merkle import build_manifest, documents_with_altered_lines, manifest_audit, placed_leaves, prove, row_digest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (*row[:4], text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes):
    """The root over some nodes, and for each node its (left, right) siblings from the bottom up."""
    ways, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, owners = [], []
        for k in range(0, len(nodes), 3):
            run = nodes[k:k + 3]
            for i, own in enumerate(members[k:k + 3]):
                for m in own:
                    ways[m].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(digest(*run))
            owners.append(sum(members[k:k + 3], []))
        nodes, members = above, owners
    return nodes[0], ways


def expected(rows, now):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r, r[4]))) for s in sources}
    tops = {s: climb([leaf(r, r[4]) for r in own]) for s, own in trees.items()}
    root, above = climb([tops[s][0] for s in sources])
    found = []
    for s, outer in zip(sources, above):
        for r, inner in zip(trees[s], tops[s][1]):
            folded = leaf(r, now(r))
            for left, right in inner + outer:
                folded = digest(left, folded, right)
            proof = digest(*[a + b for a, b in inner + outer])
            found.append((r[0], leaf(r, r[4]), tops[s][0], root, proof, folded, folded == root))
    return sorted(found)


def without_breaks(row):
    return row[4] if row[4] is None or crc32(str(row[0]).encode()) % 2 else row[4].replace("\n", "")


def test_manifest_equals_recursion(spark, scratch_dir):
    rows = [(i, "hot", "en", i % 7, f"line {i}\nnext") for i in range(1700)]
    rows += [(5000 + i, f"s{i}é", None, None, "alone\n") for i in range(740)]
    rows += [(9000, None, "de", 1, None), (9001, None, None, 0, ""), (9002, "", "ü", -3, "\n\n"), (9003, "", "ü", 5, "x" * 90000 + "\n")]
    rows += [rows[3], rows[3]]
    spark.createDataFrame(rows, FIELDS).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    found = sorted(map(tuple, documents_with_altered_lines(spark, scratch_dir).collect()))
    assert found == expected(rows, without_breaks)
    assert {v for *_, v in found} == {True, False}


def test_one_document_and_none(spark):
    one = [(1, "a", "en", 3, "abc")]
    assert list(map(tuple, manifest_audit(spark.createDataFrame(one, FIELDS), F.col("text")).collect())) == expected(one, lambda r: r[4])
    assert manifest_audit(spark.createDataFrame([], FIELDS), F.col("text")).count() == 0


def test_a_stored_manifest_finds_a_changed_document(spark, scratch_dir):
    docs = spark.range(40).select("id", F.lit("x").alias("tree"), row_digest([F.col("id")]).alias("leaf"))
    leaves = placed_leaves(docs.withColumnRenamed("id", "doc_id"))
    build_manifest(leaves).write.parquet(f"{scratch_dir}/manifest")
    claims = leaves.where("doc_id in (3, 4)").withColumn("claimed", F.when(F.col("doc_id") == 3, "0" * 64).otherwise(F.col("leaf")))
    found = prove(spark.read.parquet(f"{scratch_dir}/manifest"), claims).collect()
    assert {r["doc_id"]: r["verified"] for r in found} == {3: False, 4: True}
