"""Cross-entropy difference: how much more a text is like a target domain than like the rest.

Two bigram models, of target documents and of all others, share one vocabulary (every word of
the corpus) and one estimator, and are scaled to one size. A document's score is its mean loss
per word under the target model minus that under the background model, so lower is closer to the
target. The document is left out of the model that it belongs to.

No machine holds a whole model. Documents are gathered in blocks of some megabytes. A block
sends each of its distinct words and bigrams once, with its own counts, to the task that adds
them up, and gets back one list of totals, with which it scores its documents. A pair that is in
every text thus costs a task one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.tables import shuffle_partitions, table
from ordercraft.llm.words import joined, mixed, portions, word_hashes
from ordercraft.sources.store import checkpoint_dir

#: Weight of a word's own frequency in its frequency after another word.
PRIOR = 20.0
#: Weight of a word's frequency in both models together in its frequency in one.
SHARED = 1000.0

#: Most target ids that are sent to every task (about 50 MB); with more, texts are shuffled to meet theirs.
BROADCAST_IDS = 2_000_000

#: Distinct words whose numbers fit into three bytes.
THREE_BYTES = 1 << 24

_BLOCK = "block long, ids binary, target binary, sizes binary, known binary, numbers binary"


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """Numbers as all lowest bytes, then all next ones; those of small numbers are runs of zeros."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width].tobytes()


def _from_planes(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, n) if n else np.empty((0, 0), np.uint8)
    return sum((plane.astype(np.int64) << (8 * k) for k, plane in enumerate(planes)), np.zeros(n, np.int64))


def _blocks(batches):
    """Texts of some megabytes in one row: distinct words, and each text as their numbers from 1, the most frequent first."""
    start = TaskContext.get().partitionId() << 32
    for k, batch in enumerate(portions(batches)):
        hashes, sizes = word_hashes(batch.column(1))
        known, numbers, times = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(1, len(order) + 1)
        columns = [batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8),
                   sizes.astype(np.int64), known[order]]
        planes = _planes(rank[numbers], 3 if len(known) < THREE_BYTES else 4)
        yield pa.RecordBatch.from_arrays([pa.array([start + k]), *[pa.array([c.tobytes()], pa.binary()) for c in columns], pa.array([planes], pa.binary())],
                                         names=["block", "ids", "target", "sizes", "known", "numbers"])


def _packed(counts: np.ndarray) -> bytes:
    """Counts in a byte each, most being small; 255 stands for the next of the larger ones at the end."""
    small = np.minimum(counts, 255).astype(np.uint8)
    return small.tobytes() + counts[small == 255].astype(np.int64).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[n:], np.int64)
    return counts


class _Block:
    """The words and bigrams of a block's texts. Each text has a word 0 before its first one."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.target = np.frombuffer(row["target"], np.uint8).astype(np.int64)
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        known = np.concatenate((np.zeros(1, np.uint64), np.frombuffer(row["known"], np.uint64)))
        self.second = _from_planes(row["numbers"], int(self.sizes.sum()))
        self.text = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.first = np.concatenate((np.zeros(1, np.int64), self.second[:-1]))[:len(self.second)]
        starts = np.concatenate((np.ones(1, bool), self.text[1:] != self.text[:-1]))[:len(self.text)]
        self.first[starts] = 0
        self.n_words = len(known)
        pairs, self.pair = np.unique(self.first * self.n_words + self.second, return_inverse=True)
        self.n_pairs = len(pairs)
        ends = np.stack((known[pairs // self.n_words], known[pairs % self.n_words]), axis=1).reshape(-1)
        #: Words first, then bigrams.
        self.keys = np.concatenate((mixed(known + np.uint64(1)), joined(ends, 2)[::2] if len(pairs) else np.empty(0, np.uint64)))
        self.starts = starts

    def counts(self, k: int) -> np.ndarray:
        """How often each key is in this block's texts of one model; word 0 counts texts."""
        mine = self.target[self.text] == k
        words = np.bincount(self.second[mine], minlength=self.n_words)
        words[0] = np.count_nonzero(self.starts & mine)
        return np.concatenate((words, np.bincount(self.pair[mine], minlength=self.n_pairs)))

    def dealt(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of keys by the part that adds them up, then by size, and where each part's begin."""
        part = (self.keys % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((self.keys, part))
        return order, np.searchsorted(part[order], np.arange(parts + 1))

    def own(self, of: np.ndarray) -> np.ndarray:
        """For every word, how often the text it is in has the same value of ``of``."""
        _, at, n = np.unique(self.text * (int(of.max(initial=0)) + 1) + of, return_inverse=True, return_counts=True)
        return n[at]


def _send(parts: int):
    """Keys and counts of each block, dealt to parts. The part tells the lowest bits of a key.

    Keys of a part ascend, so their highest bits are sent as small steps.
    """

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                order, cuts = block.dealt(parts)
                keys = (block.keys >> np.uint64(16))[order]
                low32, high = keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)
                counts = [block.counts(k)[order] for k in (0, 1)]
                rows = [(p, row["block"], low32[a:b].tobytes(), _packed(np.diff(high[a:b], prepend=0)), *[_packed(c[a:b]) for c in counts]) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64()] + [pa.binary()] * 4)],
                    names=["part", "block", "low32", "steps", "rest", "target"])

    return send


def _add(group: pa.Table) -> pa.Table:
    """For each block's list of keys, the counts of all other blocks in the same order."""
    def all_of(name, kind):
        return np.frombuffer(b"".join(group.column(name).to_pylist()), kind)

    sizes = [len(x) // 4 for x in group.column("low32").to_pylist()]
    high = np.concatenate([np.cumsum(_unpacked(x, n)) for x, n in zip(group.column("steps").to_pylist(), sizes)])
    _, at = np.unique(all_of("low32", np.uint32).astype(np.int64) | (high << 32), return_inverse=True)
    totals = []
    for name in ("rest", "target"):
        own = np.concatenate([_unpacked(x, n) for x, n in zip(group.column(name).to_pylist(), sizes)])
        every = np.bincount(at, own).astype(np.int64)[at]
        # Most bigrams are in one block only, and runs of zeros take next to no room.
        totals.append([_packed(x) for x in np.split(every - own, np.cumsum(sizes)[:-1])])
    return pa.table({"block": group.column("block"), "part": group.column("part"),
                     "rest": pa.array(totals[0], pa.binary()), "target_total": pa.array(totals[1], pa.binary())})


def _score(parts: int, sizes: list[int]):
    """Scores of a block's texts, from its row and the other blocks' counts of its keys."""
    scale = [min(sizes) / n if min(sizes) else 1.0 for n in sizes]

    def score(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        block = _Block(next(r for r in rows if r["ids"] is not None))
        replies = sorted((r for r in rows if r["ids"] is None), key=lambda r: r["part"])
        order, cuts = block.dealt(parts)
        totals = np.zeros((2, len(order)))
        for k, name in enumerate(("rest", "target_total")):
            totals[k, order] = np.concatenate([_unpacked(r[name], cuts[r["part"] + 1] - cuts[r["part"]]) for r in replies])
            totals[k] += block.counts(k)
        words, pairs = totals[:, :block.n_words], totals[:, block.n_words:]
        # A text's own counts: of the bigram, of its second word, and of its first, which may be its last word as well.
        own_pair, own_second = block.own(block.pair), block.own(block.second)
        every = np.concatenate((block.second, np.zeros(len(block.ids), np.int64)))
        text = np.concatenate((block.text, np.arange(len(block.ids))))
        found, n = np.unique(text * block.n_words + every, return_counts=True)
        own_first = n[np.searchsorted(found, block.text * block.n_words + block.first)]
        shared = words[:, block.second].sum(axis=0) / max(sum(sizes), 1)
        loss = []
        for k in (0, 1):
            out = block.target[block.text] == k
            total = scale[k] * (sizes[k] - out * block.sizes[block.text])
            word = (scale[k] * (words[k, block.second] - out * own_second) + SHARED * shared) / (total + SHARED)
            pair = scale[k] * (pairs[k, block.pair] - out * own_pair)
            loss.append(np.log(scale[k] * (words[k, block.first] - out * own_first) + PRIOR) - np.log(pair + PRIOR * word))
        return pa.table({"doc_id": block.ids, "n_words": block.sizes,
                         "total": np.bincount(block.text, loss[1] - loss[0], len(block.ids)).astype(np.float64)})

    return score


def difference(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document against the target documents: (doc_id, n_words, score).

    ``target_ids`` has the ids of the target documents. A text without words, null or empty,
    has score 0. Rows without an id are left out. Rows that repeat an id are scored one by one,
    and the id gets their mean loss per word. Without target documents, or without others, the
    empty model expects each word as often as the whole corpus has it. Other columns are ignored,
    and an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    parts = 2 * shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    chosen = target_ids.select(F.col(target_ids.columns[0]).cast("long").alias("doc_id")).distinct().withColumn("target", F.lit(True))
    few = chosen.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    marked = texts.join(F.broadcast(chosen) if few else chosen, "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    blocks = marked.mapInArrow(_blocks, _BLOCK).checkpoint()

    def sizes(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n = np.bincount(np.frombuffer(row["target"], np.uint8), np.frombuffer(row["sizes"], np.int64), 2)
                yield pa.RecordBatch.from_arrays([pa.array([int(n[0])]), pa.array([int(n[1])])], names=["rest", "target"])

    found = blocks.select("target", "sizes").mapInArrow(sizes, "rest long, target long").agg(F.sum("rest"), F.sum("target")).first()
    sent = blocks.mapInArrow(_send(parts), "part int, block long, low32 binary, steps binary, rest binary, target binary")
    totals = sent.groupBy("part").applyInArrow(_add, "block long, part int, rest binary, target_total binary")
    scored = blocks.unionByName(totals, allowMissingColumns=True).groupBy("block").applyInArrow(
        _score(parts, [found[0] or 0, found[1] or 0]), "doc_id long, n_words long, total double")
    return scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total")).select(
        "doc_id", "n_words", (F.col("total") / F.greatest("n_words", F.lit(1))).alias("score"))


def document_differences(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored against those labelled as of high quality."""
    good = table(spark, root, "labels").where("quality = 1").select("doc_id")
    return difference(table(spark, root, "documents"), good)
