"""Packing of whole documents into training sequences, by bin completion.

Documents are tokenised and end with one separator id; only those longer than a sequence
are cut. Fitting the pieces into as few sequences as possible is bin packing, in which only
lengths matter, so the plan is made from the number of pieces of each length. That is one
number per possible length, however large the corpus. The plan goes back to the tasks as a
table of patterns, each of which fills many sequences alike.

A pattern starts from the largest length left. Bin completion lists the undominated ways to
fill the rest (none whose pieces would fit into those of another), the least waste first. It
searches them depth first, drops branches whose waste rules out fewer sequences than the best
plan so far, and starts from the best-fit plan. It ends at the lower bound, or after a stated
number of tries with the best plan found.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from bisect import bisect_right
from types import ModuleType
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.stretches import encoder
from ordercraft.llm.tables import table, tokenizer_file
from ordercraft.sources.store import checkpoint_dir

SEQUENCE = 4096
SEPARATOR = 1
#: Pieces of one length that are numbered in one group (on average), so that a common length has no single task.
GROUP_PIECES = 100_000
#: Alternative plans that the search may try after the first.
TRIES = 6

#: Words that a Python worker remembers from task to task (about 60 MB).
KEPT_WORDS = 1 << 18

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_encoder(model: bytes):
    """Encodes texts by a tokenizer that never joins text across white space.

    Ids are little-endian unsigned 32-bit integers. Strings of special tokens are ordinary text.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.encode_special_tokens = True
    layout = json.loads(model)
    pattern = regex.compile(layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    last = np.zeros(len(layout["model"]["vocab"]), bool)  # pieces that end a pre-token
    last[[k for piece, k in layout["model"]["vocab"].items() if piece.endswith("</w>")]] = True
    controls = re.compile("[\x1c-\x1f]")  # white space to Python, but not to the tokenizer
    runs = re.compile(r"[\S\x1c-\x1f]+")

    def ends(run: str) -> int:
        """Pre-tokens of a run. Letters alone are one."""
        if run.isascii() and run.isalpha():
            return 1
        return len(pattern.findall((run if run.isascii() else normalize("NFC", run)).lower()))

    def learn(new: list[str]) -> list[bytes]:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
        stops = np.concatenate(([0], np.flatnonzero(last[ids]) + 1)) * 4
        upto = np.cumsum([0, *map(ends, new)])
        if upto[-1] != len(stops) - 1:  # characters that the tokenizer splits by its own rules
            return [np.array(f.ids, "<u4").tobytes() for f in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        cuts, ids = stops[upto].tolist(), ids.tobytes()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    return encoder(lambda text: runs.findall(text) if controls.search(text) else text.split(), learn, KEPT_WORDS)


def _kept_encoder(model: bytes):
    """The encoder with all words that it knows, kept in a Python worker from task to task.

    This code reaches each task as a new copy, so the encoder is held where all copies find it.
    """
    kept = sys.modules.setdefault("_ordercraft_kept", ModuleType("_ordercraft_kept"))
    if getattr(kept, "model", None) != model:
        kept.model, kept.encoder = model, word_encoder(model)
    return kept.encoder


def _cut(model: bytes, sequence: int):
    def cut(batches):
        encode = _kept_encoder(model)
        separator = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids += separator
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at:at + 4 * sequence]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _two(left: np.ndarray, room: int) -> tuple[int, ...]:
    """The one or two lengths left that fill ``room`` best; the larger the first, the better."""
    sizes = np.flatnonzero(left[:room + 1])
    if not len(sizes):
        return ()
    highest = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
    second = np.minimum(room - sizes, np.where(left[sizes] > 1, sizes, sizes - 1))
    second = highest[second]
    k = len(sizes) - 1 - int(np.argmax((sizes + second)[::-1]))
    return (int(sizes[k]), int(second[k])) if second[k] else (int(sizes[k]),)


def fillings(left: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, fullest first, from ``left`` pieces by length.

    One piece that fills the room dominates all else. Otherwise these are the best of up to
    two pieces and, with each of the largest lengths that fit, of up to three. What is still
    open after that takes the largest pieces that fit.
    """
    two = _two(left, room)
    if not two or sum(two) == room:
        return [two]
    found = {two}
    for first in np.flatnonzero(left[:room + 1])[:-33:-1].tolist():
        left[first] -= 1
        found.add((first, *_two(left, room - first)))
        left[first] += 1
        if max(map(sum, found)) == room:
            break
    best = sorted(found, key=lambda f: (-sum(f), len(f)))[:3]
    best = [f for k, f in enumerate(best) if not any(_fits(f, g) for g in best[:k])]
    rest = left.copy()
    np.subtract.at(rest, list(best[0]), 1)
    room -= sum(best[0])
    while room and len(sizes := np.flatnonzero(rest[:room + 1])):
        many = min(int(rest[sizes[-1]]), room // int(sizes[-1]))
        best[0] += (int(sizes[-1]),) * many
        rest[sizes[-1]] -= many
        room -= many * int(sizes[-1])
    return best


def _fits(small: tuple[int, ...], large: tuple[int, ...]) -> bool:
    """Whether the pieces of one filling fit, first fit and largest first, into those of another."""
    room = list(large)
    for piece in sorted(small, reverse=True):
        k = next((k for k, r in enumerate(room) if r >= piece), None)
        if k is None:
            return False
        room[k] -= piece
    return True


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of best fit by decreasing length: each length goes to the fullest sequences with room."""
    open_: dict[int, list[list]] = {}
    rooms: list[int] = []
    done = []

    def put(room, pattern, n):
        if room == 0:
            done.append((pattern, n))
            return
        if room not in open_:
            rooms.insert(bisect_right(rooms, room), room)
        open_.setdefault(room, []).append([pattern, n])

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            k = bisect_right(rooms, length - 1)
            if k == len(rooms):
                each = size // length
                if n >= each:
                    put(size - each * length, (length,) * each, n // each)
                if n % each:
                    put(size - n % each * length, (length,) * (n % each), 1)
                break
            room = rooms[k]
            pattern, many = open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.pop(k)
            used = min(n, many)
            if many > used:
                put(room, pattern, many - used)
            put(room - length, (*pattern, length), used)
            n -= used
    return done + [(p, n) for own in open_.values() for p, n in own]


def plan(counts: np.ndarray, size: int = SEQUENCE, tries: int = TRIES) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, and how many sequences each fills, for ``counts`` pieces by length."""
    total = int((np.arange(len(counts)) * counts).sum())
    bound = -(-total // size)
    best = _best_fit(counts, size)
    fewest = sum(n for _, n in best)
    for other in range(tries + 1):
        if fewest <= bound:
            break
        left, patterns, used, waste, step = counts.astype(np.int64), [], 0, 0, 0
        largest = len(left) - 1
        while waste <= (fewest - 1) * size - total:
            while largest and not left[largest]:
                largest -= 1
            if not largest:
                best, fewest = patterns, used
                break
            left[largest] -= 1
            options = fillings(left, size - largest)
            left[largest] += 1
            # Each further try leaves the fullest filling at another depth.
            chosen = options[1 if other and step == other - 1 and len(options) > 1 else 0]
            pattern = (largest, *chosen)
            sizes, per = np.unique(pattern, return_counts=True)
            many = int((left[sizes] // per).min())
            left[sizes] -= many * per
            patterns.append((pattern, many))
            used, waste, step = used + many, waste + many * (size - sum(pattern)), step + 1
    return best


def _slots(patterns, counts: np.ndarray) -> dict[str, np.ndarray]:
    """For the pieces of each length, in their order: from which on they go to which sequences and offset."""
    nexts, first, rows = np.zeros(len(counts), np.int64), 0, []
    for pattern, many in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, nexts[length], first, offset))
            nexts[length] += many
            offset += length
        first += many
    rows = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "order", "sequence", "offset"), rows.T))


def pack(docs: DataFrame, model: bytes, sequence: int = SEQUENCE,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``sequence`` ids.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A
    document is its ids and one separator. A null or empty text is the separator alone, and
    repeated rows or ids are packed each time. Rows without an id are packed too. Other
    columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = texts.mapInArrow(_cut(model, sequence), _PIECES).checkpoint()
    by_length = pieces.groupBy("length").count().toArrow()  # at most as many rows as there are lengths
    counts = np.zeros(sequence + 1, np.int64)
    counts[by_length.column("length").to_numpy()] = by_length.column("count").to_numpy()
    groups = counts // GROUP_PIECES + 1
    first_group = np.cumsum(groups) - groups
    of_length = F.col("length").cast("int")
    many, first = (F.get(F.lit(v.tolist()).cast("array<bigint>"), of_length) for v in (groups, first_group))
    pieces = pieces.withColumn("group", first + F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), many))
    found = pieces.groupBy("group").count().toArrow()
    by_group = np.zeros(int(groups.sum()), np.int64)
    by_group[found.column("group").to_numpy()] = found.column("count").to_numpy()
    before = np.cumsum(by_group) - by_group
    before -= np.repeat(before[first_group], groups)
    slots = _slots(plan(counts, sequence), counts)
    span = int(counts.max()) + 1
    starts = slots["length"] * span + slots["order"]

    def place(batches):
        for batch in batches:
            length, group, order = (batch.column(k).to_numpy() for k in ("length", "group", "order"))
            order = before[group] + order - 1
            slot = np.searchsorted(starts, length * span + order, "right") - 1
            columns = batch.columns[:5] + [pa.array(slots["sequence"][slot] + order - slots["order"][slot]), pa.array(slots["offset"][slot])]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:5] + ["sequence_id", "offset"])

    numbered = pieces.selectExpr("*", "row_number() over (partition by group order by doc_id, piece, start) as order")
    return numbered.mapInArrow(place, _PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, packed into sequences of 4096 ids."""
    return pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
