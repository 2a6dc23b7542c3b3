"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than space and \\x09-\\x0D, with A-Z in lower case.
A word's hash is a polynomial in its bytes, taken from running sums over the whole
batch, so no word becomes a Python object. Two different words or shingles get one
hash with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)

_bytes = np.arange(256)
_SPACE = np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
_LOWER = (np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes) + 1).astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * _STEPS[0]
    x = (x ^ (x >> np.uint64(27))) * _STEPS[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins and the last ends; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(filled):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def slices(offsets: np.ndarray, most: int = SLICE_BYTES):
    """Ranges of texts with about ``most`` bytes together; a longer text stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def portions(batches, column: int | str = 1, most: int = 8 * SLICE_BYTES):
    """The rows of Arrow batches in smaller ones, by the bytes of a text column, to bound memory."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        for i, j in slices(offsets, most):
            yield batch.slice(i, j - i)


def word_spans(texts: pa.Array):
    """Slice by slice of the texts: lower-case bytes plus one with white space as 33, where words
    begin and end in them, their hashes, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    longest = max((int(offsets[j] - offsets[i]) for i, j in slices(offsets)), default=0)
    up, down = _powers(_BASE, longest + 1), _powers(_INVERSE, longest + 1)
    for i, j in slices(offsets):
        at = offsets[i:j + 1] - offsets[i]
        part = data[offsets[i]:offsets[j]]
        n = len(part)
        inside = ~_SPACE[part]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = at[(at > 0) & (at < n)]
        before[edges], after[edges - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        lower = np.where(inside, _LOWER[part], np.uint64(33))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(lower * up[:n], out=sums[1:])
        yield lower, starts, ends, mixed((sums[ends] - sums[starts]) * down[starts]), np.diff(np.searchsorted(starts, at))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    hashes, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, _, _, found, n in word_spans(texts):
        hashes.append(found)
        counts.append(n)
    return np.concatenate(hashes), np.concatenate(counts)


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbours, whichever text they are in."""
    n = len(hashes) - size + 1
    total = hashes[:n] * _STEPS[0]
    for k in range(1, size):
        total = total + hashes[k:k + n] * _STEPS[k]
    return mixed(total)


def shingle_sets(hashes: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``size`` words, text after text, and how many each text has.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    ends = np.cumsum(counts)
    all_shingles = joined(hashes, size) if len(hashes) >= size else np.empty(0, np.uint64)
    sets, sizes = [np.empty(0, np.uint64)], np.zeros(len(counts), np.int64)
    for k, (end, n) in enumerate(zip(ends.tolist(), counts.tolist())):
        if n >= size:
            own = np.sort(all_shingles[end - n:end - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            own = joined(hashes[end - n:end], n) + np.uint64(n)
        else:
            continue
        sets.append(own)
        sizes[k] = len(own)
    return np.concatenate(sets), sizes


def sums_of(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``sizes`` values; an empty run gives 0."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]
