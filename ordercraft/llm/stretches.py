"""Encoding texts stretch by stretch, each distinct stretch once.

A tokenizer that never joins text across some boundary gives a stretch between two
boundaries the same ids wherever it stands. Words repeat, so most stretches are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

from ordercraft.llm.words import slices, text_bytes

#: Stretches kept from batch to batch (about 250 MB); others are encoded anew in each slice.
KEPT = 1 << 20
#: Text that is cut into stretches at once, as each stretch takes far more memory than its letters.
SLICE_BYTES = 1 << 20


class _Known(dict):
    """Ids of the stretches that are kept; those of the slice at hand stand beside them."""

    fresh: dict[str, bytes] = {}

    def __missing__(self, stretch: str) -> bytes:
        return self.fresh[stretch]


def encoder(split: Callable[[str], list[str]], learn: Callable[[list[str]], list[bytes]],
            kept: int = KEPT) -> Callable[[pa.Array], Iterator[bytes]]:
    """A function from texts to their ids as bytes; null is empty.

    ``split`` cuts a text into stretches, and ``learn`` gives the ids of new stretches.
    Up to ``kept`` stretches are remembered from batch to batch.
    """
    known = _Known()
    of = known.__getitem__

    def encode(texts: pa.Array) -> Iterator[bytes]:
        _, offsets = text_bytes(texts)
        for i, j in slices(offsets, SLICE_BYTES):
            cut = [split(t or "") for t in texts.slice(i, j - i).to_pylist()]
            new = list(set().union(*cut).difference(known))
            fresh = dict(zip(new, learn(new))) if new else {}
            if len(known) + len(fresh) <= kept:
                known.update(fresh)
                fresh = {}
            known.fresh = fresh
            for own in cut:
                yield b"".join(map(of, own))

    return encode
