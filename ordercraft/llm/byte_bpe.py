"""Byte-level BPE with a sentencepiece model made from a rank file.

The model is written directly from the vocabulary, without training. Each byte is shown as
one character, so every token is a piece of such characters, scored by its negative rank:
the best-scored merge is then the one of lowest rank. Normalisation is the identity. Texts
are split into pre-tokens first and each is encoded on its own. Decoding maps ids back to
the bytes of their tokens.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.stretches import encoder
from ordercraft.llm.tables import table, tokenizer_file

#: The split pattern that belongs to the vocabulary. White space is spelled out as the Unicode
#: property, since Python's \\s takes in four control characters more.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A stretch of text that the pattern splits alike wherever it stands: white space and what follows.
STRETCH = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
#: The character that shows byte 0; the others follow it. None of them is white space.
FIRST_CHARACTER = 0x4E00
_SHOWN = {b: FIRST_CHARACTER + b for b in range(256)}


def read_ranks(file: bytes) -> list[bytes]:
    """Tokens in the order of their ranks, from lines of a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file.splitlines())}
    return [ranks[k] for k in range(len(ranks))]


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(key: int, value: bytes | int | np.float32) -> bytes:
    """One protobuf field: bytes, a whole number or a 32-bit float."""
    if isinstance(value, bytes):
        return _number(key << 3 | 2) + _number(len(value)) + value
    if isinstance(value, np.float32):
        return _number(key << 3 | 5) + value.tobytes()
    return _number(key << 3) + _number(value)


def shown(token: bytes) -> str:
    """The token with each byte as one character."""
    return token.decode("latin-1").translate(_SHOWN)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece k is token k; one more piece, the last, means unknown."""
    pieces = [_field(1, _field(1, shown(t).encode()) + _field(2, np.float32(-rank))) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, np.float32(0)) + _field(3, 2)))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


def byte_encoder(tokens: list[bytes], model: bytes, pattern: str = PATTERN):
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers."""
    import regex
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern).findall
    whole = {t: np.array([k], "<u4").tobytes() for k, t in enumerate(tokens)}

    def learn(stretches: list[str]) -> list[bytes]:
        parts = [[p.encode() for p in split(s)] for s in stretches]
        new = list({p for own in parts for p in own if p not in whole})
        ids = {p: np.array(k, "<u4").tobytes() for p, k in zip(new, pieces.encode([shown(p) for p in new], num_threads=1))} if new else {}
        return [b"".join([whole.get(p) or ids[p] for p in own]) for own in parts]

    return encoder(re.compile(STRETCH).findall, learn)


def decode(tokens: list[bytes], ids: bytes) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Encode whole texts and decode the ids again, by a rank file's vocabulary.

    Returns doc_id, n_tokens, ids_sha256 (of little-endian unsigned 32-bit ids),
    decoded_sha256 and, ``with_ids``, the ids. A null text is encoded as empty: no ids.
    Repeated rows, null ids and an empty table are passed through; other columns are ignored.
    """
    tokens = read_ranks(ranks)
    model = sentencepiece_model(tokens)

    def encode(batches):
        encoded = byte_encoder(tokens, model)
        for batch in batches:
            rows = []
            for ids in encoded(batch.column(1)):
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(tokens, ids)).hexdigest())
                rows.append((*row, np.frombuffer(ids, "<u4").astype(np.int32)) if with_ids else row)
            kinds = [pa.int64(), pa.string(), pa.string()] + [pa.list_(pa.int32())] * with_ids
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0)] + [pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:len(kinds) + 1])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents by the 50k byte-level vocabulary."""
    return encode_texts(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), with_ids=False)
