"""Language identification by sparse logistic regression on character n-grams.

Features are the TF-IDF weights of character n-grams of one to three characters, hashed into
a fixed number of columns. A multinomial logistic regression learns them one document at a
time with follow-the-regularised-leader, whose elastic-net penalty keeps most weights at
exactly zero. One temperature, fitted on documents held back from training, calibrates the
probabilities.

The model is fitted on a bounded sample of labelled documents and then sent to the tasks (a
fixed size), which score whole texts. A text's weights are frequencies, not prefixes or samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercraft.llm.tables import table
from ordercraft.llm.words import slices, text_bytes

#: Labelled documents that the model is fitted on, at most; the rule that picks them ignores their content.
FIT_DOCUMENTS = 3000
COLUMNS = 1 << 16
UNKNOWN = "und"
_PRIMES = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row of language weights per column, times the column's IDF
    bias: np.ndarray
    temperature: float


def _shown() -> np.ndarray:
    """What each code point is seen as: a letter as itself, all else as a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.array([chr(k).isalpha() for k in range(0x110000)])
    return np.where(letter, points, 32).astype(np.uint32)


def _letters(texts: pa.Array, shown: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts in lower case, each text with a space after it, and text ends."""
    plain = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    text = " ".join(plain.to_pylist()) + " "
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return shown[codes], np.cumsum(pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64) + 1)


def _columns(codes: np.ndarray) -> list[np.ndarray]:
    """Hashed columns of the n-grams that end at each character, one array per length."""
    found, mix = [], np.zeros(len(codes), np.uint32)
    for n, prime in enumerate(_PRIMES):
        mix[n:] += codes[:len(codes) - n] * prime
        h = mix ^ (mix >> np.uint32(15))
        h = h * np.uint32(0x85EBCA6B) + np.uint32(n)
        found.append((h ^ (h >> np.uint32(16))) & np.uint32(COLUMNS - 1))
    return found


def _features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text: its columns and their frequencies."""
    out, shown = [], _shown()
    for text in texts:
        codes, _ = _letters(pa.array([text]), shown)
        columns, counts = np.unique(np.concatenate(_columns(codes)), return_counts=True)
        out.append((columns.astype(np.int32), (counts / len(codes)).astype(np.float32)))
    return out


def fit(texts: list[str], languages: list[str], alpha: float = 2.0, beta: float = 1.0,
        l1: float = 1e-4, l2: float = 1e-4, passes: int = 3) -> LanguageModel:
    """Fit weights on nine tenths of the texts, and the temperature on the others.

    Without texts, the model knows no language.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32), np.zeros(0), 1.0)
    label = np.array([names.index(x) for x in languages])
    features = _features(texts)
    df = np.zeros(COLUMNS)
    for columns, _ in features:
        df[columns] += 1
    idf = np.log((1 + len(texts)) / (1 + df)) + 1
    z, n = np.zeros((COLUMNS, len(names))), np.zeros((COLUMNS, len(names)))
    zb, nb = np.zeros(len(names)), np.zeros(len(names))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    held = np.arange(len(texts)) % 10 == 9
    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(np.flatnonzero(~held)):
            columns, values = features[k][0], features[k][1] * idf[features[k][0]]
            w, b = weights(z[columns], n[columns]), weights(zb, nb)
            scores = values @ w + b
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[label[k]] -= 1
            g = values[:, None] * p
            step = (np.sqrt(n[columns] + g * g) - np.sqrt(n[columns])) / alpha
            z[columns] += g - step * w
            n[columns] += g * g
            zb += p - (np.sqrt(nb + p * p) - np.sqrt(nb)) / alpha * b
            nb += p * p
    w, b = weights(z, n) * idf[:, None], weights(zb, nb)
    temperature = 1.0
    if held.any():
        scores = np.array([features[k][1] @ w[features[k][0]] + b for k in np.flatnonzero(held)])

        def loss(t):
            s = scores / t
            top = s.max(axis=1)
            return (np.log(np.exp(s - top[:, None]).sum(axis=1)) + top - s[np.arange(len(s)), label[held]]).mean()

        temperature = float(min(np.geomspace(0.2, 5, 60), key=loss))
    return LanguageModel(names, w.astype(np.float32), b, temperature)


def predict(model: LanguageModel, texts: pa.Array, shown: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and probability of each text; ``und`` and 0 without a letter, or from a model without languages.

    Of equally likely languages, the first by name is given.
    """
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    _, offsets = text_bytes(texts)
    names, best = [], [np.empty(0)]
    for i, j in slices(offsets):
        codes, ends = _letters(texts.slice(i, j - i), shown)
        starts = np.concatenate(([0], ends[:-1]))
        # A text ends in a space of its own, so no run is empty.
        found = _columns(codes)
        total = model.weights[found[0]]
        for n in (1, 2):
            total += model.weights[found[n]]
            for k in range(n):  # n-grams that began in the text before, seen alone as in training
                own = starts[starts + k < ends] + k
                total[own] -= model.weights[found[n][own]]
        scores = np.add.reduceat(total, starts, axis=0).astype(np.float64) / (ends - starts)[:, None] + model.bias
        scores /= model.temperature
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        some = np.add.reduceat((codes != 32).astype(np.int64), starts) > 0
        top = p.argmax(axis=1)
        names += [model.languages[k] if s else UNKNOWN for k, s in zip(top, some)]
        best.append(np.where(some, p[np.arange(len(p)), top], 0.0))
    return names, np.concatenate(best)


def fit_on(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit on about ``documents`` rows of (doc_id, text, lang): an equal share of each language.

    A language's rows are picked by a hash of the id, so a rare one is learned however large the
    table is.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).toArrow()  # one row per language
    if not len(counts):
        return fit([], [])
    share = -(-documents // len(counts))
    sizes = rows.sparkSession.createDataFrame(counts.to_pylist(), "lang string, n long")
    place = F.xxhash64("doc_id")
    # Only about twice as many rows as are needed are sorted.
    few = rows.join(F.broadcast(sizes), "lang").where((place / F.lit(2.0 ** 64) + 0.5) * F.col("n") < 2 * share)
    order = Window.partitionBy("lang").orderBy(place, "doc_id", "text")
    found = few.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= share).orderBy("rank", "lang").select("text", "lang").toArrow()
    return fit(found.column("text").to_pylist(), found.column("lang").to_pylist())


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add lang_pred and score to every row, from its whole text alone.

    A null text or one without a letter is ``und`` with score 0. Columns of the two names are
    replaced; others, repeated rows and null ids are passed through.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches):
        shown = _shown()
        for batch in batches:
            names, scores = predict(model, batch.column(text_column), shown)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    more = StructType().add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, StructType(docs.schema.fields + more.fields))


def _fold(folds: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out of learning.
    """
    docs = table(spark, root, "documents")
    model = fit_on(docs.where(_fold(4) != 2))
    held = docs.select("doc_id", "text", (_fold(4) == 2).alias("held_out"))
    return identify(held, model).select("doc_id", "held_out", "lang_pred", "score")
