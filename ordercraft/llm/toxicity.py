"""Toxicity scores from a small recurrent network over words and their characters.

A word's input is the vector of the word plus the mean vector of its runs of four characters,
so inflected and unseen forms are covered. A gated recurrent unit reads each window of words
in both directions, attention pools its states, and a logistic unit scores the window. A
document's score is that of its highest window. Windows overlap and cover whole texts.

Training is plain numpy. A toxic document is toxic somewhere, not everywhere, so after a first
pass over random windows only the highest window of each document is learned from. Labelled
documents are sampled up to a stated bound. The model has a fixed size and is sent to the tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercraft.llm.tables import lowest_hashed, table
from ordercraft.llm.words import word_spans

#: Labelled documents of each class that the network is fitted on, at most.
FIT_DOCUMENTS = 2000
#: Each window begins a quarter of its length after the last, so a passage of up to 25 words lies whole in one.
WINDOW, STRIDE = 32, 8
WIDTH, STATE = 8, 8
#: Words and character runs must occur in this many fitted documents to have a vector.
LEAST = 3


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _runs(lower: np.ndarray) -> np.ndarray:
    """Every four neighbouring characters as one number."""
    c = np.concatenate((lower, np.full(4, 33, np.uint64))).astype(np.uint32)
    return c[:-3] << 24 | c[1:-2] << 16 | c[2:-1] << 8 | c[3:]


def _spots(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of each word begin, from the space before it, and how many it has."""
    n = np.maximum(ends - starts - 1, 0)
    first = np.concatenate(([0], np.cumsum(n)[:-1])) if len(n) else n
    return np.repeat(np.maximum(starts - 1, 0) - first, n) + np.arange(n.sum()), n


def _at(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """1 + the place of each value in sorted ``known``; 0 for others."""
    if not len(known):
        return np.zeros(len(values), np.int32)
    k = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[k] == values, k + 1, 0).astype(np.int32)


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and its text. The last window of a text ends with the text."""
    number = np.where(counts > WINDOW, -(-(counts - WINDOW) // STRIDE) + 1, 1)
    text = np.repeat(np.arange(len(counts)), number)
    k = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    begin = np.minimum(k * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return (np.cumsum(counts) - counts)[text] + begin, text


class Network:
    """Parameters, the forward pass and its gradients."""

    def __init__(self, words: np.ndarray, runs: np.ndarray, seed: int = 0):
        r = np.random.default_rng(seed)

        def start(*shape, scale=0.3):
            return (r.standard_normal(shape) * scale).astype(np.float32)

        self.words, self.runs = words, runs
        self.p = {
            "word": start(len(words) + 1, WIDTH, scale=0.01), "run": start(len(runs) + 1, WIDTH, scale=0.01),
            "input": start(2, WIDTH, 3 * STATE, scale=0.5), "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "state": start(2, STATE, 3 * STATE), "look": start(2 * STATE, STATE), "weigh": start(STATE),
            "out": start(2 * STATE), "level": np.zeros(1, np.float32),
        }
        self.p["word"][0] = self.p["run"][0] = 0

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows, from inputs x (direction, time, window, gates) and a mask (time, window)."""
        p, steps = self.p, len(mask)
        states = np.empty((2, steps, x.shape[2], STATE), np.float32)
        for d in (0, 1):
            h = np.zeros((x.shape[2], STATE), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                hu = h @ p["state"][d]
                gates = _sigmoid(x[d, t, :, :2 * STATE] + hu[:, :2 * STATE])
                z, r = gates[:, :STATE], gates[:, STATE:]
                c = np.tanh(x[d, t, :, 2 * STATE:] + r * hu[:, 2 * STATE:])
                if keep is not None:
                    keep.append((d, t, h, hu, z, r, c))
                h = (c + z * (h - c)) * mask[t][:, None]
                states[d, t] = h
        both = np.concatenate((states[0], states[1]), axis=2)
        seen = np.tanh(both @ p["look"])
        weight = np.exp(np.minimum(seen @ p["weigh"], 30)) * mask + 1e-9
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * both).sum(axis=0)
        if keep is not None:
            keep.append((both, seen, weight, pooled))
        return pooled @ p["out"] + p["level"]

    def gradients(self, x, mask, error: np.ndarray, keep: list) -> tuple[dict, np.ndarray]:
        """Gradients of the parameters and of x, for the loss's derivative by each logit."""
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items() if k not in ("word", "run", "input", "bias")}
        both, seen, weight, pooled = keep.pop()
        g["out"], g["level"] = pooled.T @ error, np.array([error.sum()], np.float32)
        d_pooled = error[:, None] * p["out"]
        d_both = weight[:, :, None] * d_pooled
        d_weight = (both * d_pooled).sum(axis=2)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["weigh"] = np.einsum("tw,tws->s", d_score, seen)
        d_seen = d_score[:, :, None] * p["weigh"] * (1 - seen * seen)
        g["look"] = np.einsum("twi,tws->is", both, d_seen)
        d_both = d_both + d_seen @ p["look"].T
        dx, dh = np.zeros_like(x), np.zeros((x.shape[2], STATE), np.float32)
        for d, t, h, hu, z, r, c in reversed(keep):
            if t == (len(mask) - 1 if d == 0 else 0):
                dh = np.zeros_like(h)
            dh = (dh + d_both[t, :, d * STATE:(d + 1) * STATE]) * mask[t][:, None]
            dz, dc = dh * (h - c) * z * (1 - z), dh * (1 - z) * (1 - c * c)
            dr = dc * hu[:, 2 * STATE:] * r * (1 - r)
            dhu = np.concatenate((dz, dr, dc * r), axis=1)
            dx[d, t] = np.concatenate((dz, dr, dc), axis=1)
            g["state"][d] += h.T @ dhu
            dh = dh * z + dhu @ p["state"][d].T
        return g, dx


def _read(network: Network, texts: pa.Array):
    """Per slice of texts: places of its distinct words, of their runs, runs per word, each word's place, and counts."""
    for lower, starts, ends, hashes, counts in word_spans(texts):
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        spots, n = _spots(starts[first], ends[first])
        yield _at(network.words, distinct), _at(network.runs, _runs(lower)[spots]), n.astype(np.int32), back.astype(np.int32), counts


def _vectors(p: dict, word: np.ndarray, run: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Input vector of each distinct word."""
    x = p["word"][word]
    sums = np.zeros((len(run) + 1, WIDTH), np.float64)
    np.cumsum(p["run"][run], axis=0, out=sums[1:])
    ends = np.cumsum(n)
    return (x + (sums[ends] - sums[ends - n]) / np.maximum(n, 1)[:, None]).astype(np.float32)


def window_logits(network: Network, texts: pa.Array):
    """Per slice of texts: logits of all windows, their texts, and the number of texts."""
    p = network.p
    for word, run, n, back, counts in _read(network, texts):
        begin, text = _windows(counts)
        x = _vectors(p, word, run, n) @ p["input"] + p["bias"]
        x = np.concatenate((x, np.zeros((2, 1, 3 * STATE), np.float32)), axis=1)
        out = np.empty(len(begin), np.float32)
        back = np.append(back, len(word))
        for k in range(0, len(begin), 1024):
            place = begin[k:k + 1024] + np.arange(WINDOW)[:, None]
            inside = np.arange(WINDOW)[:, None] < counts[text[k:k + 1024]]
            out[k:k + 1024] = network.forward(x[:, back[np.where(inside, place, len(back) - 1)]], inside.astype(np.float32))
        out[counts[text] == 0] = -np.inf  # nothing in it can be toxic
        yield out, text, len(counts)


def score(network: Network, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic, by its highest window; 0 without words."""
    found = [np.empty(0, np.float64)]
    for logits, text, n in window_logits(network, texts):
        found.append(np.maximum.reduceat(logits, np.searchsorted(text, np.arange(n))).astype(np.float64))
    return 1 / (1 + np.exp(-np.concatenate(found)))


def _frequent(parts: list[np.ndarray], least: int) -> np.ndarray:
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    return values[counts >= least]


def fit(texts: list[str], toxic: np.ndarray, passes: int = 12, seed: int = 0) -> Network:
    """Train with Adam on one window of each document at a time."""
    words, runs = [np.empty(0, np.uint64)], [np.empty(0, np.uint32)]
    for text in texts:
        for lower, starts, ends, hashes, _ in word_spans(pa.array([text])):
            words.append(np.unique(hashes))
            runs.append(np.unique(_runs(lower)[_spots(starts, ends)[0]]))
    network = Network(_frequent(words, LEAST), _frequent(runs, LEAST), seed)
    if not len(texts) or toxic.min() == toxic.max():
        network.p["out"][:] = 0
        network.p["level"][:] = 4.0 if len(texts) and toxic[0] else -4.0
        return network
    p, order = network.p, np.random.default_rng(seed)
    read = [next(_read(network, pa.array([t])), None) for t in texts]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())).astype(np.float32)
    step, usable = 0, np.array([k for k, r in enumerate(read) if r is not None and r[4][0]])
    for turn in range(passes):
        if turn < 3:
            begins = np.array([order.integers(0, max(1, r[4][0] - WINDOW + 1)) if r else 0 for r in read])
        elif turn % 3 == 0 or turn == passes - 1:
            begins = np.zeros(len(texts), np.int64)
            groups = np.array_split(np.arange(len(texts)), -(-len(texts) // 200))
            for group in groups:
                done = group[0]
                for logits, text, n in window_logits(network, pa.array([texts[k] for k in group])):
                    counts = np.array([read[done + k][4][0] if read[done + k] else 0 for k in range(n)])
                    begin = _windows(counts)[0] - (np.cumsum(counts) - counts)[text]
                    best = np.lexsort((-logits, text))[np.searchsorted(text, np.arange(n))]
                    begins[done:done + n] = begin[best]
                    done += n
        for batch in np.array_split(order.permutation(usable), -(-len(usable) // 64)):
            own = [(read[k], read[k][3][begins[k]:begins[k] + WINDOW]) for k in batch]
            mask = np.array([np.arange(WINDOW) < len(b) for _, b in own], np.float32).T.copy()
            rows = np.concatenate([r[0][b] for r, b in own])
            upto = [np.cumsum(r[2]) for r, _ in own]
            run = np.concatenate([r[1][u[w] - r[2][w]:u[w]] for (r, b), u in zip(own, upto) for w in b])
            n = np.concatenate([r[2][b] for r, b in own])
            vectors = _vectors(p, rows, run, n)
            place = (np.cumsum(mask.T.ravel()).reshape(mask.T.shape).astype(np.int64).T - 1)
            x = (vectors @ p["input"] + p["bias"])[:, place] * mask[None, :, :, None]
            keep: list = []
            logits = network.forward(x, mask, keep)
            error = ((_sigmoid(logits) - toxic[batch]) * weight[batch] / len(batch)).astype(np.float32)
            g, dx = network.gradients(x, mask, error, keep)
            flat = np.stack([dx[d].transpose(1, 0, 2)[mask.T > 0] for d in (0, 1)])
            g["input"] = np.einsum("ni,dng->dig", vectors, flat)
            g["bias"] = flat.sum(axis=1, keepdims=True)
            dv = np.einsum("dng,dig->ni", flat, p["input"])
            g["word"], g["run"] = np.zeros_like(p["word"]), np.zeros_like(p["run"])
            np.add.at(g["word"], rows, dv)
            np.add.at(g["run"], run, np.repeat(dv / np.maximum(n, 1)[:, None], n, axis=0))
            g["word"][0] = g["run"][0] = 0
            step += 1
            for k, v in p.items():
                m, s = moments[k]
                m += 0.1 * (g[k] - m)
                s += 0.01 * (g[k] * g[k] - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return network


def fit_on(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> Network:
    """Fit on up to ``documents`` rows of each class, picked by a hash of the id.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic. Ids are picked first, so only
    the texts that are learned from leave their place.
    """
    known = docs.where("text is not null").select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id").distinct()
    texts, toxic = [], []
    for label in (0, 1):
        chosen = lowest_hashed(known.where(F.col("toxic") == label), "doc_id", documents).select("doc_id")
        found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text").where("text is not null")
        # An id may stand on several rows; the bound holds for those, too.
        found = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(documents).toArrow()
        texts += found.column("text").to_pylist()
        toxic += [label] * len(found)
    return fit(texts, np.array(toxic))


def score_texts(docs: DataFrame, network: Network, text_column: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to every row, from its whole text alone.

    A text without words, null or empty, has score 0. Columns of the two names are replaced; others,
    repeated rows and null ids are passed through.
    """
    docs = docs.drop("score", "predicted")

    def run(batches):
        for batch in batches:
            found = score(network, batch.column(text_column))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    more = StructType().add("score", "double").add("predicted", "integer")
    return docs.mapInArrow(run, StructType(docs.schema.fields + more.fields))


def _held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def learned(spark: SparkSession, root: str) -> Network:
    """The network fitted on labelled documents that aren't held out."""
    labels = table(spark, root, "labels").where(~_held_out()).select("doc_id", "toxic")
    return fit_on(table(spark, root, "documents").select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones.

    Documents whose id has a CRC-32 divisible by 5 are held out of learning.
    """
    docs = table(spark, root, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    return score_texts(docs, learned(spark, root)).select("doc_id", "held_out", "score", "predicted")
