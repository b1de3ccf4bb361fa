"""Rate documents by their passages: attention-based multiple-instance learning.

Labels exist for documents only.  Each passage is encoded by its characters
and repetitions, gated attention weighs the passages, and a document's score
comes from the weighted mean of their encodings, so a long text can be judged
by the few passages that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import free_name, mixed, split_words, text_bytes, text_slices

PASSAGE_WORDS = 100
TRAINING_TEXTS = 10_000
MOST_PASSAGES = 500
"""Longer texts are scored, but teach nothing."""

HIDDEN, ATTENTION = 24, 16

_SYMBOLS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
BYTE_CLASSES = np.zeros(256, np.int64)
for _k, _chars in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), range(0x80, 0x100), [0x20],
                             [0x0A], *([c] for c in _SYMBOLS)]):
    BYTE_CLASSES[list(_chars)] = _k + 1
N_CLASSES = int(BYTE_CLASSES.max()) + 1
N_FEATURES = N_CLASSES + 3


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features of every passage, first passage of each text and the end).

    A passage is 100 words, the last one of a text fewer.  Features are the
    square roots of the shares of character classes, the share of different
    words, and the passage's length in words and word length.  A text without
    words is one passage of zeros.
    """
    words, raw = split_words(texts), text_bytes(texts)[1]
    number = np.diff(words.bounds)
    passages = np.maximum(1, -(-number // PASSAGE_WORDS))
    bounds = np.concatenate(([0], np.cumsum(passages)))
    out = np.zeros((bounds[-1], N_FEATURES))
    if len(words.start):
        own = np.arange(len(words.start)) - np.repeat(words.bounds[:-1], number)
        passage = np.repeat(bounds[:-1], number) + own // PASSAGE_WORDS
        first = np.flatnonzero(own % PASSAGE_WORDS == 0)
        used, last = passage[first], np.append(first[1:], len(passage)) - 1
        spans = words.stop[last] - words.start[first]
        at = np.arange(spans.sum()) + np.repeat(words.start[first] - np.cumsum(spans) + spans, spans)
        cells = np.repeat(used, spans) * N_CLASSES + BYTE_CLASSES[raw[at]]
        shares = np.bincount(cells, minlength=len(out) * N_CLASSES).reshape(len(out), N_CLASSES)
        out[:, :N_CLASSES] = np.sqrt(shares / np.maximum(1, shares.sum(1, keepdims=True)))
        codes = words.codes() ^ mixed(passage.astype(np.uint64) + np.uint64(1))
        order = np.argsort(codes)
        new = np.append(True, codes[order][1:] != codes[order][:-1])
        counts = np.bincount(passage, minlength=len(out))
        out[:, -3] = np.bincount(passage[order[new]], minlength=len(out)) / np.maximum(1, counts)
        out[:, -2] = np.log1p(counts) / 5
        out[used, -1] = spans / counts[used] / 10
    return out, bounds


class Network:
    """Passage encoder, gated attention and classifier; ``weights`` holds their matrices."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES + 1, HIDDEN), "tanh": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
                  "attend": (ATTENTION,), "classify": (HIDDEN,), "bias": (1,)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, bounds[:-1], np.diff(bounds)
        h = np.tanh(x @ w["encode"][:-1] + w["encode"][-1])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        s = (t * g) @ w["attend"]
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z,
                "p": 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["bias"][0], -30, 30)))}

    def slopes(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w, f, starts, sizes = self.weights, self.forward(x, bounds), bounds[:-1], np.diff(bounds)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        out = (f["p"] - y) / len(y)
        to_z = np.repeat(out[:, None] * w["classify"], sizes, axis=0)
        to_a = (to_z * h).sum(1)
        to_s = a * (to_a - np.repeat(np.add.reduceat(a * to_a, starts), sizes))
        to_t = to_s[:, None] * w["attend"] * g * (1 - t * t)
        to_g = to_s[:, None] * w["attend"] * t * g * (1 - g)
        to_h = (a[:, None] * to_z + to_t @ w["tanh"].T + to_g @ w["gate"].T) * (1 - h * h)
        return {"encode": np.vstack((x.T @ to_h, to_h.sum(0))), "tanh": h.T @ to_t, "gate": h.T @ to_g,
                "attend": (t * g).T @ to_s, "classify": f["z"].T @ out, "bias": out.sum(keepdims=True)}

    def learn(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.02) -> None:
        """Adam over all documents at once."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for i in range(1, rounds + 1):
            for k, slope in self.slopes(x, bounds, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** i)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** i)) + 1e-8)


def train(labelled: DataFrame, text: str = "text", label: str = "quality",
          most_texts: int = TRAINING_TEXTS) -> Network:
    """Learn from about ``most_texts`` labelled rows, whole texts, picked by hash.

    ``label`` is 1 or 0; rows where it is NULL teach nothing.  Executors
    encode the passages; only these few numbers reach the driver.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"),
                                                          F.col(text).alias("text"))
    share = min(1.0, most_texts / max(1, rows.count()))
    rows = rows.where(F.xxhash64("text") <= int(share * (1 << 64)) - (1 << 63) - 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                x, bounds = passage_features(part)
                encoded = [x[a:b].astype(np.float32).tobytes() if b - a <= MOST_PASSAGES else None
                           for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(encoded, pa.binary())], names=["label", "x"])

    seen = rows.mapInArrow(encode, "label double, x binary").where("x is not null").orderBy(F.xxhash64("x")).toPandas()
    network = Network()
    if len(seen):
        bags = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in seen["x"]]
        bounds = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
        network.learn(np.concatenate(bags).astype(float), bounds, seen["label"].to_numpy())
    return network


def score(docs: DataFrame, network: Network, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the chance of label 1 for each text, and that column's name; NULL texts are empty."""
    name, column = free_name(docs.columns, "quality_score"), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(column)):
                chance = network.forward(*passage_features(part))["p"]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(part)).columns, pa.array(chance)],
                                                 names=[*batch.schema.names, name])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(name)).schema), name
