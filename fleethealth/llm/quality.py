"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
encoded, a gated attention layer learns from the documents' labels how much each
passage counts, and the weighted mean of the passages is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import full_sequences, sequence_hashes, string_bytes, word_hashes

PASSAGE_BYTES = 1024
#: One class for each printable ASCII character that is no letter or digit, and for small and
#: capital letters, digits, line ends, other control characters and non-ASCII bytes.
OTHERS = 6
HIDDEN = 24


def byte_classes() -> np.ndarray:
    signs = [b for b in range(32, 127) if not chr(b).isalnum()]
    classes = np.full(256, 4, np.int64)
    classes[97:123], classes[65:91], classes[48:58], classes[10], classes[128:] = 0, 1, 2, 3, 5
    classes[signs] = OTHERS + np.arange(len(signs))
    return classes


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each row's passages start; an empty text has one.

    Features are the square roots of the shares of byte classes, the passage's
    length, and what share of the text's five-word sequences repeat earlier ones.
    """
    data, offsets = string_bytes(texts)
    classes, sizes = byte_classes(), np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    starts = np.concatenate([[0], np.cumsum(counts)])
    kinds = int(classes.max()) + 1
    passage = np.repeat(starts[:-1] - 0, sizes) + (np.arange(len(data)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    table = np.bincount(passage * kinds + classes[data], minlength=starts[-1] * kinds).reshape(-1, kinds)
    length = table.sum(1, keepdims=True)
    words, marks = word_hashes(texts, lower=True)
    places = full_sequences(marks, 5)
    n = np.maximum(np.diff(marks) - 4, 0)
    rows = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    distinct = np.unique(sequence_hashes(words, 5)[places] >> np.uint64(24) | rows << np.uint64(40)) >> np.uint64(40)
    repeated = 1 - np.bincount(distinct.astype(np.int64), minlength=len(n)) / np.maximum(n, 1)
    repeated = np.repeat(np.where(n > 0, repeated, 0), counts)[:, None]
    return np.hstack([np.sqrt(table / np.maximum(length, 1)), np.log1p(length) / 7, repeated]).astype(np.float32), starts


class PassageAttention:
    """Encoder, gated attention and scorer, trained together by gradient descent."""

    def __init__(self, features: int, seed: int = 1):
        random = np.random.default_rng(seed)
        near = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.mean, self.spread = np.zeros(features, np.float32), np.ones(features, np.float32)
        self.weights = {"encode": near(features, HIDDEN), "shift": np.zeros(HIDDEN, np.float32), "content": near(HIDDEN, HIDDEN),
                        "gate": near(HIDDEN, HIDDEN), "attend": near(HIDDEN), "score": near(HIDDEN), "base": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, bags = self.weights, np.diff(starts)
        x = (x - self.mean) / self.spread
        h = np.maximum(x @ w["encode"] + w["shift"], 0)
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-np.clip(h @ w["gate"], -30, 30)))
        energy = (content * gate) @ w["attend"]
        share = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts[:-1]), bags))
        share /= np.repeat(np.add.reduceat(share, starts[:-1]), bags)
        pooled = np.add.reduceat(share[:, None] * h, starts[:-1])
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "pooled": pooled,
                "score": 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["base"], -30, 30)))}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, bags = self.weights, np.diff(starts)
        error = (f["score"] - labels) / len(labels)
        pooled = np.repeat(error, bags)[:, None] * w["score"]
        own = (pooled * f["h"]).sum(1)
        energy = f["share"] * (own - np.repeat(np.add.reduceat(f["share"] * own, starts[:-1]), bags))
        both = energy[:, None] * w["attend"]
        content, gate = both * f["gate"] * (1 - f["content"] ** 2), both * f["content"] * f["gate"] * (1 - f["gate"])
        h = (f["share"][:, None] * pooled + content @ w["content"].T + gate @ w["gate"].T) * (f["h"] > 0)
        return {"encode": f["x"].T @ h, "shift": h.sum(0), "content": f["h"].T @ content, "gate": f["h"].T @ gate,
                "attend": (f["content"] * f["gate"]).T @ energy, "score": f["pooled"].T @ error, "base": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 3000, bags: int = 256, rate: float = 3e-3) -> None:
        """Adam over random documents, with a rate that falls to zero."""
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        random, first, second = np.random.default_rng(2), {}, {}
        for step in range(1, steps + 1):
            some = random.integers(0, len(labels), bags)
            sizes = starts[some + 1] - starts[some]
            own = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.arange(own[-1]) + np.repeat(starts[some] - own[:-1], sizes)
            found = self.gradients(self.forward(x[rows], own), own, labels[some])
            for name, g in found.items():
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.999 * second.get(name, 0) + 0.001 * g * g
                move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                self.weights[name] = (self.weights[name] - rate * (1 - step / steps) * move).astype(np.float32)


def encoded_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passage features of labelled (text, label) rows, as one list for each row."""
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            x, starts = passages(part.column(0))
            lists = pa.ListArray.from_arrays(pa.array((starts * x.shape[1]).astype(np.int32)), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(1), lists], ["label", "features"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> PassageAttention:
    """Train on about ``sample`` labelled documents, chosen by a hash of their id.

    The sample bounds what the driver gets, whatever the corpus. Rows without a
    text, id or label teach nothing, and without any the model scores all alike.
    """
    known = labels.select(F.col(key).alias("label_id"), F.col(label).cast("float").alias("label")).where("label is not null")
    share = min(1.0, sample / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.join(known, F.col(key) == F.col("label_id")).select(F.col(text).alias("text"), "label").where("text is not null")
    found = rows.mapInArrow(encoded_bags, "label float, features array<float>").toArrow().combine_chunks()
    features = passages(pa.array([""]))[0].shape[1]
    model = PassageAttention(features)
    if len(found):
        order = np.argsort([zlib.crc32(r.tobytes()) for r in (np.asarray(f.values)[:features] for f in found["features"])], kind="stable")
        bags = [np.asarray(found["features"][int(i)].values, np.float32).reshape(-1, features) for i in order]
        starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
        model.fit(np.concatenate(bags), starts, found["label"].to_numpy()[order])
    return model


def score_quality(docs: DataFrame, model: PassageAttention, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row's whole text.

    A null text is scored like an empty one, which is a single passage without
    content. Repeated rows each get the same score. Only the text is looked at;
    other columns aren't read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = model.forward(*passages(part.column(1)))["score"]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.astype(np.float64))], ["doc_id", "score"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, "doc_id long, score double")
