"""Text quality by attention over the passages of a document.

A document is a bag of passages with one label for all. Every passage is
encoded; gated attention decides how much each counts; the weighted sum gives
the score. So a page of junk in a long document can weigh more than its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.sampling import labelled_sample
from snapmart.llm.text import Slice, slices, words_of

PASSAGE_WORDS = 64
PAIRS = 256  # hashed pairs of neighbouring bytes
LENGTHS = 16  # word lengths
FEATURES = PAIRS + LENGTHS + 2
HIDDEN, GATES = 24, 12
#: The classifier is fitted on at most so many labelled documents.
SAMPLE_ROWS = 4000
EPOCHS = 12


def passages(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and where each document's passages begin; every document has one at least."""
    words = words_of(part, lower=False)
    counts = np.diff(words.bounds)
    per_doc = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate(([0], np.cumsum(per_doc)))
    n = int(bounds[-1])
    doc_of_word = np.repeat(np.arange(len(counts)), counts)
    of_word = bounds[doc_of_word] + (np.arange(len(doc_of_word)) - words.bounds[doc_of_word]) // PASSAGE_WORDS
    lengths = words.end - words.start
    out = np.zeros((n, FEATURES), np.float32)
    if len(of_word):
        data = part.data.astype(np.int64)
        pair = ((data[:-1] * 31 + data[1:]) * 0x9E3779B1 >> 12) % PAIRS
        spans = np.diff(np.append(words.start, len(data)))
        spans[-1] = max(0, spans[-1] - 1)
        of_byte = np.repeat(of_word, spans)[: len(pair)]
        pair = pair[words.start[0] :][: len(of_byte)]
        pairs = np.bincount(of_byte[: len(pair)] * PAIRS + pair, minlength=n * PAIRS).reshape(n, PAIRS)
        long = np.bincount(of_word * LENGTHS + np.minimum(lengths, LENGTHS) - 1, minlength=n * LENGTHS).reshape(n, LENGTHS)
        again = np.zeros(len(of_word))
        again[1:] = words.hash[1:] == words.hash[:-1]
        size = np.bincount(of_word, minlength=n)
        some = np.maximum(1, size)[:, None]
        out[:, :PAIRS] = np.sqrt(pairs / np.maximum(1, pairs.sum(1, keepdims=True)))
        out[:, PAIRS : PAIRS + LENGTHS] = np.sqrt(long / some)
        out[:, -2] = np.bincount(of_word, again, n) / some[:, 0]
        out[:, -1] = size / PASSAGE_WORDS
    return out, bounds


class AttentionModel:
    """Gated attention over the passages of each document, fitted with Adam on the log loss."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shape = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "w": (GATES,), "c": (HIDDEN,), "d": (1,)}
        self.p = {k: (rng.normal(size=s) / s[0] ** 0.5 if len(s) > 1 else np.zeros(s)) for k, s in shape.items()}
        self.p["w"] = rng.normal(size=GATES) * 0.1
        self.p["c"] = rng.normal(size=HIDDEN) * 0.1

    def _forward(self, x: np.ndarray, bounds: np.ndarray):
        p, begin, sizes = self.p, bounds[:-1], np.diff(bounds)
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, begin), sizes))
        a = e / np.repeat(np.add.reduceat(e, begin), sizes)
        z = np.add.reduceat(a[:, None] * h, begin)
        return h, t, g, a, z, 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))

    def score(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._forward(x.astype(np.float64), bounds)[-1]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 5) -> AttentionModel:
        rng, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), 64):
                own = order[i : i + 64]
                bounds = np.concatenate(([0], np.cumsum([len(bags[k]) for k in own])))
                step += 1
                for k, grad in self._gradients(np.concatenate([bags[k] for k in own]).astype(np.float64), bounds, labels[own]).items():
                    m[k] = 0.9 * m[k] + 0.1 * grad
                    v[k] = 0.999 * v[k] + 0.001 * grad**2
                    self.p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(bounds)
        h, t, g, a, z, s = self._forward(x, bounds)
        out = (s - y) / len(y)
        dz = np.repeat(out[:, None] * p["c"], sizes, axis=0)
        da = (dz * h).sum(1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, bounds[:-1]), sizes))
        dt, dg = de[:, None] * p["w"] * g * (1 - t**2), de[:, None] * p["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - h**2)
        return {"W": x.T @ dh, "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ de, "c": z.T @ out, "d": out.sum(keepdims=True)}


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> AttentionModel | None:
    """Fit the classifier on up to ``rows`` documents of ``labels`` for which ``usable`` holds.

    Returns None if they do not show both labels.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch["text"]):
                x, bounds = passages(part)
                bags = [x[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                own = batch["label"].slice(part.first, len(bags))
                yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), own.cast(pa.int32())], ["bag", "label"])

    sample = labelled_sample(docs, labels, "quality", usable, rows).mapInArrow(run, "bag binary, label int").collect()
    sample.sort(key=lambda r: bytes(r.bag))  # the order in which tasks end must not matter
    y = np.array([r.label for r in sample], float)
    if len(set(y.tolist())) < 2:
        return None
    return AttentionModel().fit([np.frombuffer(r.bag, np.float32).reshape(-1, FEATURES) for r in sample], y)


def _scores(texts: pa.Array, model: AttentionModel | None) -> np.ndarray:
    scores = [np.empty(0)]
    for part in slices(texts):
        x, bounds = passages(part)
        scores.append(model.score(x, bounds) if model else np.ones(len(bounds) - 1))
    return np.concatenate(scores)


def score_quality(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1, higher for better: ``doc_id`` and ``score``.

    Null and empty texts are one passage without words. Without a model every
    score is 1, so nothing is rejected unjudged. Repeated rows are all scored.
    Only the two named columns are read.
    """

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], model))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def of_quality(docs: DataFrame, model: AttentionModel | None, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores ``least`` or more."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], model) >= least))

    return docs.mapInArrow(run, docs.schema)
