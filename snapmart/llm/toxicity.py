"""Toxicity by a convolutional network over the words of whole texts.

A word's embedding is the sum of one row from each of several tables, chosen by
different parts of its hash, so that two words rarely share all of it. Filters
of one to three words slide over the text, and the strongest answer of each
filter anywhere in the text decides. Scores are calibrated by language, which is
told from the function words of the text itself: 0.5 is each language's own
threshold. The network is fitted on a bounded sample, the thresholds are set on
all labelled documents that it was not fitted on.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.sampling import known_labels, labelled_sample
from snapmart.llm.text import IS_LETTER, Slice, slices, words_of

TABLES, TABLE_BITS, SIZE = 3, 17, 4
WIDTHS = (1, 2, 3)
FILTERS = 3  # of each width
#: The classifier is fitted on at most so many labelled documents.
SAMPLE_ROWS = 6000
EPOCHS = 6
#: To set thresholds, log odds are counted in steps of this size, up to LIMIT either way.
STEP, LIMIT = 1 / 128, 50
#: To each language's labelled documents, those of all languages are added with the weight of so many toxic ones.
SHARED = 10

# Frequent function words, which tell the language of a text.
FUNCTION_WORDS = {
    "en": "the of and to that is with for was this are",
    "de": "der die und den das von zu mit sich ist nicht",
    "fr": "le les des et dans une du qui est pour pas",
    "es": "el los las que una por con para del y se",
}


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words_of(Slice(0, data, np.array([0, len(data)])), within=IS_LETTER).hash


_KNOWN = [np.sort(_hashes(words)) for words in FUNCTION_WORDS.values()]


def _digest(hashes: np.ndarray) -> bytes:
    """Stands for a text's words."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=8).digest()


def _rows_of(hashes: np.ndarray) -> list[np.ndarray]:
    """The row of each word in each of the embedding tables."""
    mask = np.uint64((1 << TABLE_BITS) - 1)
    return [((hashes >> np.uint64(t * TABLE_BITS)) & mask).astype(np.int32) for t in range(TABLES)]


def languages(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the language with most function words in each text; the number of languages if there are none."""
    counts = []
    for known in _KNOWN:
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        counts.append(np.diff(np.concatenate(([0], np.cumsum(known[at] == hashes)))[bounds]))
    counts = np.array(counts)
    return np.where(counts.max(0) > 0, counts.argmax(0), len(_KNOWN))


class WordFilters:
    """Embeddings, filters and weights; ``answers`` holds what each table row adds to each filter."""

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(size=(TABLES, 1 << TABLE_BITS, SIZE)).astype(np.float32) * 0.01
        self.filters = [rng.normal(size=(w, SIZE, FILTERS)).astype(np.float32) * 0.3 for w in WIDTHS]
        for f in self.filters:
            f[0, 0] = 1 + 0.1 * rng.random(FILTERS)
        self.weights, self.bias = np.full(len(WIDTHS) * FILTERS, 0.3), -2.0
        self.thresholds = np.zeros(len(_KNOWN) + 1)
        self.fitted_on: frozenset[bytes] = frozenset()

    def _embed(self, rows: list[np.ndarray]) -> np.ndarray:
        return sum(t[r] for t, r in zip(self.tables, rows, strict=True))

    def _pooled(self, x: np.ndarray, bounds: np.ndarray, where: bool = False):
        """Each text's strongest answer of each filter, at least 0, and its position if ``where``."""
        sizes, n = np.diff(bounds), len(x)
        some = np.flatnonzero(sizes)
        out = np.zeros((len(sizes), len(WIDTHS) * FILTERS))
        at = np.zeros(out.shape, np.int64)
        for k, (width, f) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            answer = x @ f[0]
            for j in range(1, width):
                answer[: n - j] += x[j:] @ f[j]
            if width > 1:  # near a text's end the filter would reach into the next
                for j in range(1, width):
                    answer[np.maximum(bounds[1:] - j, bounds[:-1])[some]] = 0
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            if len(some):
                out[some, part] = np.maximum(0, np.maximum.reduceat(answer, bounds[:-1][some]))
            if where:
                for i in some:
                    at[i, part] = bounds[i] + answer[bounds[i] : bounds[i + 1]].argmax(0)
        return (out, at) if where else out

    def logits(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._pooled(self._embed(_rows_of(hashes)), bounds) @ self.weights + self.bias

    def score(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        above = self.logits(hashes, bounds) - self.thresholds[languages(hashes, bounds)]
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.3, seed: int = 1) -> WordFilters:
        """Fit on most of the texts; the rest is left to set the thresholds on, see :meth:`calibrate`."""
        rng = np.random.default_rng(seed)
        held = rng.random(len(texts)) < 0.2
        train = np.flatnonzero(~held)
        self._start_from_odds([texts[i] for i in train], labels[train])
        for epoch in range(epochs):
            order = rng.permutation(train)
            for own in np.split(order, range(32, len(order), 32)):
                self._step([texts[i] for i in own], labels[own], rate / (1 + epoch))
        self.fitted_on = frozenset(_digest(texts[i]) for i in train)
        return self

    def _start_from_odds(self, texts: list[np.ndarray], y: np.ndarray) -> None:
        """The first coordinate starts as the log odds of the texts that have a word in this row."""
        share = y.mean()
        for table, shift in zip(self.tables, range(TABLES), strict=True):
            counts = np.zeros((2, 1 << TABLE_BITS))
            for text, label in zip(texts, y, strict=True):
                counts[int(label), np.unique(_rows_of(text)[shift])] += 1
            odds = (counts[1] + 3 * share) / (counts[0] + 3 * (1 - share)) * (1 - share) / share
            table[:, 0] = np.log(odds) / TABLES

    def _step(self, texts: list[np.ndarray], y: np.ndarray, rate: float) -> None:
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        rows = _rows_of(np.concatenate(texts))
        x = self._embed(rows)
        pooled, at = self._pooled(x, bounds, where=True)
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -50, 50))) - y) / len(y)
        down = error[:, None] * self.weights * (pooled > 0)
        for k, width in enumerate(WIDTHS):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(width):
                place = np.minimum(at[:, part] + j, len(x) - 1)
                change = down[:, part, None] * self.filters[k][j].T
                self.filters[k][j] -= rate * np.einsum("if,ifs->sf", down[:, part], x[place])
                for table, r in zip(self.tables, rows, strict=True):
                    np.subtract.at(table, r[place], rate * change)
        self.weights -= rate * (pooled.T @ error)
        self.bias -= rate * error.sum()

    def calibrate(self, language: np.ndarray, level: np.ndarray, label: np.ndarray, n: np.ndarray) -> None:
        """For each language the threshold with fewest errors, in the middle of its range.

        ``n`` documents have this language, label and log odds of ``level``
        steps. The fewer labels a language has, the more the documents of the
        others decide.
        """
        shared = SHARED / max(SHARED, n[label == 1].sum())
        for k in range(len(self.thresholds)):
            self.thresholds[k] = _threshold(level, label, n * ((language == k) + shared))


def _threshold(level: np.ndarray, label: np.ndarray, n: np.ndarray) -> float:
    if len(set(label.tolist())) < 2:
        return 0.0
    levels, at = np.unique(level, return_inverse=True)
    clean, toxic = (np.bincount(at, n * (label == y), len(levels)) for y in (0, 1))
    wrong = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
    ends = np.concatenate(([levels[0] - 1 / STEP], levels, [levels[-1] + 1 / STEP]))
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12 * n.sum())
    return float((ends[best[0]] + ends[best[-1] + 1]) / 2 * STEP)


def _calibrate(model: WordFilters, docs: DataFrame, labels: DataFrame, usable: Column) -> None:
    """Set the thresholds on all labelled documents whose words the model was not fitted on.

    Texts are scored where they are read, and only their scores meet the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch["text"]):
                words = words_of(part, within=IS_LETTER)
                texts = zip(words.bounds, words.bounds[1:], strict=False)
                new = pa.array([_digest(words.hash[a:b]) not in shared.value.fitted_on for a, b in texts], pa.bool_())
                odds = np.clip(shared.value.logits(words.hash, words.bounds), -LIMIT, LIMIT)
                columns = [
                    batch["doc_id"].slice(part.first, len(new)),
                    pa.array(languages(words.hash, words.bounds).astype(np.int32)),
                    pa.array(np.round(odds / STEP).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "language", "level"]).filter(new)

    rows = docs.where(usable).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, language int, level int")
    counts = scored.join(known_labels(labels, "toxic", usable), "doc_id").groupBy("language", "level", "label").count().collect()
    shared.unpersist()
    model.calibrate(*np.array([tuple(r) for r in counts], np.int64).reshape(-1, 4).T)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> WordFilters | None:
    """Fit the classifier on up to ``rows`` documents of ``labels`` for which ``usable`` holds.

    The thresholds are set on all others of them, however many there are. Returns None if they do not show both labels.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch["text"]):
                words = words_of(part, within=IS_LETTER)
                texts = [words.hash[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
                own = batch["label"].slice(part.first, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), own.cast(pa.int32())], ["words", "label"])

    sample = labelled_sample(docs, labels, "toxic", usable, rows).mapInArrow(run, "words binary, label int").distinct().collect()
    sample.sort(key=lambda r: (bytes(r.words), r.label))  # the order in which tasks end must not matter
    y = np.array([r.label for r in sample], float)
    if len(set(y.tolist())) < 2:
        return None
    model = WordFilters().fit([np.frombuffer(r.words, np.uint64) for r in sample], y)
    _calibrate(model, docs, labels, usable)
    return model


def score_toxicity(docs: DataFrame, model: WordFilters | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1, higher for more toxic: ``doc_id`` and ``score``.

    Null and empty texts have no words and score by the bias alone. Without a
    model every score is 0. Repeated rows are all scored. Only the two named
    columns are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = [np.empty(0)]
            for part in slices(batch["text"]):
                words = words_of(part, within=IS_LETTER)
                scores.append(shared.value.score(words.hash, words.bounds) if shared.value else np.zeros(len(words.bounds) - 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")
