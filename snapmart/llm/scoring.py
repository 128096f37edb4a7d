"""Language-model scores of whole texts, from statistics of the entire corpus.

Every distinct word goes once from each batch of texts to its hash bucket, with
its counts. The buckets form the vocabulary and give every word a class: the most
frequent words have one each, rare and new words share one, all others go by their
last letters. The model of :mod:`snapmart.llm.mixing` then predicts each word's class
from the words before it. Within its class, a word has its share of the corpus;
a rare or new one is spelled, by a second such model trained on the vocabulary.

Chunks of texts ask the buckets for their words' classes and scores. Each distinct
word is spelled once, however often it occurs, and a text's classes, a byte for each
word, are all that the first model reads.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.chunks import by_bucket, chunk_count, in_chunks, in_order, table_of
from snapmart.llm.mixing import (
    END,
    FREQUENT,
    FREQUENT_WORDS,
    PREDICTORS,
    SLOTS,
    Code,
    Mixer,
    class_contexts,
    continuation,
    count_outcomes,
    letter_contexts,
    symbols,
)
from snapmart.llm.text import LOWER, slices, words_of
from snapmart.session import Staged

END_HASH = np.uint64(0)  # stands for a text's end among the word hashes
#: Of the training documents, one in so many fits the mixing, the others the predictors.
MIXING_SHARE = 8
#: The class of words that training has once or never; the most frequent words follow from FREQUENT on.
RARE, BY_ENDING = 0, FREQUENT + FREQUENT_WORDS
WORDS_AT_ONCE = 1 << 15
CLASSES_AT_ONCE = 1 << 17
BLOCK_SLOTS = 1 << 15

WORDS = pa.schema(
    [("bucket", pa.int32()), ("hashes", pa.binary()), ("lengths", pa.binary()), ("letters", pa.binary()), ("counts", pa.binary()), ("mixing", pa.binary())]
)
WORDS_SQL = "bucket int, hashes binary, lengths binary, letters binary, counts binary, mixing binary"


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of the given words, back to back."""
    begin = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - begin, lengths) + np.arange(int(lengths.sum()))]


def _send_words(n: int):
    """Distinct words of a batch; ``use`` is 0 for held-out texts, 1 for counting, 2 for mixing."""

    def run(batches):
        for batch in batches:
            hashes, texts, lengths, times = [], [], [], []
            use = batch["use"].to_numpy()
            for part in slices(batch["text"]):
                words = words_of(part)
                own = np.repeat(use[part.first :][: len(words.bounds) - 1], np.diff(words.bounds))
                found, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
                size = (words.end - words.start)[first]
                hashes.append(found)
                texts.append(LOWER[_cut(part.data, words.start[first], size)])
                lengths.append(size)
                times.append(np.bincount(number * 3 + own, minlength=3 * len(found)).reshape(-1, 3))
            hashes.append(np.array([END_HASH]))
            lengths.append(np.zeros(1, np.int64))
            times.append(np.bincount(use, minlength=3)[None])
            yield from _merged(hashes, texts, lengths, times, lambda h: h % np.uint64(n), n).to_batches()

    return run


def _merged(hashes, texts, lengths, times, bucket_of, n: int) -> pa.Table:
    """One packed row per bucket, with each word once."""
    hashes, lengths, times = np.concatenate(hashes), np.concatenate(lengths), np.concatenate(times)
    data, starts = np.concatenate([np.empty(0, np.uint8), *texts]), np.cumsum(lengths) - lengths
    found, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    counts, mixing = (np.bincount(number, times[:, k], len(found)).astype(np.uint64) for k in (1, 2))
    rows = []
    for b, i in by_bucket(bucket_of(found), n):
        size = lengths[first[i]]
        letters = _cut(data, starts[first[i]], size)
        rows.append((b, found[i].tobytes(), size.astype(np.uint32).tobytes(), letters.tobytes(), counts[i].tobytes(), mixing[i].tobytes()))
    return table_of(rows, WORDS)


def _arrays(row: dict) -> tuple[np.ndarray, ...]:
    kinds = {"hashes": np.uint64, "lengths": np.uint32, "letters": np.uint8, "counts": np.uint64, "mixing": np.uint64}
    hashes, lengths, letters, counts, mixing = (np.frombuffer(row[c], k) for c, k in kinds.items())
    return hashes, lengths.astype(np.int64), letters, counts, mixing


def _merge_bucket(table: pa.Table) -> pa.Table:
    bucket = table["bucket"][0].as_py()
    rows = [_arrays(r) for r in table.to_pylist()]
    hashes, lengths, letters, counts, mixing = (list(x) for x in zip(*rows, strict=True))
    times = [np.stack([np.zeros(len(c), np.uint64), c, m], axis=1) for c, m in zip(counts, mixing, strict=True)]
    return _merged(hashes, letters, lengths, times, lambda h: np.full(len(h), bucket), bucket + 1)


def _some_words(batches, use: str = "score"):
    """Coded words of the vocabulary, a bounded number at a time.

    To ``count``, the words of the counting texts; to ``mix``, those that only
    the mixing texts have, since the model is for words that are rare or new;
    to ``score``, all.
    """
    for batch in batches:
        for row in batch.to_pylist():
            _, lengths, letters, counts, mixing = _arrays(row)
            keep = {"count": counts > 0, "mix": (mixing > 0) & (counts == 0), "score": np.ones(len(counts), bool)}[use]
            starts, lengths = (np.cumsum(lengths) - lengths)[keep], lengths[keep]
            for i in range(0, len(lengths), WORDS_AT_ONCE):
                own = lengths[i : i + WORDS_AT_ONCE]
                yield symbols(_cut(letters, starts[i : i + WORDS_AT_ONCE], own), own)


def _byte_counts(batches):
    total = np.zeros(256)
    for data, _ in _some_words(batches, "count"):
        total += np.bincount(data, minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])


def _outcome_counts(code: Code, read: Callable):
    def run(batches):
        total, any_data = np.zeros((PREDICTORS, SLOTS, 2), np.float32), False
        for sequences in read(batches):
            count_outcomes(code, total, *sequences)
            any_data = True
        if any_data:
            blocks = total.reshape(-1, BLOCK_SLOTS * 2)
            packed = [zstandard.compress(b.tobytes(), 1) for b in blocks]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array(packed, pa.binary())], ["block", "n"])

    return run


def _add_blocks(table: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK_SLOTS * 2, np.float32)
    for block in table["n"]:
        total += np.frombuffer(zstandard.decompress(block.as_py()), np.float32)
    return pa.table({"block": table["block"][:1], "n": pa.array([zstandard.compress(total.tobytes(), 1)], pa.binary())})


def train(code: Code, counted: DataFrame, count: Callable, mixed: DataFrame, mix: Callable) -> Mixer:
    """Fit the predictors on all that ``count`` reads from ``counted``, and then the mixing on the other table.

    What reaches the driver has a fixed size.
    """
    total = np.zeros((PREDICTORS * SLOTS // BLOCK_SLOTS, BLOCK_SLOTS * 2), np.float32)
    blocks = counted.mapInArrow(_outcome_counts(code, count), "block long, n binary")
    for r in blocks.groupBy("block").applyInArrow(_add_blocks, "block long, n binary").toLocalIterator():
        total[r.block] = np.frombuffer(zstandard.decompress(bytes(r.n)), np.float32)
    model = Mixer(code, total.reshape(PREDICTORS, SLOTS, 2))
    shared = counted.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        own = Mixer.__new__(Mixer)
        own.__dict__ |= shared.value.__dict__ | {k: getattr(shared.value, k).copy() for k in ("weights", "outcomes", "pace")}
        for sequences in mix(batches):
            own.learn(*sequences)
        n = own.outcomes.sum()
        if n:
            values = np.concatenate([own.weights.ravel() * n, own.outcomes.ravel(), [n]])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["i", "x"])

    found = sorted(tuple(r) for r in mixed.mapInArrow(learn, "i long, x double").groupBy("i").agg(F.sum("x")).collect())
    shared.unpersist()
    if found:  # the tasks' weights count by the decisions that they have seen
        values = np.array([x for _, x in found])
        model.weights = (values[: model.weights.size] / values[-1]).reshape(model.weights.shape).astype(np.float32)
        model.outcomes = values[model.weights.size : -1].reshape(model.outcomes.shape)
    model.finish()
    return model


def train_spelling(vocabulary: DataFrame) -> Mixer:
    """Fit the model of words' letters on the whole vocabulary."""
    counts = np.zeros(256)
    for r in vocabulary.mapInArrow(_byte_counts, "byte long, n double").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[r.byte] = r.n
    count, mix = (partial(_some_words, use=use) for use in ("count", "mix"))
    return train(Code(counts, letter_contexts), vocabulary, count, vocabulary, mix)


def _frequent_words(vocabulary: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, rising."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes, _, _, counts, mixing = _arrays(row)
                n = np.where(hashes == END_HASH, 0, counts + mixing).astype(np.int64)
                top = np.lexsort((hashes, -n))[:FREQUENT_WORDS]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[top].view(np.int64)), pa.array(n[top])], ["hash", "n"])

    found = vocabulary.mapInArrow(run, "hash long, n long").where("n > 0").orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS)
    return np.sort(np.array([r.hash for r in found.collect()], np.int64).view(np.uint64))


def _classes(row: dict, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class and the count of each word of a bucket."""
    hashes, lengths, letters, counts, mixing = _arrays(row)
    counts, ends = (counts + mixing).astype(np.int64), np.cumsum(lengths)
    padded = np.concatenate((np.zeros(2, np.int64), letters))
    ending = padded[ends + 1] * 256 + np.where(lengths > 1, padded[ends], 0)
    found = BY_ENDING + ending * 40503 % 65521 % (256 - BY_ENDING)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        found = np.where(frequent[at] == hashes, FREQUENT + at, found)
    return np.where(lengths == 0, END, np.where(counts < 2, RARE, found)).astype(np.uint8), counts


def _class_totals(vocabulary: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """For each class, its tokens in training, and its words that occur there at all, once and twice."""

    def run(batches):
        total = np.zeros((256, 4))
        for batch in batches:
            for kind, n in (_classes(row, frequent) for row in batch.to_pylist()):
                total += np.stack([np.bincount(kind, x, 256) for x in (n, n > 0, n == 1, n == 2)], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), *(pa.array(x) for x in total.T.copy())], ["class", *names])

    names, total = ["tokens", "types", "once", "twice"], np.zeros((256, 4))
    found = vocabulary.mapInArrow(run, "class long, " + ", ".join(f"{k} double" for k in names))
    for r in found.groupBy("class").agg(*[F.sum(k) for k in names]).collect():
        total[r[0]] = r[1:]
    return total


ASKED_SQL = "bucket int, chunk int, hashes binary"
ASKED = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("hashes", pa.binary())])
TOLD_SQL = "chunk int, hashes binary, counts binary, scores binary, classes binary"
TOLD = pa.schema([("chunk", pa.int32()), *((c, pa.binary()) for c in ("hashes", "counts", "scores", "classes"))])
CODED_SQL = "doc_id long, n_bytes long, n_tokens long, n_known long, log_counts double, within double, classes binary"
CODED = pa.schema(
    [
        *((c, pa.int64()) for c in ("doc_id", "n_bytes", "n_tokens", "n_known")),
        ("log_counts", pa.float64()),
        ("within", pa.float64()),
        ("classes", pa.binary()),
    ]
)


def _ask(n: int):
    def run(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        found = [np.array([END_HASH]), *(np.unique(words_of(p).hash) for p in slices(table["text"]))]
        hashes = np.unique(np.concatenate(found))
        return table_of([(b, chunk, hashes[i].tobytes()) for b, i in by_bucket(hashes % np.uint64(n), n)], ASKED)

    return run


def _within_class(spelled: np.ndarray, kind: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """log10 of each word's probability, given its class.

    A word of the rare class is either one that training has once or a new one.
    Words seen twice tell how often the former come up again.
    """
    _, _, once, twice = totals.sum(0)
    again = 2 * twice / (2 * twice + once + 1)
    rare = np.where(counts == 1, again / max(once, 1), 0) + (1 - again) * 10.0 ** np.maximum(spelled, -290)
    share = np.maximum(counts, 1) / np.maximum(totals[kind, 0], 1)
    return np.log10(np.where(kind == RARE, rare, share))


def _tell(shared, frequent: np.ndarray, totals: np.ndarray):
    def run(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not len(asked):
            return table_of([], TOLD)
        row = known.to_pylist()[0]
        hashes, (kind, counts), rows = np.frombuffer(row["hashes"], np.uint64), _classes(row, frequent), []
        spelled = np.concatenate([shared.value.score(data, begins) for data, begins in _some_words(known.to_batches())])
        scores = _within_class(spelled, kind, counts, totals).astype(np.float32)
        for chunk, wanted in zip(asked["chunk"].to_pylist(), asked["hashes"].to_pylist(), strict=True):
            at = np.searchsorted(hashes, np.frombuffer(wanted, np.uint64))
            rows.append((chunk, wanted, counts[at].tobytes(), scores[at].tobytes(), kind[at].tobytes()))
        return table_of(rows, TOLD)

    return run


def _code(texts: pa.Table, told: pa.Table) -> pa.Table:
    """Each text's words as a byte for the class of each, with what is known of them apart from their order."""
    texts = in_order(texts)
    hashes, counts, scores, kinds = (
        np.concatenate([np.frombuffer(v.as_py(), kind) for v in told[c]])
        for c, kind in (("hashes", np.uint64), ("counts", np.int64), ("scores", np.float32), ("classes", np.uint8))
    )
    order = np.argsort(hashes)
    hashes, counts, scores, kinds = hashes[order], counts[order], scores[order].astype(float), kinds[order]
    logs, end, columns, classes = np.log10(counts + 1.0), int(np.searchsorted(hashes, END_HASH)), [], []
    for part in slices(texts["text"]):
        words = words_of(part)
        at = np.searchsorted(hashes, words.hash)
        sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[words.bounds]) for x in (counts[at] > 0, logs[at], scores[at])]
        n = np.diff(words.bounds) + 1
        columns.append([np.diff(part.offsets), n, sums[0] + (counts[end] > 0), sums[1] + logs[end], sums[2] + scores[end]])
        own = kinds[at].tobytes()
        classes += [own[a:b] + bytes([END]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    return pa.table([texts["doc_id"], *(np.concatenate(c) for c in zip(*columns, strict=True)), pa.array(classes, pa.binary())], schema=CODED)


def _some_classes(batches, at_once: int = CLASSES_AT_ONCE):
    """Coded texts, a bounded number of words at a time: classes, where each sequence begins, and how much of it is only context.

    A very long text is cut, and each part begins with as much of the one before as its predictions need.
    """
    for _, *sequences in _with_rows(batches, at_once):
        yield sequences


def _with_rows(batches, at_once: int):
    """As :func:`_some_classes`, with each sequence's row in its batch."""
    for batch in batches:
        parts, size = [], 0
        for row, text in enumerate(batch["classes"].to_pylist()):
            text, before = np.frombuffer(text, np.uint8), np.empty(0, np.uint8)
            for i in range(0, len(text), at_once):
                part = text[i : i + at_once]
                if size + len(part) > at_once:
                    yield _joined(parts)
                    parts, size = [], 0
                parts.append((row, np.concatenate([before, part]), len(before)))
                size += len(part)
                before = continuation(parts[-1][1])
        if parts:
            yield _joined(parts)


def _joined(parts: list[tuple[int, np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    rows, data, given = zip(*parts, strict=True)
    return np.array(rows), np.concatenate(data), np.cumsum([0, *map(len, data)]), np.array(given)


def _add_order(shared):
    """Add to each text's score that of its classes."""

    def run(batches):
        for batch in batches:
            score = batch["within"].to_numpy().copy()
            for rows, *sequences in _with_rows([batch], CLASSES_AT_ONCE):
                score += np.bincount(rows, shared.value.score(*sequences), len(score))
            columns = {c: batch[c] for c in ("doc_id", "n_bytes", "n_tokens", "n_known", "log_counts")}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(score)})

    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a model of the documents for which ``held_out``, a condition on the id, is false.

    Tokens are a text's words, A-Z taken as a-z, and its end. Returns a row
    per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens`` (all tokens there), ``base_score`` (log10
    probability by smoothed word counts), ``score`` (by the model) and
    ``bits_per_byte`` (the same score as the text's size when coded by the
    model; null for an empty text).

    A null text counts as empty and is its end alone. Rows without an id are
    held out. Repeated rows are all counted and scored. Other columns are not
    read, so their names cannot clash.
    """
    spark, n = docs.sparkSession, chunk_count(docs)
    context = spark.sparkContext
    texts = in_chunks(docs, id_col, text_col, n)
    mixing = F.pmod(F.xxhash64(F.col(id_col).cast("long"), F.lit("mixing")), F.lit(MIXING_SHARE)) == 0
    use = F.when(F.coalesce(held_out, F.lit(True)) | F.col(id_col).isNull(), 0).when(mixing, 2).otherwise(1)
    sent = docs.select(F.col(text_col).cast("string").alias("text"), use.alias("use")).mapInArrow(_send_words(n), WORDS_SQL)
    vocabulary = Staged(spark, sent.groupBy("bucket").applyInArrow(_merge_bucket, WORDS_SQL), "vocabulary").df

    frequent = _frequent_words(vocabulary)
    totals = _class_totals(vocabulary, frequent)
    tokens, types = (int(x) for x in totals.sum(0)[:2])
    spelling = context.broadcast(train_spelling(vocabulary))
    asked = texts.groupBy("chunk").applyInArrow(_ask(n), ASKED_SQL)
    told = asked.groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(_tell(spelling, frequent, totals), TOLD_SQL)
    coded = Staged(spark, texts.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(_code, CODED_SQL), "coded-texts").df

    counted, mixed = (coded.select(F.col("doc_id").alias(id_col), "classes").where(use == k).select("classes") for k in (1, 2))
    order = context.broadcast(train(Code(totals[:, 0], class_contexts), counted, _some_classes, mixed, _some_classes))
    scored = coded.mapInArrow(
        _add_order(order), "doc_id long, n_bytes long, n_tokens long, n_known long, log_counts double, score double"
    )
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))
    bits = F.when(F.col("n_bytes") > 0, -F.col("score") * np.log2(10).item() / F.col("n_bytes"))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
        bits.alias("bits_per_byte"),
    )
