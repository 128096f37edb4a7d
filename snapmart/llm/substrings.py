"""Removal of long word sequences that occurred earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document. Sending every
window through a shuffle is too much for a large corpus, so only anchors are
sent at first: the shorter runs of ``ANCHOR`` words that begin at a position
whose remainder modulo ``PERIOD`` is in the difference cover ``COVER``. Every
difference modulo the period is a difference of two cover values, so two equal
windows, wherever they begin, hold an anchor at the same place in both. Only
around anchors that occur more than once are the full windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapmart.llm.chunks import (
    by_bucket,
    chunk_count,
    in_chunks,
    in_order,
    packed,
    table_of,
    unpacked,
)
from snapmart.llm.text import mix, ngrams, slices, whole, words_of

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

SENT = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("refs", pa.binary())])
FOUND = pa.schema([("chunk", pa.int32()), ("refs", pa.binary())])
SENT_SQL = "bucket int, chunk int, keys binary, docs binary, refs binary"
FOUND_SQL = "chunk int, refs binary"


def _chunk_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chunk's words, and where each text's words begin."""
    hashes, bounds, n = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in slices(table["text"]):
        words = words_of(part, lower=False)
        hashes.append(words.hash)
        bounds.append(words.bounds[1:] + n)
        n += len(words.hash)
    return np.concatenate(hashes), np.concatenate(bounds)


def _anchors(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors that lie within windows, and their hashes."""
    at = np.arange(max(0, len(words) - ANCHOR + 1))
    within = at - np.repeat(bounds[:-1], np.diff(bounds))[: len(at)]
    long = np.repeat(np.diff(bounds) >= WINDOW, np.diff(bounds))[: len(at)]
    at = at[np.isin(np.arange(PERIOD), COVER)[within % PERIOD] & long & whole(bounds, ANCHOR)]
    return at, ngrams(words, ANCHOR)[at]


def _firsts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct hash its first position and count; for each entry the number of its hash."""
    _, first, number, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return first, count, number


def _bucket(hashes: np.ndarray, n: int) -> np.ndarray:
    """Bucket by other bits than equality of the hash alone would tell apart."""
    return (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(n)).astype(np.int64)


def _send_anchors(n: int):
    def send(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        at, hashes = _anchors(*_chunk_words(in_order(table)))
        first = np.sort(_firsts(hashes)[0])
        at, hashes = at[first], hashes[first]
        return table_of(
            [(b, chunk, hashes[i].tobytes(), b"", packed(at[i].astype(np.uint32))) for b, i in by_bucket(_bucket(hashes, n), n)], SENT
        )

    return send


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket, the anchors that more than one chunk sent."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
    _, number, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    repeated = np.split(count[number] > 1, np.cumsum([len(k) for k in keys])[:-1])
    rows = zip(table["chunk"].to_pylist(), table["refs"].to_pylist(), repeated, strict=True)
    return table_of([(c, packed(unpacked(r, np.uint32)[m])) for c, r, m in rows if m.any()], FOUND)


def _refs(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *(unpacked(r.as_py(), np.uint32) for r in table["refs"])]).astype(np.int64)


def _send_windows(n: int):
    def send(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return table_of([], SENT)
        chunk, texts = texts["chunk"][0].as_py(), in_order(texts)
        words, bounds = _chunk_words(texts)
        at, hashes = _anchors(words, bounds)
        if not len(at):
            return table_of([], SENT)
        _, count, number = _firsts(hashes)
        repeated = count > 1
        repeated[number[np.searchsorted(at, _refs(found))]] = True
        at = at[repeated[number]]
        near = np.zeros(len(words) + 1, np.int32)
        np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), 0), 1)
        np.add.at(near, at + 1, -1)
        windows = np.flatnonzero((np.cumsum(near)[: max(0, len(words) - WINDOW + 1)] > 0) & whole(bounds, WINDOW))
        hashes = ngrams(words, WINDOW)[windows]
        first = np.sort(_firsts(hashes)[0])
        again = np.ones(len(windows), bool)
        again[first] = False
        ids = texts["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        docs = np.repeat(ids, np.diff(bounds))[windows[first]]
        rows = [
            (b, chunk, hashes[first[i]].tobytes(), packed(docs[i]), packed(windows[first[i]].astype(np.uint32)))
            for b, i in by_bucket(_bucket(hashes[first], n), n)
        ]
        if again.any():  # an equal window comes earlier in this very chunk: settled without a comparison
            rows.append((chunk % n, chunk, None, None, packed(windows[again].astype(np.uint32))))
        return table_of(rows, SENT)

    return send


def _later_windows(table: pa.Table) -> pa.Table:
    """Of one bucket, all windows but the earliest of each word sequence, and those settled before."""
    settled = table.filter(table["keys"].is_null())
    rows = list(zip(settled["chunk"].to_pylist(), settled["refs"].to_pylist(), strict=True))
    table = table.filter(table["keys"].is_valid())
    if len(table):
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table["keys"]]
        refs = [unpacked(r.as_py(), np.uint32) for r in table["refs"]]
        sizes = [len(k) for k in keys]
        chunks = np.repeat(table["chunk"].to_numpy(), sizes)
        key, doc = np.concatenate(keys), np.concatenate([unpacked(d.as_py(), np.int64) for d in table["docs"]])
        order = np.lexsort((chunks, doc, key))
        later = np.zeros(len(key), bool)
        later[order[1:]] = key[order[1:]] == key[order[:-1]]
        found = zip(table["chunk"].to_pylist(), refs, np.split(later, np.cumsum(sizes)[:-1]), strict=True)
        rows += [(c, packed(r[m])) for c, r, m in found if m.any()]
    return table_of(rows, FOUND)


KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _keep(texts: pa.Table, found: pa.Table) -> pa.Table:
    texts = in_order(texts)
    split = [(t or "").encode().split() for t in texts["text"].to_pylist()]
    bounds = np.cumsum([0, *map(len, split)])
    at = _refs(found)
    covered = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    gone = np.cumsum(covered)[:-1] > 0
    removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[bounds])
    kept = [
        b" ".join([w for w, g in zip(words, gone[a : a + len(words)].tolist(), strict=True) if not g] if r else words)
        for words, a, r in zip(split, bounds, removed, strict=False)
    ]
    return pa.table([texts["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), np.diff(bounds), removed], schema=KEPT)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words of any 20-word window that also begins earlier.

    Earlier means in a document of a smaller id, or before in the same one.
    Windows are judged on the texts as given, so a removal never makes or
    hides another. Returns a row per document: ``doc_id``, ``text`` (the kept
    words joined by single spaces), ``n_words`` and ``n_removed``.

    A null text has no words. Texts under 20 words stay whole. Rows without
    an id count as the last ones. Of equal rows one keeps its words. Other
    columns are not read, so their names cannot clash.
    """
    n = chunk_count(docs)
    texts = in_chunks(docs, id_col, text_col, n)  # three stages read it; its shuffle is made once and reused
    sent = texts.groupBy("chunk").applyInArrow(_send_anchors(n), SENT_SQL)
    repeated = sent.groupBy("bucket").applyInArrow(_repeated_anchors, FOUND_SQL)
    windows = texts.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(_send_windows(n), SENT_SQL)
    later = windows.groupBy("bucket").applyInArrow(_later_windows, FOUND_SQL)
    return texts.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(_keep, "doc_id long, text string, n_words long, n_removed long")
