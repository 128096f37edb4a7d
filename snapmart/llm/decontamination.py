"""Benchmark items inside documents, by containment of word shingles.

An item is short and a document may be long, so their similarity says little;
what counts is the share of the item's shingles that the document holds. Each
item gets a MinHash sketch, its smallest shingle hashes. Items are partitioned
by size, and the sketches of a partition are one longer than the number of
shingles that its largest item may miss. A document that holds enough of an
item therefore holds a part of its sketch, and none is overlooked. Such
candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import Slice, ngrams, slices, whole, words_of

WORDS = 5
LEAST_CONTAINMENT = 0.8
#: Items are searched for in blocks of about so many characters, which bounds what is broadcast.
BLOCK_CHARS = 8_000_000

FOUND = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("n_shared", pa.int64()), ("n_shingles", pa.int64()), ("containment", pa.float64())]
)
FOUND_SQL = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
HIGH_BITS = 20


class Sketches(NamedTuple):
    """Of the items with shingles of one length: their sketch hashes in rising order, each with its item."""

    words: int
    hashes: np.ndarray
    items: np.ndarray
    high: np.ndarray


def _shingles(text: str | None, words: int) -> list[bytes]:
    split = (text or "").encode().lower().split()
    return [b" ".join(split[i : i + words]) for i in range(len(split) - words + 1)]


def _missed(shingles: int, least: float) -> int:
    """How many of so many shingles a document may lack."""
    return int(shingles * (1 - least) + 1e-9)


def _sketches(texts: list[str], words: int, least: float) -> list[Sketches]:
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for number, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        hashes = words_of(Slice(0, data, np.array([0, len(data)]))).hash
        length = min(words, len(hashes))
        if length:
            own = np.unique(ngrams(hashes, length))
            largest = 1 << int(len(own) - 1).bit_length()  # of the item's size partition
            found.setdefault(length, []).append((own[: _missed(largest, least) + 1], number))
    out = []
    for length, sketches in sorted(found.items()):
        hashes = np.concatenate([s for s, _ in sketches])
        items = np.repeat([n for _, n in sketches], [len(s) for s, _ in sketches])
        order = np.argsort(hashes, kind="stable")
        high = np.zeros(1 << HIGH_BITS, bool)
        high[hashes >> np.uint64(64 - HIGH_BITS)] = True
        out.append(Sketches(length, hashes[order], items[order], high))
    return out


def _candidates(part: Slice, sketches: list[Sketches]) -> dict[int, set[int]]:
    """For rows of the slice, the items of whose sketch they hold a part."""
    words, found = words_of(part), {}
    for s in sketches:
        hashes = ngrams(words.hash, s.words)
        at = np.flatnonzero(s.high[hashes >> np.uint64(64 - HIGH_BITS)] & whole(words.bounds, s.words))
        begin, end = (np.searchsorted(s.hashes, hashes[at], side) for side in ("left", "right"))
        rows = np.searchsorted(words.bounds, at, "right") - 1
        for row, a, b in set(zip(rows.tolist(), begin.tolist(), end.tolist(), strict=True)):
            if b > a:
                found.setdefault(row, set()).update(s.items[a:b].tolist())
    return found


def _matches(batch: pa.RecordBatch, shared, least: float) -> list[tuple[int, int, int, int]]:
    """Row, item, shared shingles and all shingles of each item that a row of the batch holds."""
    _, items, sketches = shared.value
    found = []
    for part in slices(batch["text"]):
        for row, numbers in sorted(_candidates(part, sketches).items()):
            held: dict[int, set[bytes]] = {}
            for n in sorted(numbers):
                length, own = items[n]
                if length not in held:
                    held[length] = set(_shingles(batch["text"][part.first + row].as_py(), length))
                both = len(own & held[length])
                if both >= len(own) - _missed(len(own), least):
                    found.append((part.first + row, n, both, len(own)))
    return found


def _blocks(items: DataFrame, words: int, least: float, id_col: str, text_col: str):
    """The items in broadcasts of bounded size: ids, shingles and sketches."""
    wanted = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = wanted.where("text is not null")
    blocks = int((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    for number in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        texts = [r.text for r in block]
        lengths = [min(words, len(t.encode().split())) for t in texts]
        own = [(n, set(_shingles(t, n)) if n else set()) for t, n in zip(texts, lengths, strict=True)]
        yield items.sparkSession.sparkContext.broadcast(([r.id for r in block], own, _sketches(texts, words, least)))


def find_items(
    docs: DataFrame,
    items: DataFrame,
    words: int = WORDS,
    least_containment: float = LEAST_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find the items of which a document holds at least ``least_containment`` of the distinct shingles.

    Shingles are ``words`` consecutive words, A-Z taken as a-z. An item of
    fewer words is a single shingle. Returns a row for each document and item
    found: ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` and
    ``containment``; documents without any are left out.

    Null and empty texts hold nothing, and null and empty items are found
    nowhere. Repeated rows of either table give repeated results. Other
    columns are not read, so their names cannot clash. The documents are read
    once for each block of items.
    """

    def search(shared):
        def run(batches):
            for batch in batches:
                found, ids = _matches(batch, shared, least_containment), shared.value[0]
                rows = [(batch["doc_id"][r].as_py(), ids[n], both, size, both / size) for r, n, both, size in found]
                columns = zip(*rows, strict=True) if rows else [[]] * len(FOUND)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND, strict=True)], schema=FOUND)

        return run

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = [rows.mapInArrow(search(b), FOUND_SQL) for b in _blocks(items, words, least_containment, item_id_col, item_text_col)]
    return reduce(DataFrame.union, found)


def without_items(docs: DataFrame, items: DataFrame, words: int = WORDS, least_containment: float = LEAST_CONTAINMENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose ``text`` :func:`find_items` finds nothing.

    ``items`` has the columns ``item_id`` and ``text``.
    """

    def keep(shared):
        def run(batches):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[r for r, *_ in _matches(batch, shared, least_containment)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for block in _blocks(items, words, least_containment, "item_id", "text"):
        docs = docs.mapInArrow(keep(block), docs.schema)
    return docs
