"""Exact copies against grouping by text, on small tables with odd rows."""

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import xxhash

from snapmart.llm import copies
from snapmart.llm.copies import chunks_of, exact_copies
from snapmart.llm.text import slices

SCHEMA = "doc_id long, text string, recipe string, part int"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    long = " ".join(rng.choices(["some", "wörds", "of", "a", "text."], k=30_000))
    texts = [long, long, long[:-1], " " + long, "A b", "a b", "A b", "", None, " ", "x" * 70_000, "x" * 70_000]
    out = [(i * 7 % 13, t, "r", 2) for i, t in enumerate(texts)]
    return [*out, out[4], (None, "A b", None, None), (None, "alone", None, None), (None, "alone", None, None)]


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    want = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    return want


def weak_at_first(chunk, seed):
    """Names chunks by their length alone until it is given another seed."""
    return xxhash.xxh3_128_digest(chunk, seed) if seed else len(chunk).to_bytes(16, "big")


@pytest.mark.parametrize("identify", [copies.chunk_id, weak_at_first])
def test_groups_are_those_of_equal_texts(spark, rows, identify):
    found = [tuple(r) for r in exact_copies(spark.createDataFrame(rows, SCHEMA), identify=identify).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chunks_join_to_the_text_and_survive_an_insertion(rows):
    text = rows[0][1]
    first, second, empty = (own for part in slices(pa.array([text, "new words " + text, ""])) for own in chunks_of(part))
    assert b"".join(first).decode() == text
    assert all(copies.LEAST <= len(c) <= copies.MOST for c in first[:-1])
    assert len(set(first) & set(second)) > len(first) / 2
    assert empty == []
    assert all(a != b for a, b in pairwise(first))
