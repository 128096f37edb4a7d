"""Ranking against scores of all documents, on small tables with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm import ranking
from snapmart.llm.ranking import best_documents
from snapmart.llm.text import slices

SCHEMA = "doc_id long, text string, score string, query int"  # the last two clash with names used inside
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = [f"w{i}é" for i in range(150)] + ["Wort", "END", "x", "the"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [", ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 120))) for _ in range(300)]
    texts += [texts[3], texts[3], None, "", " ?! ", "the " * 5000, texts[5].upper()]
    out = [(i * 5 % 311, t, "s", 1) for i, t in enumerate(texts)]
    return [*out, out[9], (None, texts[8], None, None)]


def expected(rows, items, k):
    counts = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    want = []
    for item_id, text in set(items):
        scores = []
        for doc_id, own in counts:
            m = 10 + 90 * own.total() * n // max(total, 1)
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(terms(text)) & own.keys())
            scores.append((-sum(parts), doc_id))
        best = sorted((s for s in scores if s[0] and s[1] is not None))[:k]
        want += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(want)


@pytest.mark.parametrize(("block_chars", "entries"), [(ranking.BLOCK_CHARS, ranking.LIST_ENTRIES), (300, 200)])
def test_best_documents_as_by_scoring_all(spark, rows, monkeypatch, block_chars, entries):
    monkeypatch.setattr(ranking, "BLOCK_CHARS", block_chars)
    rng = random.Random(2)
    words = [t for _, text, *_ in rows[:200] for t in terms(text)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(25)]
    items += [(30, "not-there"), (31, None), (32, ""), (33, "The the THE"), (34, rows[3][1]), items[0]]
    docs, queries = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = best_documents(docs, queries, 10, list_entries=entries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, items, 10)


def test_no_rows(spark, rows):
    docs, queries = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, "w1é")], "item_id long, text string")
    assert best_documents(docs.limit(0), queries).count() == best_documents(docs, queries.limit(0)).count() == 0


def test_words_are_compared_by_their_letters():
    terms_of, (numbers,) = ranking._term_lists(["three"])
    (part,) = slices(pa.array(["three thref"]))
    assert ranking._spelled_alike(part.data, np.array([0, 6]), np.array([5, 5]), terms_of, numbers[[0, 0]]).tolist() == [True, False]
