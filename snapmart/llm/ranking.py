"""The documents that rank highest for each of a set of queries.

The score of a document is a sum of impacts, one for each term of the query that
it holds. Each task keeps, for the terms of the queries, lists of its documents
by falling impact, and reads them from the top. Whatever document turns up is
looked up in all lists of the query at once, so a list's positions become known
out of turn too. Up to its best position, the last before the first unknown one,
a list has nothing new. So no document still unseen can score more than the sum
of the impacts at the best positions. Reading ends when that is below the last
score that would be returned.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.chunks import table_of
from snapmart.llm.text import IS_LETTER, Slice, slices, words_of
from snapmart.session import Staged

#: Query texts sent to the tasks at once, in characters; more are handled block by block.
BLOCK_CHARS = 4_000_000
#: Entries of the lists that a task holds at once.
LIST_ENTRIES = 1 << 21
#: Positions read from each list before the first look at the threshold; doubled each time.
FIRST_READ = 8

FOUND = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


class Terms(NamedTuple):
    """Terms by rising hash, with their bytes, and how often the most frequent hash occurs among them."""

    hashes: np.ndarray
    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    repeats: int


class Totals(NamedTuple):
    documents: int
    terms: int
    documents_with: np.ndarray


def _term_lists(texts: list[str]) -> tuple[Terms, list[np.ndarray]]:
    """The distinct terms of all texts, and for each text the numbers of its own."""
    hashes, own = {}, []
    for part in slices(pa.array(texts, pa.string())):
        words, data = words_of(part, within=IS_LETTER), part.data.tobytes()
        spelled = [data[a:b].lower() for a, b in zip(words.start.tolist(), words.end.tolist(), strict=True)]
        hashes.update(zip(spelled, words.hash.tolist(), strict=True))
        own += [set(spelled[a:b]) for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)]
    terms = sorted(hashes, key=lambda t: (hashes[t], t))
    number = {t: n for n, t in enumerate(terms)}
    length = np.array([len(t) for t in terms], np.int64)
    known = np.array([hashes[t] for t in terms], np.uint64)
    repeats = int(np.unique(known, return_counts=True)[1].max(initial=0))
    listed = Terms(known, np.frombuffer(b"".join(terms), np.uint8), np.cumsum(length) - length, length, repeats)
    return listed, [np.array(sorted(number[t] for t in words), np.int64) for words in own]


def _spelled_alike(data: np.ndarray, start: np.ndarray, length: np.ndarray, terms: Terms, number: np.ndarray) -> np.ndarray:
    """For words of equal length and hash, whether each has the bytes of its term."""
    word = np.repeat(np.arange(len(start)), length)
    step = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    other = data[start[word] + step] != terms.data[terms.start[number][word] + step]
    alike = np.ones(len(start), bool)
    alike[word[other]] = False
    return alike


class Entries(NamedTuple):
    """How often rows hold terms, by row and term, and the number of all terms of each row."""

    row: np.ndarray
    term: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def _entries(part: Slice, terms: Terms) -> Entries:
    words = words_of(part, within=IS_LETTER)
    data, size = np.where((part.data > 64) & (part.data < 91), part.data + 32, part.data), words.end - words.start
    first, at, numbers = np.searchsorted(terms.hashes, words.hash), [], []
    for shift in range(terms.repeats):
        number = np.minimum(first + shift, len(terms.hashes) - 1)
        held = np.flatnonzero((terms.hashes[number] == words.hash) & (terms.length[number] == size) & (first + shift < len(terms.hashes)))
        held = held[_spelled_alike(data, words.start[held], size[held], terms, number[held])]
        at.append(held)
        numbers.append(number[held])
    at, numbers = (np.concatenate(a) if a else np.empty(0, np.int64) for a in (at, numbers))
    rows = np.searchsorted(words.bounds, at, "right") - 1
    key, times = np.unique(rows * max(1, len(terms.hashes)) + numbers, return_counts=True)
    return Entries(*np.divmod(key, max(1, len(terms.hashes))), times, np.diff(words.bounds))


def _totals(docs: DataFrame, shared) -> Totals:
    """How many documents have terms, how many terms they have, and how many hold each term of the queries."""

    def run(batches):
        terms = shared.value[0]
        counts = np.zeros(len(terms.hashes) + 2, np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                found = _entries(part, terms)
                counts[:-2] += np.bincount(found.term, minlength=len(terms.hashes))
                counts[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["number", "count"])

    counts = np.zeros(len(shared.value[0].hashes) + 2, np.int64)
    for number, count in docs.select("text").mapInArrow(run, "number long, count long").groupBy("number").agg(F.sum("count")).collect():
        counts[number] = count
    return Totals(int(counts[-2]), int(counts[-1]), counts[:-2])


class ImpactLists:
    """For each term the documents that hold it by falling impact, and for each document its places in the lists."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, terms: int):
        order = np.lexsort((-impact, term))
        self.documents, self.impacts = document[order], impact[order]
        self.begin = np.searchsorted(term[order], np.arange(terms + 1))
        self.term, self.place = term, np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.own = np.searchsorted(document, np.arange(documents + 1))

    def _looked_up(self, documents: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of ``documents`` in the lists of the ``wanted`` terms, and whose they are."""
        count = self.own[documents + 1] - self.own[documents]
        whose = np.repeat(np.arange(len(documents)), count)
        entry = np.arange(len(whose)) + np.repeat(self.own[documents] - np.cumsum(count) + count, count)
        of_query = wanted[self.term[entry]]
        return self.place[entry[of_query]], whose[of_query]

    def best(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores, among them all that may be of the ``k`` best and score ``least`` or more."""
        begin, end = self.begin[query], self.begin[query + 1]
        wanted = np.zeros(len(self.begin), bool)
        wanted[query] = True
        unknown, unseen = np.ones(len(self.documents) + 1, bool), np.ones(len(self.own), bool)
        read, size, upto = begin, FIRST_READ, begin.copy()  # ``upto`` is the end of each list's known beginning
        documents, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while (upto < end).any():
            further = np.minimum(read + size, end)
            new = np.unique(np.concatenate([self.documents[a:b] for a, b in zip(read, further, strict=True)]))
            new = new[unseen[new]]
            unseen[new] = False
            read, size = further, 2 * size
            places, whose = self._looked_up(new, wanted)
            unknown[places] = False
            # Sums stay below 2 ** 53, up to which floating-point numbers hold every integer.
            scores = np.concatenate([scores, np.bincount(whose, self.impacts[places], len(new)).astype(np.int64)])
            documents = np.concatenate([documents, new])
            for i, (a, b) in enumerate(zip(upto.tolist(), end.tolist(), strict=True)):
                first = int(unknown[a:b].argmax()) if a < b else 0
                upto[i] = a + first if a < b and unknown[a + first] else b
            threshold = self.impacts[upto[upto < end] - 1].sum()
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            if threshold < least:
                break
        return documents, scores


class Ranking:
    """The best documents for each query among those that one task has read."""

    def __init__(self, terms: Terms, queries: list[np.ndarray], totals: Totals, k: int, list_entries: int):
        self.terms, self.queries, self.totals, self.k, self.list_entries = terms, queries, totals, k, list_entries
        n, held = totals.documents, totals.documents_with.tolist()
        self.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in held], np.int64)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        self._clear()

    def _clear(self) -> None:
        self.ids, self.rows, self.waiting, self.size = [], 0, [], 0

    def add(self, ids: np.ndarray, part: Slice) -> None:
        found = _entries(part, self.terms)
        n, total = self.totals.documents, self.totals.terms
        length = np.array([10 + 90 * own * n // max(1, total) for own in found.lengths.tolist()], np.int64)
        impact = self.weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 8 * length[found.row]))
        self.waiting.append((found.row + self.rows, found.term, impact))
        self.ids.append(ids)
        self.rows, self.size = self.rows + len(ids), self.size + len(impact)
        if self.size >= self.list_entries:
            self.rank()

    def rank(self) -> None:
        """Rank the documents added since the last call, then forget their terms."""
        if not self.waiting:
            return
        ids = np.concatenate(self.ids)
        row, term, impact = (np.concatenate(c) for c in zip(*self.waiting, strict=True))
        of_use = impact > 0
        lists = ImpactLists(row[of_use], term[of_use], impact[of_use], self.rows, len(self.terms.hashes))
        for number, query in enumerate(self.queries):
            documents, scores = self.best[number]
            rows, more = lists.best(query, self.k, int(scores[-1]) if len(scores) == self.k else 0)
            documents, scores = np.concatenate([documents, ids[rows]]), np.concatenate([scores, more])
            order = np.lexsort((documents, -scores))[: self.k]
            self.best[number] = documents[order], scores[order]
        self._clear()

    def found(self) -> pa.Table:
        rows = [(n, d, s) for n, found in enumerate(self.best) for d, s in zip(*map(np.ndarray.tolist, found), strict=True)]
        return table_of(rows, FOUND)


def _ranked_by_task(docs: DataFrame, shared, totals: Totals, k: int, list_entries: int) -> DataFrame:
    def run(batches):
        ranking = Ranking(*shared.value, totals, k, list_entries)
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for part in slices(batch["text"]):
                ranking.add(ids[part.first : part.first + len(part.offsets) - 1], part)
        ranking.rank()
        yield from ranking.found().to_batches()

    return docs.where("doc_id is not null").mapInArrow(run, "query long, doc_id long, score long")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    list_entries: int = LIST_ENTRIES,
) -> DataFrame:
    """Rank the documents for each query by the terms they share, and return the ``k`` best.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z taken as
    a-z. A rare term weighs more than a common one; more of the same term adds
    less and less, the more so in a long document. Scores are integers, so they
    are the same in every run. A task holds up to about ``list_entries`` pairs of
    document and term at once. Returns the query's id, ``rank`` (from 1),
    ``doc_id`` and ``score``. Of equal scores the smaller ``doc_id`` comes first.
    Documents that share no term, or only terms that nearly all have, are not
    returned, so a query may have fewer than ``k`` rows or none.

    Null texts have no terms. Documents without an id count in the frequencies
    of terms but are not ranked. A repeated document is ranked as often as it
    occurs, a repeated query once. Other columns are not read, so their names
    cannot clash. The documents are read twice for each block of queries.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    wanted = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).cast("string").alias("text")).where("text is not null")
    wanted = wanted.distinct()
    blocks = int((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    first = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    found = []
    for number in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast(_term_lists([r.text for r in block]))
        ranked = _ranked_by_task(docs, shared, _totals(docs, shared), k, list_entries).withColumn("rank", F.row_number().over(first))
        names = spark.createDataFrame([(n, r.id) for n, r in enumerate(block)], f"query long, id {wanted.schema['id'].dataType.simpleString()}")
        ranked = ranked.where(F.col("rank") <= k).join(names, "query").select(F.col("id").alias(query_id_col), "rank", "doc_id", "score")
        found.append(Staged(spark, ranked, "ranking").df)
        shared.destroy()
    return reduce(DataFrame.union, found)
