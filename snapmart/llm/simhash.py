"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most 2r bits have a value in between that
differs from each in at most r. So every fingerprint emits all values within
r bits of itself, and those that emit a common value are linked. A fingerprint
has thousands of such values. They are dealt out by their lowest bits: a task
gets each fingerprint that reaches its share of the values, makes the values
there itself, and returns a link to the smallest document only, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.components import connected_components, local_components
from snapmart.session import Staged

BITS = 64
SEED = 42
#: Values that a task handles at a time, which sets into how many shares they are dealt.
TASK_VALUES = 4_000_000
SHORT_BITS = 22


def simhash(text: str | None, words: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingle hashes."""
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split])
    count = max(1, len(split) - words + 1)
    begins = [0, *ends[: count - 1].tolist()]
    ends = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begins, ends, strict=True)], np.uint64)
    totals = np.zeros(BITS, np.int64)
    for i in range(0, count, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        totals += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * totals > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def _flips(bits: range, most: int) -> np.ndarray:
    """All masks of up to ``most`` of the given bits."""
    return np.array([sum(1 << i for i in c) for k in range(most + 1) for c in combinations(bits, k)], np.uint64)


def _short(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(BITS - SHORT_BITS)


def _links_within(share_bits: int, radius: int):
    mask = np.uint64((1 << share_bits) - 1)
    flips = [_flips(range(share_bits, BITS), k) for k in range(radius + 1)]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        prints, share = table["print"].to_numpy().view(np.uint64), np.uint64(table["share"][0].as_py())
        spent = np.bitwise_count((prints ^ share) & mask)
        values, owners = [], []
        for k in range(radius + 1):
            own = np.flatnonzero(spent == k)
            near = ((prints[own] & ~mask) | share)[:, None] ^ flips[radius - k]
            values.append(near.ravel())
            owners.append(np.repeat(own, len(flips[radius - k])))
        values, owners = np.concatenate(values), np.concatenate(owners)
        rising = np.sort(values)
        shared = np.unique(rising[1:][rising[1:] == rising[:-1]])
        if not len(shared):
            return table.select(["node"]).append_column("least", table["node"]).slice(0, 0)
        seen = np.zeros(1 << SHORT_BITS, bool)  # rules most values out before the search
        seen[_short(shared)] = True
        maybe = seen[_short(values)]
        values, owners = values[maybe], owners[maybe]
        at = np.minimum(np.searchsorted(shared, values), len(shared) - 1)
        hit = shared[at] == values
        at, owners = at[hit], owners[hit]
        first = np.full(len(shared), len(prints))
        np.minimum.at(first, at, owners)
        first = first[at]
        near = np.bitwise_count(prints[owners] ^ prints[first]) <= 2 * radius
        least = local_components(owners[near], first[near], len(prints))
        linked = np.flatnonzero(least != np.arange(len(prints)))
        nodes = table["node"].to_numpy()
        return pa.table({"node": nodes[linked], "least": nodes[least[linked]]})

    return run


def near_duplicates(docs: DataFrame, words: int, max_distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ by at most ``max_distance`` bits, directly or by a chain.

    ``words`` is the length of a shingle; ``max_distance`` must be even.
    Returns a row per document: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in its group.

    A text of fewer words is one shingle. Null and empty texts have
    fingerprint zero and link like any other. A row without an id gets its
    fingerprint and no group. Repeated rows are all returned. Other columns
    are not read, so their names cannot clash.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    spark, radius = docs.sparkSession, max_distance // 2
    prints = Staged(spark, fingerprints(docs, id_col, text_col, words), "fingerprints").df
    distinct = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node"))
    values = distinct.count() * sum(comb(BITS, k) for k in range(radius + 1))
    share_bits = max(0, int(log2(max(1, values / TASK_VALUES)) + 1))
    masks = F.array(*[F.lit(int(m)).cast("long") for m in _flips(range(share_bits), radius)])
    own = F.col("print").bitwiseAND(F.lit((1 << share_bits) - 1))
    shares = distinct.withColumn("mask", F.explode(masks)).select("print", "node", own.bitwiseXOR(F.col("mask")).alias("share"))
    links = shares.groupBy("share").applyInArrow(_links_within(share_bits, radius), "node long, least long")
    groups = distinct.join(connected_components(links), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "print", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def one_of_each(docs: DataFrame, words: int, max_distance: int) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near duplicates: each group keeps its smallest ``doc_id``.

    A row without an id takes part under a number made from its text. Of rows
    equal in id and text one stays; rows that share an id but not their text
    stay or go together.
    """
    own_id = F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))
    groups = near_duplicates(docs.select(own_id.alias("doc_id"), "text"), words, max_distance)
    kept = Staged(docs.sparkSession, groups.where("doc_id = component_id").groupBy("doc_id").count(), "kept").df
    # Too many ids to broadcast in a large corpus; the hint makes a small one run by the same plan.
    once, more = (kept.where(c).select(F.col("doc_id").alias("kept_id")).hint("merge") for c in ("count = 1", "count > 1"))
    repeated = docs.join(more, own_id == more["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(once, own_id == once["kept_id"], "left_semi").union(repeated)
