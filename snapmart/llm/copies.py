"""Documents with exactly equal texts, found by recipes of chunks.

A text is cut into chunks where its own bytes say so, which gives equal texts
equal chunks. Each distinct chunk is shuffled once, to make sure that no two
different ones share an identifier. From then on a document is its recipe, the
ordered list of its chunks' identifiers, and only recipes are moved and compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.llm.text import Slice, ngrams, slices
from snapmart.session import Staged

#: Bytes of a chunk: the fewest, how many more on average, and the most.
LEAST, MEAN, MOST = 1024, 4096, 16384
#: A chunk ends after this many bytes whose hash is a multiple of ``MEAN``.
SPAN = 32
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)

RECIPES = "doc_id long, text_sha256 string, recipe binary"
CHUNKS = "id binary, chunk binary"


def chunks_of(part: Slice) -> Iterator[list[bytes]]:
    """The chunks of each text of a slice, in order; an empty text has none."""
    data = part.data.tobytes()
    marks = np.empty(0, np.int64)
    if np.diff(part.offsets).max(initial=0) > LEAST:
        marks = np.flatnonzero(ngrams(_VALUES[part.data], SPAN) % np.uint64(MEAN) == 0) + SPAN
    marks = marks.tolist()
    for begin, end in pairwise(part.offsets.tolist()):
        own = []
        while begin < end:
            mark = bisect_left(marks, begin + LEAST)
            cut = min(marks[mark] if mark < len(marks) else end, begin + MOST, end)
            own.append(data[begin:cut])
            begin = cut
        yield own


def chunk_id(chunk: bytes, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def _recipes(rows: DataFrame, identify: Callable[[bytes, int], bytes], seed: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            recipes = [b"".join(identify(c, seed) for c in own) for part in slices(batch["text"]) for own in chunks_of(part)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_sha256"], pa.array(recipes, pa.binary())], ["doc_id", "text_sha256", "recipe"]
            )

    return rows.mapInArrow(run, RECIPES)


def _most_chunks_with_one_id(rows: DataFrame, identify: Callable[[bytes, int], bytes], seed: int) -> int:
    def run(batches):
        for batch in batches:
            for part in slices(batch["text"]):
                own = list(dict.fromkeys(c for chunks in chunks_of(part) for c in chunks))
                ids = pa.array([identify(c, seed) for c in own], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.binary())], ["id", "chunk"])

    found = rows.select("text").mapInArrow(run, CHUNKS).distinct()
    return found.groupBy("id").count().agg(F.max("count")).first()[0] or 0


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identify: Callable[[bytes, int], bytes] = chunk_id
) -> DataFrame:
    """Group documents whose texts are identical; of each group the one with the largest id stays.

    Returns a row per document: ``doc_id``, ``keep_id`` (the one that stays),
    ``group_size``, ``kept`` and ``text_sha256``. ``identify(chunk, seed)`` names a
    chunk; should it give two different chunks the same name, all are named
    again with the next seed.

    A null text counts as empty, and empty texts are equal. A document
    delivered repeatedly, with the same id and text, has one row, but
    ``group_size`` counts each delivery. A document without an id stays only if
    no equal one has an id. A table without rows gives none. Other columns are
    not read, so their names cannot clash.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    seed = 0
    while _most_chunks_with_one_id(rows, identify, seed) > 1:
        seed += 1
    known = _recipes(rows, identify, seed).groupBy("recipe", "doc_id", "text_sha256").agg(F.count("*").alias("times"))
    # A text may make up a third of all documents: its group is counted and told of its size in parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = Staged(spark, known.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))), "recipes").df
    counted = known.groupBy("recipe", "part").agg(F.max("doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
    groups = counted.groupBy("recipe").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = counted.select("recipe", "part").join(groups, "recipe")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return known.join(groups, ["recipe", "part"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
