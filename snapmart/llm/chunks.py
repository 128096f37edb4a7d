"""Exchange of packed values between groups of texts and buckets of hashes.

Some operators compare every word window, or every word, of the corpus.
A row for each would cost far more to shuffle than the texts themselves.
So texts are dealt into chunks, and each chunk sends one packed row to each
bucket of hash values. Both numbers follow ``spark.sql.shuffle.partitions``,
which a session sets by the size of its data. A chunk sends each value once,
however often it holds it, so a very frequent value costs a bucket one entry
per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_count(df: DataFrame) -> int:
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_chunks(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Columns ``doc_id``, ``text`` and ``chunk``, which depends on the row's content alone."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int"))


def in_order(table: pa.Table) -> pa.Table:
    """The rows of a chunk in an order that is the same whenever the chunk is read."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def packed(values: np.ndarray) -> bytes:
    """Rising integers as differences, lowest bytes first, which a shuffle's compression shrinks."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(kind).ravel(), dtype=kind)


def by_bucket(bucket: np.ndarray, n: int) -> list[tuple[int, np.ndarray]]:
    """For each bucket that occurs, the positions of its entries in rising order."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=n))
    begins = np.concatenate(([0], ends[:-1]))
    return [(b, order[begins[b] : ends[b]]) for b in np.flatnonzero(ends > begins)]


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
