"""Training sequences of token ids in which no sequence holds two documents.

Each document is cut into pieces whose lengths are powers of two: as many of
the longest as fit, then one for each binary digit of the rest. Each piece is a
sequence of its own. A batch takes sequences of one length, so none needs
padding, and attention never reaches from one document into another.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 1024
END_ID = 0
VOCABULARY = "byte_bpe_50k"

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("token_ids", pa.binary())]
)
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
#: The fast encoder runs out of stack at about a million white-space characters in a row.
LONG_BLANK = 1 << 16
_BLANKS = re.compile(rf"\s{{{LONG_BLANK}}}")


@lru_cache
def encoder(folder: str):
    """The byte-level vocabulary of ``folder``, in the library that encodes it several times faster."""
    import tiktoken

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(VOCABULARY, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


@lru_cache
def _patient_encoder(folder: str):
    """The same vocabulary in the library that also takes endless runs of white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))


def token_ids(text: str | None, folder: str) -> np.ndarray:
    if text and len(text) > LONG_BLANK and _BLANKS.search(text):
        return np.array(_patient_encoder(folder).encode(text, add_special_tokens=False).ids, "<u4")
    return encoder(folder).encode_to_numpy(text or "", allowed_special="all").astype("<u4")


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, falling, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _cut(folder: str, longest: int):
    def run(batches):
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(text.as_py(), folder), np.uint32(END_ID)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc, start, length, len(ids), ids[start : start + length].tobytes()))
                    start += length
                size += len(ids)
                if size > 1 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECES, strict=True)], schema=PIECES)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = LONGEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into sequences of 1, 2, 4, ... ``longest`` tokens; ``longest`` is a power of two.

    A document is its text's token ids and an end id. ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR. Returns a row per
    piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``token_ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and ``offset``, always 0 since a sequence is
    one piece. ``sequence_id`` is unique within one run of the query; write the
    result to keep it. Write it partitioned by ``length`` to read batches of
    equal sequences.

    A null or empty text is the end id alone. Repeated rows give repeated
    pieces in sequences of their own. Other columns are not read, so their
    names cannot clash.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = rows.mapInArrow(
        _cut(tokenizer_dir or os.environ["TOKENIZER_DIR"], longest),
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
