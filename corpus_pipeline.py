"""A training corpus from raw documents: each stage works on all that the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.llm.decontamination import without_items
from snapmart.llm.packing import pack
from snapmart.llm.quality import fit_quality, of_quality
from snapmart.llm.queries import LEAST_QUALITY, MAX_DISTANCE, SHINGLE_WORDS, read
from snapmart.llm.sampling import fold
from snapmart.llm.secrets import without_secrets
from snapmart.llm.simhash import one_of_each
from snapmart.session import Staged, temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return of_quality(docs, fit_quality(docs, read(spark, folder, "labels"), fold("doc_id", 4) != 2), LEAST_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs, SHINGLE_WORDS, MAX_DISTANCE)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_items(docs, read(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts."""
    return without_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_clean),
    ("secrets", redact),
    ("packing", sequences),
]
#: Columns by which a stage's result is written apart: a training batch takes sequences of one length.
WRITTEN_BY = {"packing": ("length",)}


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written before the next stage reads it, and dropped when that has written its own.

    The sequences are written partitioned by length, so a condition on
    ``length`` reads only those.

    Tables without rows pass through every stage. How a stage treats nulls
    and repeated rows is told by the operator that it calls.
    """
    docs, last = read(spark, folder, "documents"), None
    for name, stage in STAGES:
        with temporary_tables() as kept:
            kept.append(Staged(spark, stage(spark, docs, folder), name.replace(" ", "-"), WRITTEN_BY.get(name, ())))
        if last:
            last.drop()
        last = kept[0]
        docs = last.df
    return docs
