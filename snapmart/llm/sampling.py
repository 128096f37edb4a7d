"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def known_labels(labels: DataFrame, label_col: str, usable: Column) -> DataFrame:
    """``doc_id`` and ``label`` of the ids for which ``usable`` holds, without those that have no label or both."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull() & usable)
    known = known.groupBy("doc_id").agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
    return known.where("label = other").select("doc_id", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, rows: int) -> DataFrame:
    """Texts and labels of up to ``rows`` documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``; ``usable`` is a condition on
    ``doc_id``. Unlabelled rows are left out, as are ids with both labels.
    """
    chosen = known_labels(labels, label_col, usable).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
