"""The operators applied to whole tables, each as a function of the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.copies import exact_copies
from snapmart.llm.decontamination import find_items
from snapmart.llm.embeddings import near_duplicate_vectors
from snapmart.llm.packing import pack
from snapmart.llm.quality import fit_quality, score_quality
from snapmart.llm.ranking import best_documents
from snapmart.llm.sampling import fold
from snapmart.llm.scoring import score_texts
from snapmart.llm.secrets import find_secrets, span_report
from snapmart.llm.simhash import near_duplicates
from snapmart.llm.substrings import without_repeats
from snapmart.llm.toxicity import fit_toxicity, score_toxicity

LEAST_COSINE = 0.98
LEAST_QUALITY = 0.7
LEAST_TOXICITY = 0.5
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, which would spoil an evaluation."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label, and which one of each to keep."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), LEAST_COSINE)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences, each piece with a checksum of its token ids."""
    pieces = pack(read(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is to a language model of the others; a seventh of them is held out."""
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(read(spark, folder, "documents"), held_out)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), *columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs, held_out = read(spark, folder, "documents"), fold("doc_id", 4) == 2
    scores = score_quality(docs, fit_quality(docs, read(spark, folder, "labels"), ~held_out))
    good = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score", good.alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return near_duplicates(read(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = read(spark, folder, "documents"), fold("doc_id", 5) == 0
    scores = score_toxicity(docs, fit_toxicity(docs, read(spark, folder, "labels"), ~held_out))
    toxic = (F.col("score") >= LEAST_TOXICITY).cast("int")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "score", toxic.alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document remains without long passages that came earlier, and a digest of it."""
    kept = without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials."""
    return span_report(find_secrets(read(spark, folder, "documents")))


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each to keep."""
    return exact_copies(read(spark, folder, "documents"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to judge by eye how near the corpus comes to it."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
