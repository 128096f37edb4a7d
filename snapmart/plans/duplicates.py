"""Customers that are probably registered more than once."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.similar import similar_texts
from snapmart.sources.tables import SourceTables

LEAST_SIMILARITY = 0.8


def similar_customers(customers: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of customer numbers whose name and address are alike, with the highest similarity of any of their rows."""
    described = F.concat_ws(" ", "customer_name", "address_line1", "city")
    text = F.translate(described, string.ascii_uppercase, string.ascii_lowercase)
    rows = customers.where("customer_number is not null").select("customer_number", text.alias("text")).distinct()
    texts, pairs = similar_texts(rows, least)
    rows = rows.join(texts, "text").select("customer_number", "text_id")
    one, other = (rows.select(F.col("customer_number").alias(c), F.col("text_id").alias(t)) for c, t in (("_one", "a"), ("_other", "b")))
    alike = pairs.join(one, "a").join(other, "b").select("_one", "_other", "similarity")
    same = one.join(other.withColumnRenamed("b", "a"), "a").where("_one < _other").select("_one", "_other", F.lit(1.0).alias("similarity"))
    found = alike.union(same).where("_one != _other")
    return found.groupBy(F.least("_one", "_other").alias("customer_a"), F.greatest("_one", "_other").alias("customer_b")).agg(
        F.max("similarity").alias("similarity")
    )


def matching_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer numbers that probably belong to the same customer."""
    return similar_customers(SourceTables(spark, source_dir).customer_extract)


# -- SQL stating the job's result over the source tables as views (checked in DuckDB) --

MATCHING_CUSTOMERS_SQL = """
WITH texts AS (
  SELECT DISTINCT customer_number, translate(customer_name || ' ' || address_line1 || ' ' || city,
                                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM customer_extract),
numbered AS (SELECT text, row_number() OVER (ORDER BY text) AS id, greatest(length(text) - 2, 1) AS runs FROM (SELECT DISTINCT text FROM texts)),
held AS (SELECT DISTINCT id, substr(text, i, 3) AS piece FROM (SELECT id, text, unnest(range(1, runs + 1)) AS i FROM numbered)),
sizes AS (SELECT id, count(*) AS size FROM held GROUP BY id),
shared AS (SELECT a.id AS a, b.id AS b, count(*) AS common FROM held a JOIN held b ON a.piece = b.piece AND a.id <= b.id GROUP BY ALL),
alike AS (
  SELECT a, b, common / (x.size + y.size - common) AS similarity FROM shared JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
  WHERE common / (x.size + y.size - common) >= 0.8)
SELECT least(s.customer_number, t.customer_number) AS customer_a, greatest(s.customer_number, t.customer_number) AS customer_b,
       max(similarity) AS similarity
FROM alike JOIN numbered m ON m.id = a JOIN numbered n ON n.id = b JOIN texts s ON s.text = m.text JOIN texts t ON t.text = n.text
WHERE s.customer_number <> t.customer_number GROUP BY ALL
"""
