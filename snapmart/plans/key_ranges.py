"""Ranges of keys in which two copies of a table differ, to copy only these again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.session import Staged
from snapmart.sources.tables import SourceTables


def compared_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every key of either table as ``key``, and whether its sets of different rows are unequal (``changed``).

    Rows compare on all columns, null equal to null. Both tables are shuffled
    once, by key.
    """
    sides = [t.select(*left.columns, F.lit(bit).alias("_side")) for t, bit in ((left, 1), (right, 2))]
    both = reduce(DataFrame.unionByName, sides).where(F.col(key).isNotNull()).repartition(key)
    rows = both.groupBy(*left.columns).agg(F.bit_or("_side").alias("_sides"))
    return rows.groupBy(F.col(key).alias("key")).agg((F.min("_sides") < 3).alias("changed"))


def changed_ranges(keys: DataFrame) -> DataFrame:
    """The longest runs of changed keys with no unchanged key between them: ``first_key``, ``last_key``, ``changed_keys``.

    A run is known by the last unchanged key before it. Keys are dealt into
    ranges of about equal size, that key is carried forward within each, and
    one row per range hands it over to the next.
    """
    ranged = keys.repartitionByRange("key").withColumn("part", F.spark_partition_id())
    ranged = Staged(keys.sparkSession, ranged, "compared-keys").df  # which range a key is in must not change from here on
    unchanged = F.when(~F.col("changed"), F.col("key"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition, no more
    parts = ranged.groupBy("part").agg(F.max(unchanged).alias("last"))
    handed_over = parts.select("part", F.max("last").over(earlier).alias("before"))
    so_far = Window.partitionBy("part").orderBy("key")
    carried = ranged.withColumn("within", F.max(unchanged).over(so_far)).where("changed").join(handed_over, "part")
    runs = carried.groupBy(F.coalesce("within", "before").alias("run"))
    return runs.agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"), F.count("*").alias("changed_keys")).drop("run")


def changed_key_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranges of customer numbers in which the extract and the snapshot differ."""
    t = SourceTables(spark, source_dir)
    return changed_ranges(compared_keys(t.shop_customers, t.customer_extract, "customer_number"))


CHANGED_KEY_RANGES_SQL = """
WITH changed AS (
  SELECT customer_number FROM (SELECT * FROM shop_customers EXCEPT SELECT * FROM customer_extract) a
  UNION
  SELECT customer_number FROM (SELECT * FROM customer_extract EXCEPT SELECT * FROM shop_customers) b),
keys AS (
  SELECT customer_number AS key, customer_number IN (SELECT customer_number FROM changed) AS changed
  FROM (SELECT customer_number FROM shop_customers UNION SELECT customer_number FROM customer_extract) k),
runs AS (SELECT *, count(*) FILTER (NOT changed) OVER (ORDER BY key) AS run FROM keys)
SELECT min(key) AS first_key, max(key) AS last_key, count(*) AS changed_keys FROM runs WHERE changed GROUP BY run
"""
