"""Sets of products that are often bought together.

A set can only be frequent if each part of it is. So sets grow one product at a
time: an order that holds a frequent set keeps with it only those further products
that are frequent together with it. Only what was found frequent is carried on, so
the work follows the frequent sets, not all that an order could form.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans.orders import SHIPPED, in_small_parts, with_status
from snapmart.session import Staged
from snapmart.sources.tables import SourceTables

LEAST_ORDERS = 20
LEAST_PRODUCTS = 3
# Orders with one set that may grow by one product: so many to count fit into one task's memory with room to spare.
GROWN_PER_TASK = 1_000_000


def ordered_products(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each product of the catalog that one of ``orders`` holds, once per order."""
    # A semi join would be moved to before the lines are dealt out, where tasks are large.
    items = in_small_parts(lines.select("order_number", "product_code")).join(orders.select("order_number"), "order_number")
    return items.distinct().join(products.select("product_code"), "product_code", "left_semi")


def numbered_products(items: DataFrame, least_orders: int) -> DataFrame:
    """Products in ``least_orders`` orders or more, numbered from the rarest to the most frequent."""
    counts = items.groupBy("product_code").agg(F.count("*").alias("order_count")).where(F.col("order_count") >= least_orders)
    return counts.orderBy("order_count", "product_code").withColumn("product", F.monotonically_increasing_id())


def one_larger(held: DataFrame) -> DataFrame:
    """Each ``set`` with one more product of its ``rest``, and what comes after that product, if anything does."""
    each = held.select("set", "rest", F.posexplode("rest").alias("at", "next")).where(F.col("at") < F.size("rest") - 1)
    return each.select(F.array_append("set", F.col("next")).alias("set"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))


def frequent_sets(items: DataFrame, least_orders: int = LEAST_ORDERS, least_products: int = LEAST_PRODUCTS) -> DataFrame:
    """All sets of ``least_products`` products or more that ``least_orders`` orders contain, with the exact number of orders.

    ``items`` has distinct rows of ``order_number`` and ``product_code``. A set
    is listed in ascending order of its codes. A few jobs run for each size of set.
    """
    spark = items.sparkSession
    items = Staged(spark, items, "items").df
    products = Staged(spark, numbered_products(items, least_orders), "products").df
    found = [products.select(F.array("product").alias("set"), "order_count")]
    # A row is an order that holds all of ``set``; ``rest`` are its products that may follow, the most frequent last.
    # Sets of a product that most orders hold thus begin with rarer ones, and no set has a large share of the rows.
    rests = items.join(products, "product_code").groupBy("order_number").agg(F.sort_array(F.collect_list("product")).alias("rest"))
    held = rests.select(F.array().cast("array<bigint>").alias("set"), "rest")
    while True:
        held = Staged(spark, held.where(F.size("rest") > 1), f"orders-with-sets-of-{len(found) - 1}").df
        # Few compressed bytes hold very many rows, so tasks are made by what they count, not by size.
        grown = held.agg(F.sum(F.size("rest").cast("bigint") * (F.size("rest") - 1) / 2)).first()[0] or 0
        parts = max(1, math.ceil(grown / GROWN_PER_TASK))
        dealt = one_larger(held.repartition(parts, "set", F.get("rest", F.lit(0))))
        counts = dealt.select("set", F.explode("rest").alias("next")).groupBy("set", "next").agg(F.count("*").alias("order_count"))
        frequent = Staged(spark, counts.where(F.col("order_count") >= least_orders), f"sets-of-{len(found) + 1}").df
        if frequent.isEmpty():
            break
        found.append(frequent.select(F.array_append("set", F.col("next")).alias("set"), "order_count"))
        following = frequent.repartition(parts, "set").groupBy("set").agg(F.collect_list("next").alias("following"))
        kept = one_larger(held).repartition(parts, "set").join(following, "set")
        held = kept.select("set", F.array_intersect("rest", "following").alias("rest"))
    listed = reduce(DataFrame.unionByName, found).where(F.size("set") >= least_products)
    codes = listed.select("set", "order_count", F.explode("set").alias("product")).join(products.select("product", "product_code"), "product")
    named = codes.groupBy("set", "order_count").agg(F.sort_array(F.collect_list("product_code")).alias("products"))
    return named.select("products", F.size("products").alias("product_count"), "order_count")


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more products that at least twenty shipped orders contain."""
    t = SourceTables(spark, source_dir)
    return frequent_sets(ordered_products(with_status(t.shop_orders, SHIPPED), t.order_details, t.product_catalog))


FREQUENT_BASKETS_SQL = """
WITH RECURSIVE items AS (
  SELECT DISTINCT order_number, product_code FROM order_details
  WHERE order_number IN (SELECT order_number FROM shop_orders WHERE status = 'Shipped')
    AND product_code IN (SELECT product_code FROM product_catalog)),
sets AS (
  SELECT order_number, [product_code] AS products, product_code AS last FROM items
  UNION ALL
  SELECT order_number, list_append(s.products, i.product_code), i.product_code
  FROM sets s JOIN items i USING (order_number) WHERE i.product_code > s.last)
SELECT products, CAST(len(products) AS INT) AS product_count, count(*) AS order_count
FROM sets WHERE len(products) >= 3 GROUP BY products HAVING count(*) >= 20
"""
