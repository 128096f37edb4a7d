"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.plans.orders import SHIPPED, in_small_parts, with_status
from snapmart.sources.tables import SourceTables


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame, keep: int = 5) -> DataFrame:
    """For each product the ``keep`` others that most of ``orders`` hold with it, ties by code.

    Pairs are counted once for both directions and before any ranking, so a best-selling product costs its
    ranking one row for each other product.
    """
    items = in_small_parts(lines.select("order_number", "product_code")).join(orders.select("order_number"), "order_number")
    items = items.distinct().join(products.select("product_code"), "product_code", "left_semi")
    others = items.select("order_number", F.col("product_code").alias("related_product_code"))
    pairs = items.join(others, "order_number").where("product_code < related_product_code")
    pairs = pairs.groupBy("product_code", "related_product_code").agg(F.count("*").alias("orders_together"))
    mirrored = pairs.select(F.col("related_product_code").alias("product_code"), F.col("product_code").alias("related_product_code"), "orders_together")
    pairs = pairs.unionByName(mirrored)
    best = Window.partitionBy("product_code").orderBy(F.col("orders_together").desc(), "related_product_code")
    return pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= keep)


def related_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought with each product, over shipped orders."""
    t = SourceTables(spark, source_dir)
    return bought_together(with_status(t.shop_orders, SHIPPED), t.order_details, t.product_catalog)


RELATED_PRODUCTS_SQL = """
WITH items AS (
  SELECT DISTINCT order_number, product_code FROM order_details
  WHERE order_number IN (SELECT order_number FROM shop_orders WHERE status = 'Shipped')
    AND product_code IN (SELECT product_code FROM product_catalog)),
pairs AS (
  SELECT a.product_code, b.product_code AS related_product_code, count(*) AS orders_together
  FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_code <> b.product_code
  GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY product_code ORDER BY orders_together DESC, related_product_code) AS INT) AS position
FROM pairs QUALIFY position <= 5
"""
