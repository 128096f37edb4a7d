"""Payments set against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.functions.amounts import line_amount
from snapmart.operators.asof import with_latest
from snapmart.plans.orders import CANCELLED, distinct_lines, in_small_parts
from snapmart.sources.tables import SourceTables

MONEY = "decimal(31,2)"


def order_amounts(lines: DataFrame) -> DataFrame:
    """The amount of each order that has lines: ``order_number`` and ``_sum``, null if no line has an amount."""
    distinct = distinct_lines(in_small_parts(lines.select("order_number", "product_code", "quantity_ordered", "price_each")))
    return distinct.groupBy("order_number").agg(F.sum(line_amount("quantity_ordered", "price_each")).alias("_sum"))


def open_orders(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders that a customer's payments, settling the oldest first, do not cover in full.

    Running totals are made from daily ones, so that a customer with a large
    share of all orders is split by day.
    """
    counted = (
        orders.where(~F.col("status").eqNullSafe(F.lit(CANCELLED)))
        .select("order_number", "customer_number", "order_date")
        .join(order_amounts(lines), "order_number", "left")
        .withColumn("order_amount", F.coalesce("_sum", F.lit(0)).cast(MONEY))
        .drop("_sum")
    )
    paid = payments.distinct().groupBy("customer_number").agg(F.sum("amount").alias("_paid"))
    before = Window.partitionBy("customer_number").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = counted.groupBy("customer_number", "order_date").agg(F.sum("order_amount").alias("_day"))
    days = days.withColumn("_before", F.sum("_day").over(before)).join(paid, "customer_number", "left")
    days = days.select(
        "customer_number", "order_date", (F.coalesce("_before", F.lit(0)) - F.coalesce("_paid", F.lit(0))).cast(MONEY).alias("_owed")
    )
    within = Window.partitionBy("customer_number", "order_date").orderBy("order_number")
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("order_amount").over(within) + F.col("_owed")
    return (
        counted.join(days, ["customer_number", "order_date"])
        .withColumn("open_amount", F.least(F.col("order_amount"), total.cast(MONEY)))
        .where("open_amount > 0")
        .select("order_number", "customer_number", "order_date", "order_amount", "open_amount")
    )


def unpaid_orders_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders not fully paid, with what is still open."""
    t = SourceTables(spark, source_dir)
    return open_orders(t.shop_orders, t.order_details, t.payments)


def latest_order_before_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment with its customer's latest order placed on or before that day."""
    t = SourceTables(spark, source_dir)
    orders = t.shop_orders.select("customer_number", "order_date", "order_number")
    return with_latest(t.payments.distinct(), orders, "customer_number", at="payment_date", since="order_date", number="order_number")


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

LATEST_ORDER_BEFORE_PAYMENT_SQL = """
SELECT p.*, o.order_number, o.order_date
FROM (SELECT DISTINCT * FROM payments) p
LEFT JOIN shop_orders o ON o.customer_number = p.customer_number AND o.order_date <= p.payment_date
QUALIFY row_number() OVER (PARTITION BY p.customer_number, p.check_number ORDER BY o.order_date DESC, o.order_number DESC) = 1
"""

UNPAID_ORDERS_SQL = """
WITH amounts AS (
  SELECT order_number, sum(quantity_ordered * price_each) AS amount
  FROM (SELECT DISTINCT * FROM order_details) d GROUP BY order_number),
paid AS (SELECT customer_number, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments) p GROUP BY customer_number),
running AS (
  SELECT o.order_number, o.customer_number, o.order_date, coalesce(a.amount, 0) AS order_amount,
         sum(coalesce(a.amount, 0)) OVER (PARTITION BY o.customer_number ORDER BY o.order_date, o.order_number) AS total
  FROM shop_orders o LEFT JOIN amounts a ON a.order_number = o.order_number
  WHERE o.status IS DISTINCT FROM 'Cancelled')
SELECT order_number, r.customer_number, order_date, CAST(order_amount AS DECIMAL(31,2)) AS order_amount,
       CAST(least(order_amount, total - coalesce(paid, 0)) AS DECIMAL(31,2)) AS open_amount
FROM running r LEFT JOIN paid p ON p.customer_number = r.customer_number
WHERE least(order_amount, total - coalesce(paid, 0)) > 0
"""
