"""Every state an order has had, and when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.schemas import ORDER_COLUMNS
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import write_new
from snapmart.sources.tables import SourceTables


def order_states(orders: DataFrame, captures: DataFrame) -> DataFrame:
    """The stored order and its captures in time order, equal neighbours merged, with the period of each state."""
    stored = orders.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    later = captures.select(*ORDER_COLUMNS, F.col("extracted_at").alias("valid_from"))
    by_time = Window.partitionBy("order_number").orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*ORDER_COLUMNS)
    states = stored.unionByName(later).withColumn("_before", F.lag(state).over(by_time))
    return (
        states.where(~F.col("_before").eqNullSafe(state))
        .withColumn("valid_to", F.lead("valid_from").over(by_time))
        .select(*ORDER_COLUMNS, "valid_from", "valid_to")
    )


def order_state_history(spark: SparkSession, source_dir: str, *, path: str | None = None) -> DataFrame:
    """Store the history of all orders as a table and read it back."""
    t = SourceTables(spark, source_dir)
    return write_new(order_states(t.shop_orders, t.order_updates), path or f"{new_work_dir(spark, 'history')}/order_states")


ORDER_STATE_HISTORY_SQL = """
WITH states AS (
  SELECT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM shop_orders
  UNION ALL SELECT DISTINCT * FROM order_updates),
compared AS (
  SELECT *, lag(order_number) OVER w IS NULL
            OR lag(order_date) OVER w IS DISTINCT FROM order_date
            OR lag(required_date) OVER w IS DISTINCT FROM required_date
            OR lag(shipped_date) OVER w IS DISTINCT FROM shipped_date
            OR lag(status) OVER w IS DISTINCT FROM status
            OR lag(comments) OVER w IS DISTINCT FROM comments
            OR lag(customer_number) OVER w IS DISTINCT FROM customer_number AS is_new
  FROM states WINDOW w AS (PARTITION BY order_number ORDER BY valid_from NULLS FIRST))
SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number, valid_from,
       lead(valid_from) OVER (PARTITION BY order_number ORDER BY valid_from NULLS FIRST) AS valid_to
FROM compared WHERE is_new
"""
