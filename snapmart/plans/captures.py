"""Batch jobs over order change captures (``order_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.changes import INSERT, UPDATE, compare_latest, latest_per_key
from snapmart.operators.merge import store_labelled
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import SnapshotStore
from snapmart.sources.tables import SourceTables


def latest_captures(captures: DataFrame) -> DataFrame:
    """The latest capture per order, all columns including ``extracted_at``."""
    return latest_per_key(captures, "order_number", "extracted_at")


def order_updates_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per captured order: its latest capture."""
    return latest_captures(SourceTables(spark, source_dir).order_updates)


def order_updates_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose latest capture is new ('insert') or differs from the snapshot ('update')."""
    t = SourceTables(spark, source_dir)
    flagged = compare_latest(t.order_updates, t.shop_orders, "order_number", "extracted_at")
    return flagged.where(F.col("_change").isin(INSERT, UPDATE)).withColumnRenamed("_change", "change_type")


def order_updates_batch_upsert(
    spark: SparkSession, source_dir: str, *, store_root: str | None = None
) -> DataFrame:
    """Store a new orders version with every order's latest capture applied; nothing deleted."""
    t = SourceTables(spark, source_dir)
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "store-orders"))
    if store.current_version("shop_orders") is None:
        store.create("shop_orders", t.shop_orders)
    current = store.read("shop_orders")
    flagged = compare_latest(t.order_updates, current, "order_number", "extracted_at")
    store_labelled(store, "shop_orders", flagged, "order_number", mode="upsert")
    return store.read("shop_orders")


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

ORDER_UPDATES_LATEST_SQL = """
SELECT order_number, order_date, required_date, shipped_date, status, comments,
       customer_number, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY extracted_at DESC) AS rn
      FROM order_updates) r
WHERE rn = 1
"""

_LATEST = f"""
WITH latest AS (
  SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number
  FROM ({ORDER_UPDATES_LATEST_SQL}) x)
"""

ORDERS_AFTER_UPDATES_SQL = _LATEST + """
SELECT * FROM latest
UNION ALL
SELECT o.* FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_number = o.order_number)
"""

ORDER_UPDATES_CHANGE_FEED_SQL = _LATEST + """,
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM shop_orders)
SELECT c.*, CASE WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_number = c.order_number)
                 THEN 'update' ELSE 'insert' END AS change_type
FROM changed c
"""

CANCELLED_BY_COUNTRY_AFTER_UPDATES_SQL = f"""
SELECT c.country, count(*) AS count
FROM ({ORDERS_AFTER_UPDATES_SQL}) o JOIN shop_customers c ON o.customer_number = c.customer_number
WHERE o.status = 'Cancelled'
GROUP BY c.country
"""
