"""Refresh the stored tables, republish the rankings and tell which published figures changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans.captures import ORDERS_AFTER_UPDATES_SQL, order_updates_batch_upsert
from snapmart.plans.changes import (
    CUSTOMER_KEY,
    CUSTOMER_SNAPSHOT_REFRESH_SYNC_SQL,
    PRODUCT_LINE_KEY,
    PRODUCT_LINES_REFRESH_SYNC_SQL,
    refresh,
)
from snapmart.plans.orders import orders_per_country, ranked
from snapmart.plans.revenue import line_totals, shipped_2005
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import publish
from snapmart.sources.tables import SourceTables

VALUE = "decimal(31,2)"
#: Each published ranking's label and measure.
RANKINGS = {"cancelled_count_by_country": ("country", "count"), "revenue_product_line": ("product_line", "revenue")}


def rankings(orders: DataFrame, customers: DataFrame, product_lines: DataFrame, t: SourceTables) -> dict[str, DataFrame]:
    """Both rankings; order lines and the catalog come from ``t``."""
    revenue = line_totals(t.order_details, shipped_2005(orders), t.product_catalog, product_lines)
    return {
        "cancelled_count_by_country": ranked(orders_per_country(orders, customers), "count"),
        "revenue_product_line": ranked(revenue.select("product_line", "revenue"), "revenue", "product_line"),
    }


def changed_figures(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Groups whose value differs between two states of the rankings; a missing group counts as null."""
    parts = []
    for name, (label, measure) in RANKINGS.items():
        for state, df in (("old_value", old[name]), ("new_value", new[name])):
            values = [(F.col(measure) if c == state else F.lit(None)).cast(VALUE).alias(c) for c in ("old_value", "new_value")]
            parts.append(df.select(F.lit(name).alias("report"), F.col(label).alias("label"), *values))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    paired = every.groupBy("report", "label").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return paired.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def refresh_all_and_restate_reports(
    spark: SparkSession, source_dir: str, *, root: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Store new versions of orders, customers and product lines, publish both rankings, return what changed."""
    root = root or new_work_dir(spark, "restatement")
    t, snapshots = SourceTables(spark, source_dir), f"{root}/snapshots"
    old = rankings(t.shop_orders, t.shop_customers, t.product_lines, t)
    orders = order_updates_batch_upsert(spark, source_dir, store_root=snapshots)
    for table, extract, key in (
        ("shop_customers", "customer_extract", CUSTOMER_KEY),
        ("product_lines", "product_lines_extract", PRODUCT_LINE_KEY),
    ):
        store, _ = refresh(spark, source_dir, table, extract, key, mode="sync", store_root=snapshots)
    new = rankings(orders, store.read("shop_customers"), store.read("product_lines"), t)
    published = {name: publish(df, f"{root}/results/{name}", format=format) for name, df in new.items()}
    return changed_figures(old, published)


# -- SQL stating the job's result over the source tables as views (checked in DuckDB) --


def _figures_sql(orders: str, customers: str, product_lines: str) -> str:
    return f"""
  SELECT 'cancelled_count_by_country' AS report, c.country AS label, CAST(count(*) AS DECIMAL(31,2)) AS value
  FROM {orders} o JOIN {customers} c ON o.customer_number = c.customer_number
  WHERE o.status = 'Cancelled' GROUP BY c.country
  UNION ALL
  SELECT 'revenue_product_line', p.product_line, CAST(sum(l.quantity_ordered * l.price_each) AS DECIMAL(31,2))
  FROM (SELECT DISTINCT * FROM order_details) l
  JOIN {orders} o ON l.order_number = o.order_number
  JOIN product_catalog p ON l.product_code = p.product_code
  WHERE o.status = 'Shipped' AND o.order_date BETWEEN DATE '2005-01-01' AND DATE '2005-12-31'
    AND p.product_line IN (SELECT product_line FROM {product_lines} listed)
  GROUP BY p.product_line"""


RESTATED_FIGURES_SQL = f"""
WITH new_orders AS ({ORDERS_AFTER_UPDATES_SQL}),
     new_customers AS ({CUSTOMER_SNAPSHOT_REFRESH_SYNC_SQL}),
     new_lines AS ({PRODUCT_LINES_REFRESH_SYNC_SQL}),
     old AS ({_figures_sql("shop_orders", "shop_customers", "product_lines")}),
     new AS ({_figures_sql("new_orders", "new_customers", "new_lines")})
SELECT coalesce(old.report, new.report) AS report, coalesce(old.label, new.label) AS label,
       old.value AS old_value, new.value AS new_value
FROM old FULL JOIN new ON old.report = new.report AND old.label IS NOT DISTINCT FROM new.label
WHERE old.value IS DISTINCT FROM new.value
"""
