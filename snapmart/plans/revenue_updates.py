"""Stored revenue per product line, kept current from changed orders and product lines.

What is stored covers every product line that the catalog names, listed or not.
So when a line is added to or taken off the list, its revenue is already known,
and only lines of orders that began or ceased to count are ever summed. Each
stored version names the versions of orders and product lines that it reflects.
An update compares these with the current ones, so one that runs again finds
nothing left to do, and one that was stopped starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans.captures import ORDERS_AFTER_UPDATES_SQL, order_updates_batch_upsert
from snapmart.plans.changes import PRODUCT_LINE_KEY, PRODUCT_LINES_REFRESH_SYNC_SQL, refresh
from snapmart.plans.revenue import REVENUE_TYPE, catalog_line_totals, shipped_2005
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import SnapshotStore
from snapmart.sources.tables import SourceTables

TABLE = "revenue_per_catalog_line"
SOURCES = ("shop_orders", "product_lines")
#: Order lines and revenue that count now, that came to count with the last update, and that ceased to.
MEASURES = ("line_count", "revenue", "lines_added", "revenue_added", "lines_removed", "revenue_removed")


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders that count towards revenue in one of two states only: ``change`` is 1 if they came, -1 if they went."""
    both = [shipped_2005(o).select("order_number", F.lit(n).alias("_n")) for o, n in ((before, -1), (after, 1))]
    change = both[0].union(both[1]).groupBy("order_number").agg(F.sum("_n").cast("int").alias("change"))
    return change.where("change != 0")


def updated(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored figures after ``changes``, which has the totals of the lines of changed orders by ``change``."""
    zero = [F.lit(0).cast("long"), F.lit(0).cast(REVENUE_TYPE)]
    came, went = F.col("change") == 1, F.col("change") == -1
    parts = [F.when(c, F.col(m)).otherwise(z) for c in (came, went) for m, z in zip(MEASURES[:2], zero, strict=True)]
    signed = [F.col(m) * F.col("change") for m in MEASURES[:2]]
    changes = changes.select("product_line", *[c.alias(m) for c, m in zip([*signed, *parts], MEASURES, strict=True)])
    before = stored.select("product_line", *MEASURES[:2], *[z.alias(m) for z, m in zip(zero * 2, MEASURES[2:], strict=True)])
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long" if "line" in m else REVENUE_TYPE).alias(m) for m in MEASURES]
    return before.unionByName(changes).groupBy("product_line").agg(*sums)


def report(figures: DataFrame, listed_before: DataFrame, listed_now: DataFrame) -> DataFrame:
    """Old and new revenue of each product line that was or is listed, and what came and went between."""
    lists = [df.select("product_line", F.lit(True).alias(n)) for df, n in ((listed_before, "_was"), (listed_now, "_is"))]
    lines = figures.join(lists[0], "product_line", "left").join(lists[1], "product_line", "left")
    was, now = F.coalesce("_was", F.lit(False)), F.coalesce("_is", F.lit(False))
    lines_before = F.col("line_count") - F.col("lines_added") + F.col("lines_removed")
    before = F.col("revenue") - F.col("revenue_added") + F.col("revenue_removed")
    figures = {
        "old_revenue": F.when(was, before),
        "added": F.when(now, F.when(was, F.col("revenue_added")).otherwise(F.col("revenue"))),
        "removed": F.when(was, F.when(now, F.col("revenue_removed")).otherwise(before)),
        "new_revenue": F.when(now, F.col("revenue")),
    }
    counted = (was & (lines_before > 0)) | (now & (F.col("line_count") > 0))
    return lines.where(counted).select("product_line", *[F.coalesce(c, F.lit(0)).cast(REVENUE_TYPE).alias(n) for n, c in figures.items()])


def update_revenue(store: SnapshotStore, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Bring the stored revenue in line with the current orders and product lines, and report what changed.

    The first call computes and stores it; later ones read only the lines of
    orders that changed since. Without a change, nothing is written.
    """
    now = {s: store.current_version(s) for s in SOURCES}
    if store.current_version(TABLE) is None:
        whole = catalog_line_totals(lines, shipped_2005(store.read("shop_orders")), products).withColumn("change", F.lit(1))
        nothing = whole.select("product_line", *MEASURES[:2]).limit(0)
        store.replace(TABLE, updated(nothing, whole), **now)
        before = now
    else:
        before = {s: store.commit_info(TABLE)[s] for s in SOURCES}
    if before == now:
        unchanged = store.read(TABLE).select("product_line", *MEASURES[:2])
        unchanged = unchanged.select("*", *[F.lit(0).alias(m) for m in MEASURES[2:]])
        return report(unchanged, *[store.read("product_lines")] * 2)
    orders = changed_orders(*[store.read("shop_orders", v["shop_orders"]) for v in (before, now)])
    changes = catalog_line_totals(lines, orders, products, ("change",))
    store.replace(TABLE, updated(store.read(TABLE), changes), **now)
    return report(store.read(TABLE), *[store.read("product_lines", v["product_lines"]) for v in (before, now)])


def revenue_from_changes(spark: SparkSession, source_dir: str, *, store_root: str | None = None) -> DataFrame:
    """Store revenue per product line, refresh orders and product lines, and update the stored revenue from the changes."""
    t = SourceTables(spark, source_dir)
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "store-revenue"))
    for source in SOURCES:
        if store.current_version(source) is None:
            store.create(source, t.table(source))
    if store.current_version(TABLE) is None:
        update_revenue(store, t.order_details, t.product_catalog)
    order_updates_batch_upsert(spark, source_dir, store_root=store.root)
    refresh(spark, source_dir, "product_lines", "product_lines_extract", PRODUCT_LINE_KEY, mode="sync", store_root=store.root)
    return update_revenue(store, t.order_details, t.product_catalog)


# -- SQL stating the job's result over the source tables as views (checked in DuckDB) --

REVENUE_FROM_CHANGES_SQL = f"""
WITH new_orders AS ({ORDERS_AFTER_UPDATES_SQL}), new_lines AS ({PRODUCT_LINES_REFRESH_SYNC_SQL}),
sold AS (
  SELECT l.order_number, p.product_line, l.quantity_ordered * l.price_each AS amount
  FROM (SELECT DISTINCT * FROM order_details) l JOIN product_catalog p ON l.product_code = p.product_code),
states AS (
  SELECT product_line, coalesce(amount, 0) AS amount,
         order_number IN (SELECT order_number FROM shop_orders WHERE status = 'Shipped' AND year(order_date) = 2005)
           AND product_line IN (SELECT product_line FROM product_lines) AS was,
         order_number IN (SELECT order_number FROM new_orders WHERE status = 'Shipped' AND year(order_date) = 2005)
           AND product_line IN (SELECT product_line FROM new_lines) AS now
  FROM sold WHERE product_line IS NOT NULL)
SELECT product_line,
       CAST(coalesce(sum(amount) FILTER (was), 0) AS DECIMAL(31,2)) AS old_revenue,
       CAST(coalesce(sum(amount) FILTER (now AND NOT was), 0) AS DECIMAL(31,2)) AS added,
       CAST(coalesce(sum(amount) FILTER (was AND NOT now), 0) AS DECIMAL(31,2)) AS removed,
       CAST(coalesce(sum(amount) FILTER (now), 0) AS DECIMAL(31,2)) AS new_revenue
FROM states WHERE was OR now GROUP BY product_line
"""
