"""The whole flow from one entry point: ingest, refresh, report, publish.

Stages run in order and the first failure stops the run; everything a
finished stage stored stays readable. Run again on the same ``root``, the
ingest leaves complete snapshots alone, the refresh finds no difference
and writes nothing, and the reports are republished with the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.merge import merge_snapshot
from snapmart.plans.contacts import REPORT_OFFICE, office_contacts
from snapmart.plans.orders import orders_per_country, ranked
from snapmart.plans.revenue import line_totals, shipped_2005
from snapmart.session import new_work_dir
from snapmart.sources.ingest import ingest, parquet_tables
from snapmart.sources.snapshots import SnapshotStore, publish


def run_flow(
    spark: SparkSession, source_dir: str, root: str, *, format: str = "parquet"
) -> dict[str, DataFrame]:
    """Run every stage below ``root``; return the tables the run leaves current."""
    store = SnapshotStore(spark, f"{root}/snapshots")
    ingest(store, parquet_tables(spark, source_dir), resume=True)

    merge_snapshot(
        store,
        "product_lines",
        store.read("product_lines_extract"),
        "product_line",
        mode="sync",
        quarantine_path=f"{root}/quarantine/product_lines-{uuid.uuid4().hex[:12]}",
    )

    orders, customers = store.read("shop_orders"), store.read("shop_customers")
    cancelled = ranked(orders_per_country(orders, customers), "count")
    revenue = ranked(
        line_totals(
            store.read("order_details"),
            shipped_2005(orders),
            store.read("product_catalog"),
            store.read("product_lines"),
        ).select("product_line", "revenue"),
        "revenue",
        "product_line",
    )
    contacts = office_contacts(store.read("staff"), REPORT_OFFICE)

    results = f"{root}/results"
    out = {"product_lines": store.read("product_lines")}
    for name, df in (
        ("cancelled_count_by_country", cancelled),
        ("revenue_product_line", revenue),
        (f"office_{REPORT_OFFICE}_contacts", contacts),
    ):
        out[name] = publish(df, f"{results}/{name}", format=format)
    return out


def end_to_end_refresh_and_report(
    spark: SparkSession, source_dir: str, *, root: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Run the flow and report the rows of each table it leaves current."""
    tables = run_flow(spark, source_dir, root or new_work_dir(spark, "flow"), format=format)
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --


def _flow_sql() -> str:
    from snapmart.plans.changes import PRODUCT_LINES_REFRESH_SYNC_SQL
    from snapmart.plans.contacts import OFFICE_CONTACTS_MASKED_SQL
    from snapmart.plans.orders import CANCELLED_BY_COUNTRY_SQL

    revenue = """
      SELECT p.product_line, sum(l.quantity_ordered * l.price_each) AS revenue
      FROM (SELECT DISTINCT * FROM order_details) l
      JOIN shop_orders o ON l.order_number = o.order_number
      JOIN product_catalog p ON l.product_code = p.product_code
      WHERE o.status = 'Shipped'
        AND o.order_date BETWEEN DATE '2005-01-01' AND DATE '2005-12-31'
        AND p.product_line IN (SELECT product_line FROM ({PL}) pl)
      GROUP BY p.product_line""".replace("{PL}", PRODUCT_LINES_REFRESH_SYNC_SQL)
    return f"""
SELECT 'product_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM ({PRODUCT_LINES_REFRESH_SYNC_SQL}) a
UNION ALL SELECT 'cancelled_count_by_country', CAST(count(*) AS BIGINT) FROM ({CANCELLED_BY_COUNTRY_SQL}) b
UNION ALL SELECT 'revenue_product_line', CAST(count(*) AS BIGINT) FROM ({revenue}) c
UNION ALL SELECT 'office_{REPORT_OFFICE}_contacts', CAST(count(*) AS BIGINT) FROM ({OFFICE_CONTACTS_MASKED_SQL}) d
"""


FLOW_TABLE_COUNTS_SQL = _flow_sql()
