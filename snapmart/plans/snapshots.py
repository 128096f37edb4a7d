"""Snapshot jobs: ingest, first-snapshot writes, reads, replacement and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from snapmart.plans.orders import SHIPPED, with_status
from snapmart.schemas import SOURCE_TABLES
from snapmart.session import new_work_dir
from snapmart.sources.ingest import ingest, parquet_tables
from snapmart.sources.snapshots import SnapshotStore, write_new
from snapmart.sources.tables import SourceTables, source_path

# The tables an operational extract consists of (the later extracts excluded).
OPERATIONAL_TABLES = [
    "shop_customers",
    "shop_orders",
    "order_details",
    "product_catalog",
    "product_lines",
    "staff",
    "offices",
    "payments",
]


def ingested_store(
    spark: SparkSession, source_dir: str, tables: list[str] | None = None, store_root: str | None = None
) -> SnapshotStore:
    """A store holding first snapshots of ``tables`` (all source tables by default)."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "store"))
    ingest(store, parquet_tables(spark, source_dir, tables or list(SOURCE_TABLES)), resume=True)
    return store


def ingest_source_snapshots(
    spark: SparkSession, source_dir: str, *, store_root: str | None = None
) -> DataFrame:
    """Copy every source table into a first snapshot; rows stored per table."""
    store = SnapshotStore(spark, store_root or new_work_dir(spark, "store"))
    return ingest(store, parquet_tables(spark, source_dir))


class SourceChanged(RuntimeError):
    """A source table changed during an extract, so its copies may not agree."""


def consistent_source_extract(
    spark: SparkSession, source_dir: str, *, store_root: str | None = None
) -> DataFrame:
    """Copy the operational tables as one extract set, committed together.

    The tables are stored as first snapshots and the set becomes visible
    only when a set marker records every table's committed version, so a
    reader of the set never mixes tables from different extracts. The source
    files are noted before the first is read; if any has changed once all are
    copied, :class:`SourceChanged` is raised and no set is committed. Over a
    database, pass readers whose connections share one transaction snapshot
    (see :func:`snapmart.sources.jdbc.read_jdbc`). Returns table_name,
    version, row_count of the committed set.
    """
    import json

    from snapmart.sources import fs

    store = SnapshotStore(spark, store_root or new_work_dir(spark, "extract"))
    before = {t: fs.state(spark, source_path(source_dir, t)) for t in OPERATIONAL_TABLES}
    ingest(store, parquet_tables(spark, source_dir, OPERATIONAL_TABLES))
    changed = [t for t, files in before.items() if fs.state(spark, source_path(source_dir, t)) != files]
    if changed:
        raise SourceChanged(f"changed while the tables were copied: {', '.join(changed)}")
    versions = {t: store.current_version(t) for t in OPERATIONAL_TABLES}
    fs.write_text(spark, f"{store.root}/_EXTRACT_SET", json.dumps(versions, sort_keys=True))
    counts = store.manifest(OPERATIONAL_TABLES).select("table_name", "row_count")
    vers = spark.createDataFrame(list(versions.items()), "table_name STRING, version INT")
    return counts.join(vers, "table_name").select("table_name", "version", "row_count")


def order_details_snapshot_write(
    spark: SparkSession, source_dir: str, *, path: str | None = None
) -> DataFrame:
    """Write order_details as a first snapshot (refusing an existing path) and read it back."""
    lines = SourceTables(spark, source_dir).order_details
    target = path or f"{new_work_dir(spark, 'snapshot')}/order_details"
    return write_new(lines, target, expected_rows=lines.count())


def snapshot_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored product_catalog snapshot, schema taken from the files."""
    return ingested_store(spark, source_dir, ["product_catalog"]).read("product_catalog")


def orders_snapshot_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the orders snapshot by its shipped orders, written beside the current version."""
    store = ingested_store(spark, source_dir, ["shop_orders"])
    current = store.read("shop_orders")
    store.replace("shop_orders", with_status(current, SHIPPED), derived_from="status = 'Shipped'")
    return store.read("shop_orders")


def snapshot_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files, rows and bytes of every stored snapshot."""
    return ingested_store(spark, source_dir).manifest()




# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

INGEST_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in SOURCE_TABLES
)

ORDER_DETAILS_SNAPSHOT_SQL = "SELECT * FROM order_details"
PRODUCT_CATALOG_SNAPSHOT_SQL = "SELECT * FROM product_catalog"
SHIPPED_ORDERS_SNAPSHOT_SQL = "SELECT * FROM shop_orders WHERE status = 'Shipped'"
