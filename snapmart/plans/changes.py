"""Change detection and refresh jobs for customers and product lines.

The fresh extracts (``customer_extract``, ``product_lines_extract``) are
compared with the stored tables (``shop_customers``, ``product_lines``) by
key. Exact repeats in an extract count once; a NULL key or a key carrying
two different rows is quarantined and the snapshot's row for it stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.changes import (
    change_counts,
    change_feed,
    changed_rows,
    key_report,
    keys_absent,
    keys_present,
    resolve_source,
    rows_without_equal,
)
from snapmart.operators.merge import MergeResult, merge_snapshot
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import SnapshotStore
from snapmart.sources.tables import SourceTables

CUSTOMER_KEY = "customer_number"
PRODUCT_LINE_KEY = "product_line"


def refresh(
    spark: SparkSession,
    source_dir: str,
    table: str,
    extract: str,
    key: str,
    *,
    mode: str,
    store_root: str | None = None,
) -> tuple[SnapshotStore, MergeResult]:
    """Refresh the snapshot of ``table`` from ``extract`` and return the store and result.

    With no ``store_root`` a fresh store is made and ``table`` is stored as
    its first snapshot; with one, its current version is refreshed (the
    first snapshot is created only if the table has none).
    """
    t = SourceTables(spark, source_dir)
    root = store_root or new_work_dir(spark, f"store-{table}")
    store = SnapshotStore(spark, root)
    if store.current_version(table) is None:
        store.create(table, t.table(table))
    result = merge_snapshot(
        store,
        table,
        t.table(extract),
        key,
        mode=mode,
        quarantine_path=f"{new_work_dir(spark, 'quarantine')}/{table}",
    )
    return store, result


def _refreshed(spark, source_dir, table, extract, key, mode, store_root=None) -> DataFrame:
    store, _ = refresh(spark, source_dir, table, extract, key, mode=mode, store_root=store_root)
    return store.read(table)


# -- customers ---------------------------------------------------------------------------


def changed_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct extract rows with no identical snapshot row (no key used)."""
    t = SourceTables(spark, source_dir)
    return changed_rows(t.customer_extract, t.shop_customers)


def extract_and_snapshot_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract row followed by every snapshot row, matched by column name."""
    t = SourceTables(spark, source_dir)
    return t.customer_extract.unionByName(t.shop_customers)


def customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserts, updates and deletes between the customer extract and snapshot."""
    t = SourceTables(spark, source_dir)
    return change_feed(t.customer_extract, t.shop_customers, CUSTOMER_KEY)


def customer_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of customer keys per change type (all three types listed)."""
    return change_counts(customer_change_feed(spark, source_dir))


def customer_snapshot_refresh_sync(
    spark: SparkSession, source_dir: str, *, store_root: str | None = None
) -> DataFrame:
    """Store a new customer snapshot version in line with the extract.

    With ``store_root`` the store's current version is refreshed; a rerun
    after a stop starts from the last committed version and ignores folders
    of the interrupted write, and a rerun after success writes nothing.
    """
    return _refreshed(
        spark, source_dir, "shop_customers", "customer_extract", CUSTOMER_KEY, "sync", store_root
    )


def customer_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a new customer snapshot version with the extract applied as an upsert."""
    return _refreshed(spark, source_dir, "shop_customers", "customer_extract", CUSTOMER_KEY, "upsert")


def extract_key_validation(
    spark: SparkSession, source_dir: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Extract keys that cannot be merged, written to a quarantine table and read back."""
    extract = SourceTables(spark, source_dir).customer_extract
    path = quarantine_path or f"{new_work_dir(spark, 'quarantine')}/customer_extract"
    key_report(extract, CUSTOMER_KEY).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def extract_snapshot_value_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and old credit limit and country of every customer in both tables."""
    t = SourceTables(spark, source_dir)
    # Validity is judged on whole rows; only two values are carried on.
    new = resolve_source(t.customer_extract, CUSTOMER_KEY).where("_valid").select(
        CUSTOMER_KEY,
        F.col("_row.credit_limit").alias("new_credit_limit"),
        F.col("_row.country").alias("new_country"),
    )
    old = t.shop_customers.select(
        CUSTOMER_KEY,
        F.col("credit_limit").alias("old_credit_limit"),
        F.col("country").alias("old_country"),
    )
    return new.join(old, CUSTOMER_KEY)


def customers_deleted_at_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot customers whose key no extract row carries."""
    t = SourceTables(spark, source_dir)
    return keys_absent(t.shop_customers, t.customer_extract, CUSTOMER_KEY)


def snapshot_customers_in_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot customers whose key the extract carries, with the snapshot's values."""
    t = SourceTables(spark, source_dir)
    return keys_present(t.shop_customers, t.customer_extract, CUSTOMER_KEY)


def customers_without_equal_extract_row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot customers that no extract row equals under plain ``=``."""
    t = SourceTables(spark, source_dir)
    return rows_without_equal(t.shop_customers, t.customer_extract)


# -- product lines ---------------------------------------------------------------------


def product_lines_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserts, updates and deletes between the product line extract and snapshot."""
    t = SourceTables(spark, source_dir)
    return change_feed(t.product_lines_extract, t.product_lines, PRODUCT_LINE_KEY)


def product_lines_refresh_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a new product_lines version in line with the extract."""
    return _refreshed(
        spark, source_dir, "product_lines", "product_lines_extract", PRODUCT_LINE_KEY, "sync"
    )


def product_lines_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a new product_lines version with the extract applied as an upsert."""
    return _refreshed(
        spark, source_dir, "product_lines", "product_lines_extract", PRODUCT_LINE_KEY, "upsert"
    )


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --


def _resolved(source: str, key: str) -> str:
    """CTEs: ``s`` distinct source rows, ``sv`` rows of valid keys."""
    return f"""
WITH s AS (SELECT DISTINCT * FROM {source}),
     valid AS (SELECT {key} FROM s WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1),
     sv AS (SELECT * FROM s WHERE {key} IN (SELECT {key} FROM valid))
"""


def feed_sql(source: str, target: str, key: str) -> str:
    """Inserts and updates of valid source keys, deletes of keys absent from the source."""
    return _resolved(source, key) + f""",
     changed AS (SELECT * FROM sv EXCEPT SELECT * FROM {target})
SELECT c.*, CASE WHEN EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = c.{key})
                 THEN 'update' ELSE 'insert' END AS change_type
FROM changed c
UNION ALL
SELECT t.*, 'delete' AS change_type FROM {target} t
WHERE NOT EXISTS (SELECT 1 FROM {source} x WHERE x.{key} = t.{key})
"""


def sync_sql(source: str, target: str, key: str) -> str:
    """Valid source rows, plus target rows of quarantined keys."""
    return _resolved(source, key) + f"""
SELECT * FROM sv
UNION ALL
SELECT t.* FROM {target} t
WHERE EXISTS (SELECT 1 FROM s WHERE s.{key} = t.{key})
  AND NOT EXISTS (SELECT 1 FROM sv WHERE sv.{key} = t.{key})
"""


def upsert_sql(source: str, target: str, key: str) -> str:
    """Valid source rows, plus every target row whose key has no valid source row."""
    return _resolved(source, key) + f"""
SELECT * FROM sv
UNION ALL
SELECT t.* FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM sv WHERE sv.{key} = t.{key})
"""


CUSTOMER_CHANGE_FEED_SQL = feed_sql("customer_extract", "shop_customers", CUSTOMER_KEY)

CUSTOMER_CHANGE_COUNTS_SQL = f"""
WITH feed AS ({CUSTOMER_CHANGE_FEED_SQL}),
     kinds AS (SELECT * FROM (VALUES ('insert'), ('update'), ('delete')) v(change_type))
SELECT k.change_type, CAST(count(f.change_type) AS BIGINT) AS row_count
FROM kinds k LEFT JOIN feed f ON f.change_type = k.change_type
GROUP BY k.change_type
"""

CUSTOMER_SNAPSHOT_REFRESH_SYNC_SQL = sync_sql("customer_extract", "shop_customers", CUSTOMER_KEY)
CUSTOMER_MERGE_UPSERT_SQL = upsert_sql("customer_extract", "shop_customers", CUSTOMER_KEY)
PRODUCT_LINES_CHANGE_FEED_SQL = feed_sql("product_lines_extract", "product_lines", PRODUCT_LINE_KEY)
PRODUCT_LINES_REFRESH_SYNC_SQL = sync_sql("product_lines_extract", "product_lines", PRODUCT_LINE_KEY)
PRODUCT_LINES_MERGE_UPSERT_SQL = upsert_sql("product_lines_extract", "product_lines", PRODUCT_LINE_KEY)

CHANGED_CUSTOMER_ROWS_SQL = """
SELECT * FROM customer_extract EXCEPT SELECT * FROM shop_customers
"""

EXTRACT_AND_SNAPSHOT_UNION_SQL = """
SELECT * FROM customer_extract UNION ALL SELECT * FROM shop_customers
"""

EXTRACT_KEY_VALIDATION_SQL = """
SELECT customer_number,
       CASE WHEN customer_number IS NULL THEN 'null_key' ELSE 'conflicting_rows' END AS reason,
       CAST(sum(c) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT customer_number, count(*) AS c FROM customer_extract
      GROUP BY customer_number, customer_name, contact_last_name, contact_first_name, phone,
               address_line1, address_line2, city, state, postal_code, country,
               sales_rep_employee_number, credit_limit) r
GROUP BY customer_number
HAVING customer_number IS NULL OR count(*) > 1
"""

EXTRACT_SNAPSHOT_VALUE_PAIRS_SQL = _resolved("customer_extract", CUSTOMER_KEY) + """
SELECT sv.customer_number, sv.credit_limit AS new_credit_limit, sv.country AS new_country,
       t.credit_limit AS old_credit_limit, t.country AS old_country
FROM sv JOIN shop_customers t ON sv.customer_number = t.customer_number
"""

CUSTOMERS_DELETED_AT_SOURCE_SQL = """
SELECT * FROM shop_customers t
WHERE NOT EXISTS (SELECT 1 FROM customer_extract s WHERE s.customer_number = t.customer_number)
"""

SNAPSHOT_CUSTOMERS_IN_EXTRACT_SQL = """
SELECT * FROM shop_customers t
WHERE EXISTS (SELECT 1 FROM customer_extract s WHERE s.customer_number = t.customer_number)
"""

CUSTOMERS_WITHOUT_EQUAL_EXTRACT_ROW_SQL = """
SELECT * FROM shop_customers t
WHERE NOT EXISTS (
  SELECT 1 FROM customer_extract s
  WHERE s.customer_number = t.customer_number AND s.customer_name = t.customer_name
    AND s.contact_last_name = t.contact_last_name AND s.contact_first_name = t.contact_first_name
    AND s.phone = t.phone AND s.address_line1 = t.address_line1
    AND s.address_line2 = t.address_line2 AND s.city = t.city AND s.state = t.state
    AND s.postal_code = t.postal_code AND s.country = t.country
    AND s.sales_rep_employee_number = t.sales_rep_employee_number
    AND s.credit_limit = t.credit_limit)
"""
