"""Referential checks: rows whose references dangle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.session import new_work_dir
from snapmart.sources.tables import SourceTables

# check name -> (referencing table, column, referenced table, column)
REFERENCES = {
    "line_order": ("order_details", "order_number", "shop_orders", "order_number"),
    "line_product": ("order_details", "product_code", "product_catalog", "product_code"),
    "order_customer": ("shop_orders", "customer_number", "shop_customers", "customer_number"),
    "product_line": ("product_catalog", "product_line", "product_lines", "product_line"),
    "staff_office": ("staff", "office_code", "offices", "office_code"),
}


def dangling(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` matches no ``parent_column`` value.

    The referenced values are first reduced to one row each (combined before
    the shuffle, so a value on a tenth of all rows costs one row per task),
    checked against the parent, and the few missing values then pick their
    rows out of ``child`` with a semi join, which adaptive execution
    broadcasts when the missing values are few. ``child`` itself is scanned
    twice and never shuffled whole.
    """
    values = child.where(F.col(column).isNotNull()).select(column).distinct()
    known = parent.select(F.col(parent_column).alias(column))
    missing = values.join(known, column, "left_anti")
    return child.join(missing, column, "left_semi")


def order_reference_check(
    spark: SparkSession, source_dir: str, *, quarantine_root: str | None = None
) -> DataFrame:
    """Dangling rows per reference, written to quarantine tables and counted.

    Each check's dangling rows go to ``<quarantine_root>/<check_name>``; the
    counts are read back from those tables. Anti joins on a hot key (a
    best-selling product) are split by adaptive execution's skew handling.
    """
    t = SourceTables(spark, source_dir)
    root = quarantine_root or new_work_dir(spark, "quarantine-references")
    counts = []
    for name, (child, col, parent, pcol) in REFERENCES.items():
        path = f"{root}/{name}"
        dangling(t.table(child), col, t.table(parent), pcol).write.mode("errorifexists").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("dangling_rows")).select(
                F.lit(name).alias("check_name"), F.col("dangling_rows").cast("bigint")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

ORDER_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS dangling_rows FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for name, (child, col, parent, pcol) in REFERENCES.items()
)
