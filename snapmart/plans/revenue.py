"""Order-line revenue and units by product line.

A line counts once however often it was delivered, and only when its order,
its product and the product's listed product line all exist (product lines
compare exactly: NULL, differently cased or unlisted lines drop out).
Amounts are exact decimals: quantity x unit price, DECIMAL(21,2) per line
and DECIMAL(31,2) summed.

Lines are first reduced to the qualifying orders, de-duplicated, and
summed per product *before* meeting the catalog, so a best-selling product
on a tenth of all lines reaches the catalog join as one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.amounts import line_amount
from snapmart.plans.orders import (
    REPORT_YEAR,
    SHIPPED,
    distinct_lines,
    in_small_parts,
    placed_between,
    ranked,
    with_status,
    year_bounds,
)
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import publish
from snapmart.sources.tables import SourceTables

REVENUE_TYPE = "decimal(31,2)"


def listed_products(products: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Catalog products whose product_line is exactly a listed product line."""
    lines = product_lines.select("product_line")
    return products.select("product_code", "product_line").join(lines, "product_line", "left_semi")


def catalog_line_totals(
    lines: DataFrame, orders: DataFrame, products: DataFrame, order_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Order lines, units and revenue per product line of the catalog, listed or not, over ``orders``.

    ``orders`` may be pre-filtered; its filters reach the Parquet scan.
    Output: product_line, *order_columns, line_count BIGINT, units BIGINT, revenue DECIMAL(31,2).
    """
    cols = list(order_columns)
    o = orders.select("order_number", *cols)
    l = in_small_parts(lines.select("order_number", "product_code", "quantity_ordered", "price_each"))
    kept = distinct_lines(l.join(o, "order_number"), cols)
    catalog = products.select("product_code", "product_line")
    # Sum per product first (combined before the shuffle, so a product on a
    # tenth of all lines is one row per task), then join the catalog.
    per_product = kept.groupBy("product_code", *cols).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity_ordered").alias("_units"),
        F.sum(line_amount("quantity_ordered", "price_each")).alias("_revenue"),
    )
    return (
        per_product.join(catalog, "product_code")
        .groupBy("product_line", *cols)
        .agg(
            F.sum("_lines").alias("line_count"),
            F.sum("_units").cast("bigint").alias("units"),
            F.sum("_revenue").cast(REVENUE_TYPE).alias("revenue"),
        )
    )


def line_totals(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    product_lines: DataFrame,
    order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Units and revenue per listed product line (and per ``order_columns``) over ``orders``."""
    per_line = catalog_line_totals(lines, orders, products, order_columns).drop("line_count")
    # Grouping by product line commutes with keeping listed lines only, so the
    # listed-line filter runs on the per-line totals, a handful of rows.
    return per_line.join(product_lines.select("product_line"), "product_line", "left_semi")


def shipped_2005(orders: DataFrame) -> DataFrame:
    """Orders with status exactly 'Shipped' placed in the report year (2005)."""
    return placed_between(with_status(orders, SHIPPED), *year_bounds(REPORT_YEAR))


def enriched_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Each distinct line with its order's status and date and its product line."""
    # Join first: a shuffled join on order_number leaves the lines clustered so
    # that de-duplicating on (order_number, product_code) needs no second shuffle.
    kept = distinct_lines(
        in_small_parts(lines).join(orders.select("order_number", "status", "order_date"), "order_number"),
        ("status", "order_date"),
    )
    return kept.join(listed_products(products, product_lines), "product_code").select(
        "order_number",
        "product_code",
        "order_line_number",
        "quantity_ordered",
        "price_each",
        "status",
        "order_date",
        "product_line",
    )


def _totals(spark: SparkSession, source_dir: str, orders_filter=None, order_columns=()) -> DataFrame:
    t = SourceTables(spark, source_dir)
    orders = t.shop_orders
    if orders_filter is not None:
        orders = orders_filter(orders)
    return line_totals(t.order_details, orders, t.product_catalog, t.product_lines, order_columns)


# -- jobs ------------------------------------------------------------------------------


def order_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line's exact amount, quantity x unit price."""
    lines = SourceTables(spark, source_dir).order_details
    kept = distinct_lines(in_small_parts(lines.select("order_number", "product_code", "quantity_ordered", "price_each")))
    return kept.select(
        "order_number", "product_code", line_amount("quantity_ordered", "price_each").alias("amount")
    )


def product_line_of_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalog product's code and product line as stored."""
    return SourceTables(spark, source_dir).product_catalog.select("product_code", "product_line")


def order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines with order status and date and listed product line."""
    t = SourceTables(spark, source_dir)
    return enriched_lines(t.order_details, t.shop_orders, t.product_catalog, t.product_lines)


def revenue_by_product_line_all_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per listed product line over all orders."""
    return _totals(spark, source_dir).select("product_line", "revenue")


def revenue_by_product_line_2005(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking of product lines by revenue of shipped orders placed in 2005."""
    totals = _totals(spark, source_dir, shipped_2005).select("product_line", "revenue")
    return ranked(totals, "revenue", "product_line")


def product_line_revenue_report(
    spark: SparkSession, source_dir: str, *, result_path: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Publish the 2005 shipped-revenue ranking as a result table and show its leader."""
    path = result_path or f"{new_work_dir(spark, 'reports')}/revenue_product_line"
    stored = publish(revenue_by_product_line_2005(spark, source_dir), path, format=format)
    out = ranked(stored, "revenue", "product_line")
    out.show(n=1)
    return out


def top_product_line_by_revenue_2005(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product line with the highest 2005 shipped revenue (ties by name)."""
    return revenue_by_product_line_2005(spark, source_dir).limit(1)


def product_line_units_2005(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product lines ranked by units on shipped 2005 orders, revenue alongside."""
    totals = _totals(spark, source_dir, shipped_2005).select("product_line", "units", "revenue")
    return ranked(totals, "units", "product_line")


def revenue_by_line_year_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product line, order year and status."""

    def with_year(orders: DataFrame) -> DataFrame:
        return orders.withColumn("order_year", F.year("order_date"))

    totals = _totals(spark, source_dir, with_year, ("order_year", "status"))
    return totals.select("product_line", "order_year", "status", "units", "revenue")


def product_lines_preview(spark: SparkSession, source_dir: str, n: int = 5, width: int = 20) -> DataFrame:
    """The first ``n`` product lines by name with descriptions cut to ``width`` characters."""
    pl = SourceTables(spark, source_dir).product_lines
    return (
        pl.select("product_line", "text_description")
        .orderBy("product_line")
        .limit(n)
        .select("product_line", F.substring("text_description", 1, width).alias("text_description"))
    )


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

ENRICHED_LINES_SQL = """
SELECT l.order_number, l.product_code, l.order_line_number, l.quantity_ordered, l.price_each,
       o.status, o.order_date, p.product_line
FROM (SELECT DISTINCT * FROM order_details) l
JOIN shop_orders o ON l.order_number = o.order_number
JOIN product_catalog p ON l.product_code = p.product_code
JOIN product_lines pl ON p.product_line = pl.product_line
"""

ORDER_LINE_AMOUNTS_SQL = """
SELECT order_number, product_code, quantity_ordered * price_each AS amount
FROM (SELECT DISTINCT * FROM order_details) l
"""

PRODUCT_LINE_OF_PRODUCTS_SQL = "SELECT product_code, product_line FROM product_catalog"

REVENUE_BY_PRODUCT_LINE_ALL_ORDERS_SQL = f"""
SELECT product_line, sum(quantity_ordered * price_each) AS revenue
FROM ({ENRICHED_LINES_SQL}) e GROUP BY product_line
"""

_SHIPPED_2005 = "status = 'Shipped' AND order_date BETWEEN DATE '2005-01-01' AND DATE '2005-12-31'"

REVENUE_BY_PRODUCT_LINE_2005_SQL = f"""
SELECT product_line, sum(quantity_ordered * price_each) AS revenue
FROM ({ENRICHED_LINES_SQL}) e WHERE {_SHIPPED_2005} GROUP BY product_line
"""

TOP_PRODUCT_LINE_BY_REVENUE_2005_SQL = f"""
SELECT * FROM ({REVENUE_BY_PRODUCT_LINE_2005_SQL}) r
ORDER BY revenue DESC NULLS LAST, product_line LIMIT 1
"""

PRODUCT_LINE_UNITS_2005_SQL = f"""
SELECT product_line, CAST(sum(quantity_ordered) AS BIGINT) AS units,
       sum(quantity_ordered * price_each) AS revenue
FROM ({ENRICHED_LINES_SQL}) e WHERE {_SHIPPED_2005} GROUP BY product_line
"""

REVENUE_BY_LINE_YEAR_STATUS_SQL = f"""
SELECT product_line, CAST(year(order_date) AS INT) AS order_year, status,
       CAST(sum(quantity_ordered) AS BIGINT) AS units,
       sum(quantity_ordered * price_each) AS revenue
FROM ({ENRICHED_LINES_SQL}) e GROUP BY product_line, year(order_date), status
"""

PRODUCT_LINES_PREVIEW_SQL = """
SELECT product_line, substr(text_description, 1, 20) AS text_description
FROM product_lines ORDER BY product_line LIMIT 5
"""
