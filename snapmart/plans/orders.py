"""Order selections and per-country order reports.

Statuses and countries compare exactly as stored: 'Cancelled', 'cancelled'
and 'Cancelled ' differ, and NULL is a group of its own. Orders whose
customer is unknown drop out of every per-country report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.session import new_work_dir
from snapmart.sources.snapshots import publish
from snapmart.sources.tables import SourceTables

# Order statuses the reports select, compared exactly as stored.
CANCELLED, SHIPPED = "Cancelled", "Shipped"
# The order year of the shipped-revenue report.
REPORT_YEAR = 2005
# So many order lines fit into one task's memory with room to spare.
LINES_PER_TASK = 500_000


def with_status(orders: DataFrame, status: str) -> DataFrame:
    """Orders whose status equals ``status`` exactly; a NULL status never matches."""
    return orders.where(F.col("status") == F.lit(status))


def placed_between(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Orders with ``start <= order_date <= end`` (both days included).

    Expressed as a half-open range on the bare column with typed literals,
    so it is pushed into the Parquet scan and also holds for timestamps.
    """
    return orders.where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end + dt.timedelta(days=1)))
    )


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def in_small_parts(lines: DataFrame) -> DataFrame:
    """Order lines dealt out by order, so that a task gets about ``LINES_PER_TASK`` of them however many there are.

    Adaptive execution merges partitions up to a number of compressed bytes. Order lines compress so well that
    millions of them would meet in one task. The lines of an order stay together for joins and distinct lines.
    """
    parts = -(-lines.count() // LINES_PER_TASK)
    return lines.repartition(parts, "order_number") if parts > 1 else lines


def distinct_lines(lines: DataFrame, order_columns: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Order lines with exact repeats once.

    Lines equal in (order_number, product_code) are copies of each other at
    the source, so de-duplicating on that key is exact and lets the rest of
    the row be pruned to the columns a query uses. ``order_columns`` are
    columns joined from the order, fixed by order_number; they are grouped
    on rather than carried, which keeps the aggregate hash-based.
    """
    return lines.dropDuplicates(["order_number", "product_code", *order_columns])


def country_of_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_number", "country")


def ranked(df: DataFrame, measure: str, label: str = "country") -> DataFrame:
    """Sort by ``measure`` descending (NULL last), then ``label`` ascending with NULL last.

    With ``limit(k)`` after it, each task keeps only its first k rows.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last())


def _per_country(facts: DataFrame, customers: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """Aggregate order facts per customer country (and ``keys``).

    ``measures`` maps output names to counts or sums over the facts, which
    add up across customers. The facts are first aggregated per customer
    (combined before the shuffle, so a hot customer costs one row per task)
    and then joined to the customers; how is left to the planner.
    """
    per_customer = facts.groupBy("customer_number", *keys).agg(*[m.alias(n) for n, m in measures.items()])
    joined = per_customer.join(country_of_customer(customers), "customer_number")
    return joined.groupBy("country", *keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in measures])


def orders_per_country(
    orders: DataFrame, customers: DataFrame, *, status: str | None = CANCELLED, name: str = "count"
) -> DataFrame:
    """Orders per customer country, optionally of one status; orders of unknown customers drop out."""
    sel = with_status(orders, status) if status is not None else orders
    n = F.count(F.lit(1))
    return _per_country(sel.select("customer_number"), customers, [], {name: n})


def orders_per_country_status(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per (country, status), every status at once."""
    n = F.count(F.lit(1))
    facts = orders.select("customer_number", "status")
    return _per_country(facts, customers, ["status"], {"order_count": n})


def cancelled_line_measures(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per country: lines (repeats once) and units of cancelled orders of known customers."""
    cancelled = with_status(orders, CANCELLED).select("order_number", "customer_number")
    # Join first: only the lines of cancelled orders reach the de-duplication.
    kept = distinct_lines(
        in_small_parts(lines.select("order_number", "product_code", "quantity_ordered")).join(cancelled, "order_number"),
        ("customer_number",),
    )
    aggs = {
        "line_count": F.count(F.lit(1)),
        "unit_count": F.sum("quantity_ordered").cast("bigint"),
    }
    return _per_country(kept, customers, [], aggs)


def with_position(df: DataFrame, measure: str, label: str = "country") -> DataFrame:
    """Add ``position``, the 1-based place by ``measure`` descending, then ``label``.

    The window has no partition: it runs over the already aggregated
    ranking, one row per distinct label, not over the source rows.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(label).asc_nulls_last())
    return df.withColumn("position", F.row_number().over(w).cast("bigint"))


# -- jobs ------------------------------------------------------------------------------


def cancelled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status is exactly 'Cancelled'."""
    orders = SourceTables(spark, source_dir).shop_orders
    return with_status(orders, CANCELLED).select("order_number", "customer_number")


def shipped_orders_2005(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with status exactly 'Shipped' placed in 2005."""
    orders = SourceTables(spark, source_dir).shop_orders
    sel = placed_between(with_status(orders, SHIPPED), *year_bounds(REPORT_YEAR))
    return sel.select("order_number", "customer_number", "order_date")


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to their customers, keeping both customer-number columns."""
    t = SourceTables(spark, source_dir)
    o = t.shop_orders.select("order_number", F.col("customer_number").alias("order_customer_number"))
    c = t.shop_customers.select("customer_number", "customer_name")
    return o.join(c, o["order_customer_number"] == c["customer_number"], "inner").select(
        "order_number", "order_customer_number", "customer_number", "customer_name"
    )


def cancelled_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking of countries by cancelled orders: country, count."""
    t = SourceTables(spark, source_dir)
    return ranked(orders_per_country(t.shop_orders, t.shop_customers), "count")


def cancelled_orders_by_country_report(
    spark: SparkSession, source_dir: str, *, result_path: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Publish the cancelled-orders ranking as a result table and show its leader."""
    path = result_path or f"{new_work_dir(spark, 'reports')}/cancelled_count_by_country"
    stored = publish(cancelled_by_country(spark, source_dir), path, format=format)
    out = ranked(stored, "count")
    out.show(n=1)
    return out


def result_table_publish(
    spark: SparkSession, source_dir: str, *, result_path: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Publish the cancelled-orders ranking in ``format`` and return what reads back."""
    path = result_path or f"{new_work_dir(spark, 'publish')}/cancelled_count_by_country"
    return publish(cancelled_by_country(spark, source_dir), path, format=format)


def top_country_by_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single country with the most cancelled orders (ties by name)."""
    return cancelled_by_country(spark, source_dir).limit(1)


def top_two_countries_by_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first two rows of the cancelled-orders ranking."""
    return cancelled_by_country(spark, source_dir).limit(2)


def countries_ranked_by_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """All countries ranked by orders of any status, with a gap-free position."""
    t = SourceTables(spark, source_dir)
    counts = orders_per_country(t.shop_orders, t.shop_customers, status=None, name="order_count")
    return ranked(with_position(counts, "order_count"), "order_count")


def order_status_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per customer country and status, all statuses at once."""
    t = SourceTables(spark, source_dir)
    return orders_per_country_status(t.shop_orders, t.shop_customers)


def cancelled_lines_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of cancelled orders per country (repeats once)."""
    t = SourceTables(spark, source_dir)
    m = cancelled_line_measures(t.shop_orders, t.shop_customers, t.order_details)
    return ranked(m.select("country", "line_count"), "line_count")


def cancelled_units_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units ordered on lines of cancelled orders per country."""
    t = SourceTables(spark, source_dir)
    m = cancelled_line_measures(t.shop_orders, t.shop_customers, t.order_details)
    return ranked(m.select("country", "unit_count"), "unit_count")


def customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per stored country value, NULL a group of its own."""
    customers = SourceTables(spark, source_dir).shop_customers
    return customers.groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))


# -- SQL stating each job's result over the source tables as views (checked in DuckDB) --

CANCELLED_ORDERS_SQL = """
SELECT order_number, customer_number FROM shop_orders WHERE status = 'Cancelled'
"""

SHIPPED_ORDERS_2005_SQL = """
SELECT order_number, customer_number, order_date FROM shop_orders
WHERE status = 'Shipped' AND order_date BETWEEN DATE '2005-01-01' AND DATE '2005-12-31'
"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_number, o.customer_number AS order_customer_number,
       c.customer_number, c.customer_name
FROM shop_orders o JOIN shop_customers c ON o.customer_number = c.customer_number
"""

CANCELLED_BY_COUNTRY_SQL = """
SELECT c.country, count(*) AS count
FROM shop_orders o JOIN shop_customers c ON o.customer_number = c.customer_number
WHERE o.status = 'Cancelled'
GROUP BY c.country
"""

TOP_COUNTRY_BY_CANCELLATIONS_SQL = f"""
SELECT * FROM ({CANCELLED_BY_COUNTRY_SQL}) r
ORDER BY count DESC, country ASC NULLS LAST LIMIT 1
"""

TOP_TWO_COUNTRIES_BY_CANCELLATIONS_SQL = f"""
SELECT * FROM ({CANCELLED_BY_COUNTRY_SQL}) r
ORDER BY count DESC, country ASC NULLS LAST LIMIT 2
"""

COUNTRIES_RANKED_BY_ORDERS_SQL = """
SELECT country, order_count,
       row_number() OVER (ORDER BY order_count DESC, country ASC NULLS LAST) AS position
FROM (SELECT c.country, count(*) AS order_count
      FROM shop_orders o JOIN shop_customers c ON o.customer_number = c.customer_number
      GROUP BY c.country) r
"""

ORDER_STATUS_BY_COUNTRY_SQL = """
SELECT c.country, o.status, count(*) AS order_count
FROM shop_orders o JOIN shop_customers c ON o.customer_number = c.customer_number
GROUP BY c.country, o.status
"""

_CANCELLED_LINES = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     co AS (SELECT o.order_number, c.country
            FROM shop_orders o JOIN shop_customers c ON o.customer_number = c.customer_number
            WHERE o.status = 'Cancelled')
"""

CANCELLED_LINES_BY_COUNTRY_SQL = _CANCELLED_LINES + """
SELECT co.country, count(*) AS line_count
FROM l JOIN co ON l.order_number = co.order_number GROUP BY co.country
"""

CANCELLED_UNITS_BY_COUNTRY_SQL = _CANCELLED_LINES + """
SELECT co.country, CAST(sum(l.quantity_ordered) AS BIGINT) AS unit_count
FROM l JOIN co ON l.order_number = co.order_number GROUP BY co.country
"""

CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS row_count FROM shop_customers GROUP BY country
"""
