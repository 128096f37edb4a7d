"""Sales of staff members and of everyone below them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.amounts import line_amount
from snapmart.plans.orders import SHIPPED, distinct_lines, in_small_parts, with_status
from snapmart.session import Staged
from snapmart.sources.tables import SourceTables

MONEY = "decimal(31,2)"


def sales_by_representative(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact sum of shipped order lines per sales representative of the customer."""
    shipped = with_status(orders, SHIPPED).select("order_number", "customer_number")
    lines = in_small_parts(lines.select("order_number", "product_code", "quantity_ordered", "price_each"))
    kept = distinct_lines(lines.join(shipped, "order_number"), ("customer_number",))
    per_customer = kept.groupBy("customer_number").agg(F.sum(line_amount("quantity_ordered", "price_each")).alias("_sum"))
    served = customers.select("customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
    return per_customer.join(served, "customer_number").groupBy("employee_number").agg(F.sum("_sum").cast(MONEY).alias("own_sales"))


def _twice_as_far(up: DataFrame) -> DataFrame:
    """From each person's superior some levels up to the one twice as many levels up."""
    onward = up.select(F.col("member").alias("above"), F.col("above").alias("_next"), F.col("least").alias("_least"))
    return up.join(onward, "above").select("member", F.col("_next").alias("above"), F.least("least", "_least").alias("least"))


def reporting_circles(spark: SparkSession, links: DataFrame) -> DataFrame:
    """People who report to themselves in the end, with the smallest number in their circle.

    ``links`` has ``member`` and ``above``. Each round doubles the distance looked up.
    Once a round changes nothing, only people in circles are still above anyone.
    """
    up, before = links.withColumn("least", F.col("member")), None
    while True:
        up = Staged(spark, up, "superiors").df
        found = up.agg(F.count("*"), F.countDistinct("above"), F.sum(F.col("least").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            return up.join(up.select(F.col("above").alias("member")).distinct(), "member", "left_semi").select("member", "least")
        up, before = _twice_as_far(up), found


def team_totals(spark: SparkSession, staff: DataFrame, sales: DataFrame) -> DataFrame:
    """Size and sales of each person's team: the person and all who report to them, directly or not.

    A superior who is null or unknown ends the chain; people in a circle
    share one team. The work takes a few joins for each doubling of the
    hierarchy's depth, and no list of all pairs of superior and member.
    """
    people = staff.select("employee_number").join(sales, "employee_number", "left")
    people = people.select(F.col("employee_number").alias("member"), F.coalesce("own_sales", F.lit(0)).cast(MONEY).alias("own_sales"))
    links = staff.select(F.col("employee_number").alias("member"), F.col("reports_to").alias("above"))
    links = links.join(staff.select(F.col("employee_number").alias("above")), "above", "left_semi").select("member", "above")
    links = Staged(spark, links, "links").df
    circles = Staged(spark, reporting_circles(spark, links), "circles").df

    totals = Staged(spark, people.withColumn("size", F.lit(1).cast("long")).withColumn("sales", F.col("own_sales")), "teams").df
    up = links.join(circles, "member", "left_anti").withColumn("least", F.col("member"))
    while not (up := Staged(spark, up, "superiors").df).isEmpty():
        added = up.join(totals, "member").groupBy(F.col("above").alias("member"))
        added = added.agg(F.sum("size").alias("_size"), F.sum("sales").alias("_sales"))
        more = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).cast(kind).alias(c) for c, kind in (("size", "long"), ("sales", MONEY))]
        totals = Staged(spark, totals.join(added, "member", "left").select("member", "own_sales", *more), "teams").df
        up = _twice_as_far(up)

    shared = totals.join(circles, "member").groupBy("least").agg(F.sum("size").alias("_size"), F.sum("sales").alias("_sales"))
    return totals.join(circles.join(shared, "least"), "member", "left").select(
        F.col("member").alias("employee_number"),
        F.coalesce("_size", "size").alias("team_size"),
        "own_sales",
        F.coalesce("_sales", "sales").cast(MONEY).alias("team_sales"),
    )


def team_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped sales of every staff member alone and with everyone below."""
    t = SourceTables(spark, source_dir)
    return team_totals(spark, t.staff, sales_by_representative(t.shop_orders, t.order_details, t.shop_customers))


# -- SQL stating the job's result over the source tables as views (checked in DuckDB) --

TEAM_SALES_SQL = """
WITH RECURSIVE team(head, member) AS (
  SELECT employee_number, employee_number FROM staff
  UNION
  SELECT team.head, s.employee_number FROM team JOIN staff s ON s.reports_to = team.member),
sold AS (
  SELECT c.sales_rep_employee_number AS employee_number, sum(l.quantity_ordered * l.price_each) AS amount
  FROM (SELECT DISTINCT * FROM order_details) l
  JOIN shop_orders o ON l.order_number = o.order_number
  JOIN shop_customers c ON o.customer_number = c.customer_number
  WHERE o.status = 'Shipped' GROUP BY 1)
SELECT head AS employee_number, count(*) AS team_size,
       CAST(coalesce(sum(amount) FILTER (member = head), 0) AS DECIMAL(31,2)) AS own_sales,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) AS team_sales
FROM team LEFT JOIN sold ON sold.employee_number = team.member
GROUP BY head
"""
