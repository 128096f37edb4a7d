"""Customer data for release, grouped so that nobody can be singled out.

Customers are halved by country or credit limit again and again, as long as
both halves are large enough. If neither the values below the median nor those
above it belong to enough customers, then no other cut of that column can part
them either, so one look at the median settles it. All large groups are cut in
the same jobs; those that fit a task are then finished in one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.session import Staged, new_work_dir
from snapmart.sources.snapshots import write_new
from snapmart.sources.tables import SourceTables

LEAST_CUSTOMERS = 10
TASK_ROWS = 100_000  # a group of so many rows is finished in one task
NO_CREDIT = -(10**10)  # below every credit limit in cents


class TooFewCustomers(ValueError):
    """A combination of ranges holds fewer customers than may be released."""


def _cut_large(rows: DataFrame, columns: tuple[str, str], least: int) -> DataFrame:
    """Cut every group of over ``TASK_ROWS`` rows at a median until it is smaller or cannot be cut (``whole``)."""
    spark = rows.sparkSession
    rows = Staged(spark, rows.select("*", F.lit("").alias("group"), F.lit(False).alias("whole")), "ungrouped").df
    while True:
        medians = [F.percentile_approx(c, 0.5, 10_000).alias(f"{c}_median") for c in columns]
        large = rows.where("NOT whole").groupBy("group").agg(F.count("*").alias("n"), *medians).where(F.col("n") > TASK_ROWS)
        large = Staged(spark, large, "large-groups").df
        if large.isEmpty():
            return rows
        below = [F.count_if(F.col(c) < F.col(f"{c}_median") + more).alias(f"{c}_{more}") for c in columns for more in (0, 1)]
        counted = rows.join(large, "group").groupBy("group", "n", *(f"{c}_median" for c in columns)).agg(*below)
        cuts = [
            F.struct(F.least(F.col(f"{c}_{more}"), F.col("n") - F.col(f"{c}_{more}")).alias("smaller"), F.lit(c).alias("column"), (F.col(f"{c}_median") + more).alias("at"))
            for c in columns
            for more in (0, 1)
        ]
        best = Staged(spark, counted.select("group", F.greatest(*cuts).alias("cut")), "cuts").df
        value = F.when(F.col("cut.column") == columns[0], F.col(columns[0])).otherwise(F.col(columns[1]))
        side = F.when(F.col("cut.smaller") >= least, F.when(value < F.col("cut.at"), "0").otherwise("1")).otherwise("")
        cut = rows.join(best, "group", "left").withColumn("whole", F.col("whole") | F.coalesce(F.col("cut.smaller") < least, F.lit(False)))
        cut = cut.withColumn("group", F.concat("group", F.coalesce(F.when(F.col("cut").isNotNull(), side), F.lit(""))))
        rows = Staged(spark, cut.select(*rows.columns), "cut-groups").df


def _finish(columns: tuple[str, str], least: int):
    def run(table: pa.Table) -> pa.Table:
        values = np.stack([table[c].to_numpy() for c in columns], 1)
        group, left, done = np.zeros(len(values), np.int64), [np.arange(len(values))], 0
        while left:
            at = left.pop()
            sides = [values[at, c] < np.partition(values[at, c], len(at) // 2)[len(at) // 2] + more for c in range(len(columns)) for more in (0, 1)]
            best = max(sides, key=lambda low: min(low.sum(), len(at) - low.sum()))
            if min(best.sum(), len(at) - best.sum()) >= least:
                left += [at[best], at[~best]]
            else:
                group[at], done = done, done + 1
        names = pa.array([f"{g}.{n}" for g, n in zip(table["group"].to_pylist(), group, strict=True)])
        return table.set_column(table.schema.get_field_index("group"), "group", names)

    return run


def indistinct_groups(rows: DataFrame, columns: tuple[str, str], least: int = LEAST_CUSTOMERS) -> DataFrame:
    """Add to each row its ``group``: ranges of two columns of whole numbers that ``least`` rows or more share.

    No group could be cut in two at a value of either column with ``least``
    rows on both sides. With fewer rows in all there is a single, smaller group.
    """
    cut = _cut_large(rows, columns, least)
    small = cut.where("NOT whole")
    return small.groupBy("group").applyInArrow(_finish(columns, least), small.schema).unionByName(cut.where("whole")).drop("whole")


def customers_for_release(spark: SparkSession, source_dir: str, *, path: str | None = None) -> DataFrame:
    """Every customer's ranges of country and credit limit, shared by ten or more, and number of orders, without name or number."""
    t = SourceTables(spark, source_dir)
    # Countries are few, whatever the number of customers.
    countries = t.shop_customers.select("country").distinct().withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_first("country"))).cast("long"))
    placed = t.shop_customers.alias("c").join(countries.alias("p"), F.col("c.country").eqNullSafe(F.col("p.country")))
    cents = F.coalesce((F.col("credit_limit") * 100).cast("long"), F.lit(NO_CREDIT))
    orders = t.shop_orders.groupBy("customer_number").agg(F.count("*").alias("order_count"))
    known = placed.select("customer_number", "place", cents.alias("cents")).join(orders, "customer_number", "left")
    known = known.select("place", "cents", F.coalesce("order_count", F.lit(0)).alias("order_count"))
    grouped = Staged(spark, indistinct_groups(known, ("place", "cents")), "customer-groups").df

    ends = [f(c).alias(f"{c}_{end}") for c in ("place", "cents") for f, end in ((F.min, "from"), (F.max, "to"))]
    ranges = grouped.groupBy("group").agg(F.count("*").alias("customers"), *ends)
    for end in ("from", "to"):
        ranges = ranges.join(countries.select(F.col("country").alias(f"country_{end}"), F.col("place").alias(f"place_{end}")), f"place_{end}")
        credit = (F.col(f"cents_{end}").cast("decimal(12,0)") / 100).cast("decimal(10,2)")
        ranges = ranges.withColumn(f"credit_{end}", F.when(F.col(f"cents_{end}") != NO_CREDIT, credit))
    if grouped.count() < LEAST_CUSTOMERS:
        ranges = ranges.limit(0)
    columns = ("country_from", "country_to", "credit_from", "credit_to")
    released = Staged(spark, grouped.join(ranges, "group").select(*columns, "order_count"), "release").df
    if not released.groupBy(*columns).count().where(F.col("count") < LEAST_CUSTOMERS).isEmpty():
        raise TooFewCustomers(f"a combination has fewer than {LEAST_CUSTOMERS} customers")
    return write_new(released, path or f"{new_work_dir(spark, 'release')}/customers")
