"""Typical and high order values for any period, from stored monthly summaries.

A summary is a quantile sketch: a bounded sample of the values that two sketches
can be merged into one of. So a year, a quarter or a group of countries is
answered from a few small rows, however many orders there were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans.orders import country_of_customer
from snapmart.plans.payments import order_amounts
from snapmart.session import new_work_dir
from snapmart.sources.snapshots import write_new
from snapmart.sources.tables import SourceTables

#: Size of a sketch. The rank of an answer is off by less than 0.5 % in nearly all cases, also after merging.
SKETCH_SIZE = 1024
LEVELS = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def monthly_summaries(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """For each customer country and month of order, the number of orders and a sketch of their values.

    An order without lines is worth 0. Orders of unknown customers are left out.
    """
    placed = orders.select("order_number", "customer_number", F.trunc("order_date", "month").alias("month"))
    valued = placed.join(order_amounts(lines), "order_number", "left").join(country_of_customer(customers), "customer_number")
    value = F.coalesce("_sum", F.lit(0)).cast("double")
    return valued.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("order_count"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")
    )


def typical_values(
    summaries: DataFrame, *by: str, first: dt.date | None = None, last: dt.date | None = None, levels: dict[str, float] | None = None
) -> DataFrame:
    """Order count and value quantiles of the summarised months from ``first`` to ``last``, grouped by columns ``by``."""
    if first is not None:
        summaries = summaries.where(F.col("month") >= F.lit(first))
    if last is not None:
        summaries = summaries.where(F.col("month") <= F.lit(last))
    merged = summaries.groupBy(*by).agg(
        F.sum("order_count").alias("order_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for n, q in (levels or LEVELS).items()]
    return merged.where("order_count > 0").select(*by, "order_count", *quantiles)


def order_value_quantiles(spark: SparkSession, source_dir: str, *, path: str | None = None) -> DataFrame:
    """Store monthly summaries of order values and answer from them for each country and year."""
    t = SourceTables(spark, source_dir)
    summaries = monthly_summaries(t.shop_orders, t.order_details, t.shop_customers)
    stored = write_new(summaries, path or f"{new_work_dir(spark, 'summaries')}/order_values")
    return typical_values(stored.withColumn("order_year", F.year("month")), "country", "order_year")
