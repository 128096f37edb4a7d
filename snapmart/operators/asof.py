"""As-of join: for each row, what was last known of its key at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(
    rows: DataFrame, history: DataFrame, key: str, *, at: str, since: str, number: str, period: str = "month"
) -> DataFrame:
    """Add to each row its key's latest entry in ``history``, up to and on the row's date.

    ``at`` is the date column of ``rows``, ``since`` that of ``history``.
    Latest means the greatest ``since``, then the greatest ``number``; these two
    columns are added, null where there is no such entry. A row without key or
    date has none. ``rows`` must not have columns of these names.

    Both tables are sorted together by date and the last entry is carried
    forward, so no row meets more than one entry. That is done within each
    ``period``, and one row per key and period hands the last entry over to
    later ones. A key with a large share of all rows is so split by period.
    """
    entry = F.struct(since, number)
    dated = history.where(F.col(key).isNotNull()).groupBy(key, since).agg(F.max(number).alias(number))
    known = dated.where(F.col(since).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), entry.alias("_entry"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_period", F.trunc("_at", period))

    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    periods = both.groupBy("_key", "_period").agg(F.max("_entry").alias("_last"))
    handed_over = periods.select("_key", "_period", F.last("_last", ignorenulls=True).over(earlier).alias("_entry"))

    # On a day, what was handed over comes first (no date), then the day's entry, then its rows.
    so_far = Window.partitionBy("_key", "_period").orderBy("_at", F.col("_row").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.unionByName(handed_over.where("_entry is not null"), allowMissingColumns=True)
    carried = carried.withColumn("_entry", F.last("_entry", ignorenulls=True).over(so_far)).where("_row is not null")
    found = F.when(F.col("_at").isNotNull(), F.col("_entry"))
    return carried.select("_row.*", found[number].alias(number), found[since].alias(since))
