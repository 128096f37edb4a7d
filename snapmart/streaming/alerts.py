"""Alerts for orders that are not shipped in time, raised while order change captures stream in.

An order can become overdue without any news of it: the day it was required
passes. Event-time timers would fire then, but a stream with timers drops what
arrives behind its watermark, and captures may arrive at any time. So the
stream's state keeps each order's captures, and from them follows when the
order is first overdue if nothing more is heard of it. That moment is stored for
every order, and an alert is raised once the latest capture of any order has
reached it. A late capture corrects the moment, whatever had come before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.plans.orders import CANCELLED
from snapmart.schemas import schema_of
from snapmart.session import Staged, new_work_dir
from snapmart.sources.snapshots import SnapshotStore
from snapmart.streaming.captures import files_of

DEADLINES = "order_deadlines"
DEADLINE_COLUMNS = "order_number bigint, customer_number bigint, required_date date, alert_time timestamp_ntz, seen_at timestamp_ntz"


def _first_overdue(states: Column) -> Column:
    """Of an order's states in the order of time, the first in which it was or will be overdue."""

    def with_end(state: Column, place: Column) -> Column:
        return F.struct(state.alias("state"), F.get(states, place + 1)["extracted_at"].alias("until"))

    def overdue(period: Column) -> Column:
        state, until = period["state"], period["until"]
        return state["unshipped"] & (until.isNull() | (state["alert_time"] < until))

    return F.get(F.filter(F.transform(states, with_end), overdue), F.lit(0))["state"]


def order_deadlines(captures: DataFrame) -> DataFrame:
    """A row for each captured order: when it is first overdue (null: never), and its latest capture.

    It is overdue from the midnight that ends ``required_date``, unless its
    status is 'Cancelled' or it was shipped by that date. ``captures`` may be a
    stream. Repeated captures count once. An order's captures are held together,
    so their number should be moderate, as an order's changes are.
    """
    midnight = F.date_add("required_date", 1).cast("timestamp_ntz")
    late = F.col("shipped_date").isNull() | (F.col("shipped_date") > F.col("required_date"))
    state = F.struct(
        "extracted_at",
        "customer_number",
        "required_date",
        F.greatest("extracted_at", midnight).alias("alert_time"),
        (F.col("required_date").isNotNull() & ~F.col("status").eqNullSafe(CANCELLED) & late).alias("unshipped"),
    )
    dated = captures.where("order_number IS NOT NULL AND extracted_at IS NOT NULL")
    orders = dated.groupBy("order_number").agg(F.sort_array(F.collect_set(state)).alias("states"))
    first = orders.select("order_number", _first_overdue(F.col("states")).alias("first"), F.element_at("states", -1)["extracted_at"].alias("seen_at"))
    return first.select("order_number", "first.customer_number", "first.required_date", "first.alert_time", "seen_at")


class OverdueAlerts:
    """A stored table of order deadlines that a stream of captures keeps current."""

    def __init__(self, store: SnapshotStore):
        self.store = store
        if store.current_version(DEADLINES) is None:
            store.create(DEADLINES, store.spark.createDataFrame([], DEADLINE_COLUMNS))

    def apply_batch(self, deadlines: DataFrame, batch_id: int) -> None:
        """Store the new deadlines of the orders that a micro-batch tells of, once however often it runs."""
        # Read exactly once, also when the batch is stored already: reading it is what saves the stream's state.
        changed = Staged(self.store.spark, deadlines, f"deadlines-{batch_id}")
        try:
            if self.store.commit_info(DEADLINES).get("batch_id", -1) < batch_id:
                others = self.store.read(DEADLINES).join(changed.df.select("order_number"), "order_number", "left_anti")
                self.store.replace(DEADLINES, others.unionByName(changed.df), batch_id=batch_id)
        finally:
            changed.drop()

    def run(self, captures_path: str, *, files_per_batch: int | None = None) -> None:
        """Process every capture file that the pattern ``captures_path`` names and no earlier run did, then stop."""
        reader = self.store.spark.readStream.schema(schema_of("order_updates"))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        stream = order_deadlines(reader.parquet(captures_path)).writeStream.outputMode("update").foreachBatch(self.apply_batch)
        stream.option("checkpointLocation", f"{self.store.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()

    def alerts(self) -> DataFrame:
        """The orders overdue at some moment up to the latest capture, each with the first such moment."""
        deadlines = self.store.read(DEADLINES)
        now = deadlines.agg(F.max("seen_at")).scalar()
        return deadlines.where(F.col("alert_time") <= now).drop("seen_at")


def overdue_orders_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert for each order not shipped by its required date, from ``order_updates`` read as a stream."""
    alerts = OverdueAlerts(SnapshotStore(spark, new_work_dir(spark, "alerts")))
    alerts.run(files_of(source_dir, "order_updates"))
    return alerts.alerts()


OVERDUE_ORDERS_SQL = """
WITH states AS (
  SELECT DISTINCT order_number, customer_number, required_date, extracted_at,
         greatest(extracted_at, CAST(required_date + 1 AS TIMESTAMP)) AS alert_time,
         status <> 'Cancelled' AND (shipped_date IS NULL OR shipped_date > required_date) AS unshipped
  FROM order_updates),
periods AS (
  SELECT *, lead(extracted_at) OVER (PARTITION BY order_number ORDER BY extracted_at) AS until FROM states)
SELECT order_number, customer_number, required_date, alert_time FROM periods
WHERE unshipped AND (alert_time < until OR until IS NULL AND alert_time <= (SELECT max(extracted_at) FROM order_updates))
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY alert_time) = 1
"""
