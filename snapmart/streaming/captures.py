"""Apply order change captures, read as a stream, to a live orders table.

Each capture carries an order's full new state and the time it was taken
(``extracted_at``). Captures may repeat and may arrive after later ones.

Each micro-batch is merged into the stored orders, which keep the time of the
capture behind every row, and the result is stored as their next snapshot,
tagged with the batch's id. The cancelled orders per country are then counted
from that snapshot and stored the same way. Spark's checkpoint tracks which
files each batch read. If a batch runs again after a restart, whatever is
already tagged with its id is left as it is, so no capture is lost or applied
twice. A batch writes the whole table, so a large table wants large batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.changes import latest_per_key
from snapmart.plans.orders import orders_per_country
from snapmart.schemas import ORDER_COLUMNS, schema_of
from snapmart.session import Staged, new_work_dir
from snapmart.sources.snapshots import SnapshotStore, publish
from snapmart.sources.tables import SourceTables

ORDERS, COUNTS = "orders_live", "cancelled_counts"
KEY, TIME, SEEN = "order_number", "extracted_at", "captured_at"


def with_captures(current: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored orders after the ``latest`` captures, one per order; the newer row of an order stays.

    Only orders that were captured are compared. The others pass through, and
    are not shuffled where the captures are few enough to broadcast.
    """
    keys = latest.select(KEY)
    captured = current.join(keys, KEY, "left_semi").unionByName(latest)
    return current.join(keys, KEY, "left_anti").unionByName(latest_per_key(captured, KEY, SEEN))


@dataclass
class CaptureStream:
    """The live orders, the table of counts and the stream's checkpoint."""

    store: SnapshotStore
    customers: DataFrame
    result_path: str | None = None
    result_format: str = "parquet"

    @property
    def checkpoint(self) -> str:
        return f"{self.store.root}/_checkpoint"

    def initialise(self, orders: DataFrame) -> None:
        """Store the starting orders and their cancelled counts, unless already stored."""
        if self.store.current_version(ORDERS) is None:
            self.store.create(ORDERS, orders.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias(SEEN)))
        if self.store.current_version(COUNTS) is None:
            self.store.create(COUNTS, orders_per_country(self.orders(), self.customers))
            self._publish()

    def orders(self) -> DataFrame:
        return self.store.read(ORDERS).select(*ORDER_COLUMNS)

    def counts(self) -> DataFrame:
        return self.store.read(COUNTS)

    def _publish(self) -> None:
        if self.result_path:
            publish(self.counts(), self.result_path, format=self.result_format)

    def _has(self, table: str, batch_id: int) -> bool:
        return self.store.commit_info(table).get("batch_id", -1) >= batch_id

    def apply_batch(self, captures: DataFrame, batch_id: int) -> None:
        """Bring orders, counts and the published table up to date with one micro-batch."""
        if not self._has(ORDERS, batch_id):
            named = captures.select(*ORDER_COLUMNS, F.col(TIME).alias(SEEN))
            latest = Staged(self.store.spark, latest_per_key(named, KEY, SEEN), f"captures-{batch_id}")
            try:
                self.store.replace(ORDERS, with_captures(self.store.read(ORDERS), latest.df), batch_id=batch_id)
            finally:
                latest.drop()
        if not self._has(COUNTS, batch_id):
            self.store.replace(COUNTS, orders_per_country(self.orders(), self.customers), batch_id=batch_id)
        self._publish()

    def run(self, captures_path: str, *, files_per_batch: int | None = None) -> None:
        """Process every capture file that ``captures_path`` names, then stop.

        The path is a folder of files or a pattern. A stream cannot read a
        single file by its plain path, only by a pattern that matches it.
        """
        spark = self.store.spark
        reader = spark.readStream.schema(schema_of("order_updates"))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        stream = reader.parquet(captures_path)
        query = (
            stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def capture_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> CaptureStream:
    """Set up a capture stream over ``shop_orders`` with ``shop_customers`` for the counts."""
    t = SourceTables(spark, source_dir)
    root = root or new_work_dir(spark, "captures")
    cs = CaptureStream(SnapshotStore(spark, root), t.shop_customers, f"{root}/results/cancelled_count_by_country")
    cs.initialise(t.shop_orders)
    return cs


def files_of(source_dir: str, table: str) -> str:
    """A pattern for a stored table that a stream can read, be it one file or a folder of them."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def order_updates_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders after streaming in every capture of ``order_updates``."""
    cs = capture_stream(spark, source_dir)
    cs.run(files_of(source_dir, "order_updates"))
    return cs.orders()


def cancelled_by_country_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled orders per country, kept current while captures stream in."""
    cs = capture_stream(spark, source_dir)
    cs.run(files_of(source_dir, "order_updates"))
    return cs.counts()
