"""Users' visits, kept current while their events stream in.

Spark's own session windows give a result only once no event can come any more,
and then drop what comes all the same. Here every event counts, however late.
Visits are stored, and a batch of events is joined with those of its users: an
event may begin a visit, lengthen one, or close the gap between two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapmart.session import Staged, new_work_dir
from snapmart.sources.snapshots import SnapshotStore
from snapmart.streaming.captures import files_of

SESSIONS = "event_sessions"
SESSION_COLUMNS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint"
LONGEST_PAUSE = "INTERVAL 30 MINUTES"


def _joined(sessions: DataFrame, *by: str) -> DataFrame:
    """The sessions of each group, those made one that are no longer apart than the longest pause."""
    in_order = Window.partitionBy(*by).orderBy("session_start")
    end_so_far = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > end_so_far + F.expr(LONGEST_PAUSE), F.lit(True))
    numbered = sessions.withColumn("_apart", apart.cast("int"))
    numbered = numbered.withColumn("_number", F.sum("_apart").over(in_order))  # sessions that start together are numbered alike
    return numbered.groupBy(*by, "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("event_count").alias("event_count")
    )


def joined_sessions(sessions: DataFrame) -> DataFrame:
    """Join each user's sessions that no more than 30 minutes part. A single event is a session too.

    They are joined within each day first. That leaves at most 48 a day, so
    that a user with a large share of all events is split by day.
    """
    daily = _joined(sessions.withColumn("_day", F.to_date("session_start")), "user_id", "_day")
    return _joined(daily.drop("_number"), "user_id").drop("_number")


class SessionStream:
    """A stored table of sessions that a stream of events keeps current."""

    def __init__(self, store: SnapshotStore):
        self.store = store
        if store.current_version(SESSIONS) is None:
            store.create(SESSIONS, store.spark.createDataFrame([], SESSION_COLUMNS))

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of events that none before it had, once however often it runs."""
        time = F.col("ts").cast("timestamp_ntz")
        single = events.select("user_id", time.alias("session_start"), time.alias("session_end"), F.lit(1).cast("long").alias("event_count"))
        # Read exactly once, also when the batch is stored already: reading it is what saves the stream's state.
        new = Staged(self.store.spark, single, f"events-{batch_id}")
        try:
            if self.store.commit_info(SESSIONS).get("batch_id", -1) < batch_id:
                stored, users = self.store.read(SESSIONS), new.df.select("user_id").distinct()
                changed = joined_sessions(stored.join(users, "user_id", "left_semi").unionByName(new.df))
                self.store.replace(SESSIONS, stored.join(users, "user_id", "left_anti").unionByName(changed), batch_id=batch_id)
        finally:
            new.drop()

    def run(self, events_path: str, *, files_per_batch: int | None = None) -> None:
        """Process every event file that the pattern ``events_path`` names and no earlier run did, then stop.

        Events without user or time are left out. Rows equal in all columns
        count once, for which the stream's state holds every event.
        """
        spark = self.store.spark
        reader = spark.readStream.schema(spark.read.parquet(events_path).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        events = reader.parquet(events_path).where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
        stream = events.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", f"{self.store.root}/_checkpoint")
        stream.trigger(availableNow=True).start().awaitTermination()

    def sessions(self) -> DataFrame:
        return self.store.read(SESSIONS)


def event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's visits, from ``events`` read as a stream; a pause of over 30 minutes ends a visit."""
    stream = SessionStream(SnapshotStore(spark, new_work_dir(spark, "sessions")))
    stream.run(files_of(source_dir, "events"))
    return stream.sessions()


EVENT_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, TRUE) AS begins FROM known),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count
FROM numbered GROUP BY user_id, number
"""
