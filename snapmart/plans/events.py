"""How often a user's events follow a pattern.

What an event does depends on the step its user has reached. So each event is a
small table: for each step, the next step and what was counted on the way. Two
tables in a row make one, in any grouping. A user's events can therefore be
split over many tasks, and only one table per user and task is left to combine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.sources.tables import SourceTables

#: For each event type and each step from 0 to 2: the next step. Other types change nothing.
NEXT_STEP = {"view": (1, 1, 2), "click": (0, 2, 2), "purchase": (0, 1, 0), "error": (0, 0, 0)}
ORDER = ("user_id", "ts", "event_id", "event_type")
STRETCH = "user_id long, ts timestamp_ntz, event_id long, event_type string, next array<long>, completed array<long>, broken array<long>"


def _effects(types: pa.Array) -> np.ndarray:
    """For each event and step: next step, sequences completed, sequences broken."""
    names = [*NEXT_STEP]
    effects = np.zeros((len(names) + 1, 3, 3), np.int64)
    effects[:, :, 0] = [*NEXT_STEP.values(), (0, 1, 2)]
    effects[names.index("purchase"), 2, 1] = 1
    effects[names.index("error"), 1:, 2] = 1
    return effects[pc.index_in(types, pa.array(names, types.type)).fill_null(len(names)).to_numpy()]


def _combined(users: np.ndarray, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each user's run of rows, and the effect of the whole run. Neighbours combine until one is left."""
    rows = np.arange(len(users))
    while True:
        starts = np.flatnonzero(np.diff(users[rows], prepend=users[rows[:1]] - 1))
        place = np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))
        second = np.flatnonzero(place % 2)
        if not len(second):
            return rows, effects
        first, then = effects[second - 1], effects[second]
        then = np.take_along_axis(then, first[:, :, :1], 1)  # what the second does at the step where the first ends
        then[:, :, 1:] += first[:, :, 1:]
        effects[second - 1] = then
        rows, effects = np.delete(rows, second), np.delete(effects, second, 0)


def _stretches(batches):
    """One row for each user of a sorted partition: their first event there, and the effect of all."""

    def result(events: pa.Table, effects: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(list(effects[:, :, k]), pa.list_(pa.int64())) for k in range(3)]
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in events.columns), *columns], [*ORDER, "next", "completed", "broken"])

    open_event, open_effect = None, np.empty((0, 3, 3), np.int64)  # the last user's events may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        events, effects = pa.Table.from_batches([batch]), np.concatenate([open_effect, _effects(batch["event_type"])])
        if open_event is not None:
            events = pa.concat_tables([open_event, events])
        rows, effects = _combined(events["user_id"].to_numpy(), effects)
        events = events.take(rows)
        yield result(events[:-1], effects[:-1])
        open_event, open_effect = events[-1:], effects[-1:]
    if open_event is not None:
        yield result(open_event, open_effect)


def sequences_per_user(events: DataFrame) -> DataFrame:
    """For each user how often a view led through a click to a purchase, how often an error came between, and the last step.

    Events count in the order of time, then id, then type, whatever lies
    between them. Those without user, time or type are left out. Repeated rows do not matter.
    """
    known = events.select(*ORDER).where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
    known = known.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    stretches = known.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_stretches, STRETCH)
    in_order = F.sort_array(F.collect_list(F.struct("ts", "event_id", "event_type", "next", "completed", "broken")))
    start = F.struct(F.lit(0).cast("long").alias("step"), F.lit(0).cast("long").alias("completed"), F.lit(0).cast("long").alias("broken"))

    def after(so_far, stretch):
        def at_step(name):
            return F.get(stretch[name], so_far["step"].cast("int"))

        return F.struct(
            at_step("next").alias("step"),
            (so_far["completed"] + at_step("completed")).alias("completed"),
            (so_far["broken"] + at_step("broken")).alias("broken"),
        )

    users = stretches.groupBy("user_id").agg(in_order.alias("stretches"))
    users = users.select("user_id", F.aggregate("stretches", start, after).alias("total"))
    return users.select("user_id", "total.completed", "total.broken", F.col("total.step").cast("int").alias("last_step"))


def event_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each user went from a view through a click to a purchase, and how often an error came between."""
    return sequences_per_user(SourceTables(spark, source_dir).events)
