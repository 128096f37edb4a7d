"""Event sequences against a plain scan of each user's events."""

import datetime as dt
import os
import random

import pytest

from snapmart.plans.events import event_sequences, sequences_per_user

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"


def scanned(rows):
    users = {}
    for user, _, _, kind in sorted((r.user_id, r.ts, r.event_id, r.event_type) for r in rows if None not in (r.user_id, r.ts, r.event_type)):
        completed, broken, step = users.get(user, (0, 0, 0))
        if (step, kind) in ((0, "view"), (1, "click")):
            step += 1
        elif (step, kind) == (2, "purchase"):
            completed, step = completed + 1, 0
        elif step and kind == "error":
            broken, step = broken + 1, 0
        users[user] = completed, broken, step
    return users


def found(df):
    return {r.user_id: (r.completed, r.broken, r.last_step) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_of_the_stored_events(spark, data_root, folder):
    rows = spark.read.parquet(os.path.join(data_root, folder, "events.parquet")).collect()
    assert found(event_sequences(spark, os.path.join(data_root, folder))) == scanned(rows)


def test_one_users_events_are_split_over_tasks_and_batches(spark):
    draw, start = random.Random(5), dt.datetime(2024, 1, 1)
    kinds = ["view", "click", "purchase", "error", "View", None]
    rows = [(n, start + dt.timedelta(seconds=draw.randrange(9000)), draw.choice([1, 1, 1, 1, 2, 3, None]), draw.choice(kinds)) for n in range(20_000)]
    events = spark.createDataFrame(rows + rows[:500], SCHEMA)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert found(sequences_per_user(events)) == scanned(events.collect())
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert found(sequences_per_user(events.limit(0))) == {}
