"""Visits from a stream of events: late events, repeats, restarts."""

import datetime as dt
import itertools
import os

from snapmart.sources.snapshots import SnapshotStore
from snapmart.streaming.sessions import SessionStream

SCHEMA = "event_id long, ts timestamp_ntz, user_id long"


def at(minutes):
    return dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=minutes)


def test_a_late_event_joins_two_visits(spark, scratch):
    # Minutes after 23:00, so visits go past midnight; made up for the test.
    files = [
        [(1, 0, 1), (2, 60, 1), (3, 91, 1), (4, 5, 2)],
        [(5, 30, 1), (1, 0, 1), (6, 0, 1), (7, 5, None)],  # exactly 30 minutes from both; a repeat; another event at once
        [(8, 122, 1), (4, 5, 2), (9, 500, 3)],
    ]
    want = {(1, at(0), at(60), 4), (1, at(91), at(91), 1), (1, at(122), at(122), 1), (2, at(5), at(5), 1), (3, at(500), at(500), 1)}
    for name, order in enumerate(itertools.permutations(files)):
        if name not in (0, 5):
            continue
        folder, store = os.path.join(scratch, f"in{name}"), SnapshotStore(spark, os.path.join(scratch, f"out{name}"))
        for n, rows in enumerate(order):
            rows = [(e, at(m), u) for e, m, u in rows]
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{n}")
            SessionStream(store).run(f"{folder}/*", files_per_batch=1)
        assert sorted(map(tuple, SessionStream(store).sessions().collect())) == sorted(want)
