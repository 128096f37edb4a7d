"""Alerts for overdue orders: the moment of the alert, late captures and restarts."""

import datetime as dt
import itertools
import os

from snapmart.schemas import SOURCE_TABLES
from snapmart.sources.snapshots import SnapshotStore
from snapmart.streaming.alerts import OverdueAlerts


def capture(order, seen, required, status="In Process", shipped=None):
    """A capture made up for the test; days are of January 2006, ``seen`` may be a part of one."""
    day = [dt.date(2006, 1, d) if d else None for d in (1, required, shipped)]
    return (order, *day, status, None, 7, dt.datetime(2006, 1, 1) + dt.timedelta(days=seen - 1))


CAPTURES = [
    capture(1, 2, required=5),  # nothing more is heard of it: overdue when day 5 ends
    capture(2, 2, required=5), capture(2, 5.5, required=5, status="Shipped", shipped=5),  # shipped in time
    capture(3, 2, required=5), capture(3, 8, required=5, status="Shipped", shipped=7),  # too late
    capture(4, 7, required=5), capture(4, 8, required=9),  # overdue when first seen, then postponed
    capture(5, 2, required=5), capture(5, 6, required=5, status="Cancelled"),  # cancelled at the very midnight
    capture(6, 2, required=10),  # its day ends with the latest capture of all
    capture(7, 2, required=11),  # not over yet
    capture(8, 3, required=4), capture(8, 4, required=20), capture(8, 9, required=8),  # overdue only by its third state
    capture(9, 11, required=30),
]
ALERTS = {1: 6, 3: 6, 4: 7, 6: 11, 8: 9}


def test_alerts_do_not_depend_on_arrival_or_restarts(spark, scratch):
    for name, rows in {"in-time": CAPTURES, "latest-first": CAPTURES[::-1]}.items():
        folder, store = os.path.join(scratch, name), SnapshotStore(spark, os.path.join(scratch, f"{name}-store"))
        for n, part in enumerate(itertools.batched(rows, 6)):
            # Every file repeats a capture of the one before.
            part = [*part, rows[max(0, 6 * n - 1)]]
            spark.createDataFrame(part, SOURCE_TABLES["order_updates"]).coalesce(1).write.parquet(f"{folder}/part{n}")
            OverdueAlerts(store).run(f"{folder}/*", files_per_batch=1)
        found = {r.order_number: r.alert_time for r in OverdueAlerts(store).alerts().collect()}
        assert found == {n: dt.datetime(2006, 1, d) for n, d in ALERTS.items()}


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    alerts = OverdueAlerts(SnapshotStore(spark, scratch))
    assert alerts.alerts().count() == 0
    day = dt.datetime(2006, 1, 6)
    batch = spark.createDataFrame([(1, 7, day.date(), day, day)], alerts.store.read("order_deadlines").schema)
    for _ in range(2):
        alerts.apply_batch(batch, 0)
    assert alerts.store.versions("order_deadlines") == [1, 2]
    assert alerts.alerts().count() == 1
