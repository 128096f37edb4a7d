import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapmart.operators.changes import apply_changes, latest_per_key
from snapmart.plans.orders import orders_per_country
from snapmart.schemas import ORDER_COLUMNS, SOURCE_TABLES
from snapmart.sources.snapshots import SnapshotStore
from snapmart.streaming.captures import CaptureStream

D = dt.date(2005, 1, 1)


def _ts(day, hour=0):
    return dt.datetime(2006, 1, day, hour)


def _order(n, status, customer, ts=None):
    row = (n, D, D, None, status, None, customer)
    return row if ts is None else row + (ts,)


def test_stream_matches_batch_upsert_across_restarts(spark, scratch):
    # Orders and captures are made up for the test.
    customers = spark.createDataFrame(
        [(1, "Spain"), (2, "USA"), (3, None)], "customer_number bigint, country string"
    )
    start = spark.createDataFrame(
        [_order(10, "Cancelled", 1), _order(11, "Shipped", 2), _order(12, "Cancelled", 3)],
        SOURCE_TABLES["shop_orders"],
    )
    cap_schema = SOURCE_TABLES["order_updates"]
    files = [
        [_order(10, "Shipped", 1, _ts(3)), _order(13, "Cancelled", 2, _ts(1))],
        [_order(10, "Cancelled", 1, _ts(2)), _order(13, "Cancelled", 2, _ts(1))],  # late and repeated
        [_order(11, "Cancelled", 2, _ts(4)), _order(12, "Shipped", 3, _ts(5))],
        [_order(12, "Cancelled", 3, _ts(4))],  # older than the one already applied
    ]
    cap_dir = os.path.join(scratch, "captures")
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    cs = CaptureStream(store, customers)
    cs.initialise(start)
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, cap_schema).coalesce(1).write.parquet(os.path.join(cap_dir, f"part{i}"))
        if i in (1, 3):  # process what has arrived, then restart later
            cs.run(os.path.join(cap_dir, "*"), files_per_batch=1)
    cs.run(os.path.join(cap_dir, "*"), files_per_batch=1)

    all_caps = spark.createDataFrame([r for f in files for r in f], cap_schema)
    latest = latest_per_key(all_caps, "order_number", "extracted_at").select(*ORDER_COLUMNS)
    want = apply_changes(latest, start, "order_number", mode="upsert")
    got = cs.orders()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    counts = sorted(map(tuple, cs.counts().collect()), key=repr)
    assert counts == sorted(map(tuple, orders_per_country(want, customers).collect()), key=repr)
    assert counts == sorted([("USA", 2)], key=repr)
    assert [store.commit_info("orders_live", v).get("batch_id") for v in store.versions("orders_live")] == [None, 0, 1, 2, 3]


capture = st.tuples(
    st.integers(10, 14),
    st.sampled_from(["Cancelled", "Shipped", "On Hold"]),
    st.integers(1, 3),
    st.integers(1, 6),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(capture, min_size=1, max_size=10), st.integers(1, 3), st.randoms(use_true_random=False))
def test_stream_result_ignores_arrival_order_and_batching(spark, rows, files, rnd):
    # Orders and captures are made up for the test.
    customers = spark.createDataFrame([(1, "Spain"), (2, "USA"), (3, None)], "customer_number bigint, country string")
    start = spark.createDataFrame(
        [_order(10, "Cancelled", 1), _order(11, "Shipped", 2)], SOURCE_TABLES["shop_orders"]
    )
    caps = [_order(n, s, c, _ts(d)) for n, s, c, d in rows]
    # Captures of one order taken at the same time are copies of each other.
    seen = {}
    caps = [seen.setdefault((r[0], r[7]), r) for r in caps]
    rnd.shuffle(caps)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cap_dir = os.path.join(root, "captures")
    cs = CaptureStream(SnapshotStore(spark, os.path.join(root, "store")), customers)
    cs.initialise(start)
    chunk = -(-len(caps) // files)
    for i in range(files):
        part = caps[i * chunk:(i + 1) * chunk]
        if part:
            spark.createDataFrame(part, SOURCE_TABLES["order_updates"]).coalesce(1).write.parquet(
                os.path.join(cap_dir, f"part{i}")
            )
        if i == 0:
            cs.run(os.path.join(cap_dir, "*"), files_per_batch=1)
    cs.run(os.path.join(cap_dir, "*"), files_per_batch=1)

    latest = latest_per_key(
        spark.createDataFrame(caps, SOURCE_TABLES["order_updates"]), "order_number", "extracted_at"
    ).select(*ORDER_COLUMNS)
    want = apply_changes(latest, start, "order_number", mode="upsert")
    assert sorted(map(tuple, cs.orders().collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, cs.counts().collect()), key=repr) == sorted(
        map(tuple, orders_per_country(want, customers).collect()), key=repr
    )
