"""What stays readable, and what is refused, when a source or a write goes wrong."""

import os

import pytest
from pyspark.sql import functions as F

from snapmart.operators.merge import EmptySource, merge_snapshot
from snapmart.plans import snapshots
from snapmart.plans.captures import order_updates_batch_upsert
from snapmart.plans.orders import cancelled_orders
from snapmart.sources import fs
from snapmart.sources.ingest import ingest
from snapmart.sources.snapshots import SnapshotStore, publish, read_published
from snapmart.sources.tables import SchemaMismatch
from snapmart.streaming.captures import capture_stream, order_updates_stream_upsert


@pytest.fixture
def sources(data_root, scratch):
    """A folder with links to the source tables, in which a test can put others in their place."""
    small = os.path.join(data_root, "sf0.001")
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), os.path.join(scratch, name))
    return scratch


def _instead(spark, sources, name, df, files=1):
    path = os.path.join(sources, f"{name}.parquet")
    rows = df.repartition(files)
    rows.write.parquet(f"{path}.new")
    os.remove(path)
    os.rename(f"{path}.new", path)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("files", [0, 4])
def test_stream_takes_every_capture_whatever_the_layout(spark, sources, files):
    if files:
        _instead(spark, sources, "order_updates", spark.read.parquet(f"{sources}/order_updates.parquet"), files)
    assert _rows(order_updates_stream_upsert(spark, sources)) == _rows(order_updates_batch_upsert(spark, sources))


def test_replayed_batch_publishes_counts_that_a_stop_left_unpublished(spark, sources, monkeypatch):
    stream = capture_stream(spark, sources)
    captures = spark.read.parquet(f"{sources}/order_updates.parquet")
    with monkeypatch.context() as m:
        m.setattr(stream.__class__, "_publish", lambda self: None)
        stream.apply_batch(captures, 0)
    stream.apply_batch(captures, 0)
    assert _rows(read_published(spark, stream.result_path)) == _rows(stream.counts())


def test_version_that_fails_its_row_check_never_becomes_current(spark, scratch):
    store = SnapshotStore(spark, scratch)
    with pytest.raises(IOError):
        store.create("t", spark.range(3), expected_rows=4)
    assert store.current_version("t") is None
    store.create("t", spark.range(3), expected_rows=3)
    with pytest.raises(IOError):
        store.replace("t", spark.range(5), expected_rows=6)
    assert store.read("t").count() == 3


def test_renamed_column_fails_a_report(spark, sources):
    renamed = spark.read.parquet(f"{sources}/shop_orders.parquet").withColumnRenamed("status", "state")
    _instead(spark, sources, "shop_orders", renamed)
    with pytest.raises(SchemaMismatch):
        cancelled_orders(spark, sources)


def test_failed_publish_keeps_the_earlier_table(spark, scratch):
    path = f"{scratch}/result"
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="too bad"):
        publish(spark.range(3).select(F.raise_error(F.lit("too bad")).cast("long").alias("id")), path)
    assert read_published(spark, path).count() == 3
    assert publish(spark.range(5), path).count() == 5


@pytest.mark.parametrize("step", ["write_text", "rename"])
def test_publish_stopped_between_two_steps_leaves_a_whole_table(spark, scratch, monkeypatch, step):
    def stop(*_):
        assert read_published(spark, path).count() == 3  # so does a reader at this moment
        raise KeyboardInterrupt

    path = f"{scratch}/result"
    publish(spark.range(3), path)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(fs, step, stop)
        publish(spark.range(5), path)
    assert read_published(spark, path).count() == 3
    assert publish(spark.range(7), path).count() == 7


def test_extract_is_refused_if_a_source_changes_meanwhile(spark, sources, scratch, monkeypatch):
    def ingest_and_change(store, tables):
        ingest(store, tables)
        _instead(spark, sources, "staff", spark.read.parquet(f"{sources}/staff.parquet").limit(1))

    monkeypatch.setattr(snapshots, "ingest", ingest_and_change)
    with pytest.raises(snapshots.SourceChanged, match="staff"):
        snapshots.consistent_source_extract(spark, sources, store_root=f"{scratch}/set")
    assert not fs.exists(spark, f"{scratch}/set/_EXTRACT_SET")


def test_manifest_lists_what_was_stored_before_a_failure(spark, scratch):
    store = SnapshotStore(spark, scratch)

    def broken():
        raise OSError("no such table")

    with pytest.raises(RuntimeError, match="broken"):
        ingest(store, {"good": lambda: spark.range(2), "broken": broken})
    stored = spark.read.parquet(f"{scratch}/_manifests/*")
    assert [(r.table_name, r.row_count) for r in stored.collect()] == [("good", 2)]


def test_rejected_rows_are_kept_whole_with_their_reason(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    store.create("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    source = spark.createDataFrame([(1, "b"), (1, "c"), (None, "d"), (2, "e")], "k int, v string")
    merge_snapshot(store, "t", source, "k", mode="upsert", quarantine_path=f"{scratch}/bad")
    assert _rows(spark.read.parquet(f"{scratch}/bad")) == [
        (1, "b", "different rows for one key"),
        (1, "c", "different rows for one key"),
        (None, "d", "null key"),
    ]
    assert _rows(store.read("t")) == [(1, "a"), (2, "e")]


def test_upsert_refuses_an_empty_extract(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.create("t", spark.range(2))
    with pytest.raises(EmptySource):
        merge_snapshot(store, "t", spark.range(0), "id", mode="upsert")
