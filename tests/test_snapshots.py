import os

import pytest
from pyspark.sql import functions as F

from snapmart.operators.merge import EmptySource, merge_snapshot
from snapmart.schemas import SOURCE_TABLES
from snapmart.sources.ingest import ingest, parquet_tables
from snapmart.session import Staged, temporary_tables
from snapmart.sources import fs
from snapmart.sources.snapshots import SnapshotExists, SnapshotStore, publish, write_new
from snapmart.sources.tables import SchemaMismatch, read_source

SCHEMA = "k int, a string"


def test_store_versions_and_replace_from_itself(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    with pytest.raises(SnapshotExists):
        store.create("t", spark.createDataFrame([(9, "z")], SCHEMA))
    cur = store.read("t")
    store.replace("t", cur.where("k = 2"))
    assert store.versions("t") == [1, 2]
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]
    assert store.read("t", 1).count() == 2


def test_uncommitted_folder_is_ignored_and_not_reused(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a")], SCHEMA))
    spark.createDataFrame([(7, "partial")], SCHEMA).write.parquet(store.version_path("t", 2))
    assert store.current_version("t") == 1
    assert store.replace("t", spark.createDataFrame([(3, "c")], SCHEMA)) == 3
    assert [tuple(r) for r in store.read("t").collect()] == [(3, "c")]


def test_failed_replace_keeps_previous_version(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    bad = store.read("t").withColumn("a", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("a")))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert store.current_version("t") == 1
    assert store.read("t").count() == 2


def test_merge_writes_nothing_when_nothing_changed(spark, scratch):
    store = SnapshotStore(spark, scratch)
    rows = [(1, "a"), (2, "b")]
    store.create("t", spark.createDataFrame(rows, SCHEMA))
    src = spark.createDataFrame(rows + [(2, "b")], SCHEMA)
    result = merge_snapshot(store, "t", src, "k")
    assert not result.written and store.versions("t") == [1]
    changed = spark.createDataFrame([(1, "a"), (3, "c")], SCHEMA)
    result = merge_snapshot(store, "t", changed, "k")
    assert result.written and result.changes == {"insert": 1, "update": 0, "delete": 1}
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "a"), (3, "c")]
    assert not merge_snapshot(store, "t", changed, "k").written


def test_merge_refuses_empty_extract(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.create("t", spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(EmptySource):
        merge_snapshot(store, "t", spark.createDataFrame([], SCHEMA), "k")
    assert store.versions("t") == [1]


def test_write_new_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    path = os.path.join(scratch, "lines")
    assert write_new(df, path, expected_rows=2).count() == 2
    before = sorted(os.listdir(path))
    with pytest.raises(SnapshotExists):
        write_new(spark.createDataFrame([(5, "x")], SCHEMA), path)
    assert sorted(os.listdir(path)) == before


def test_publish_replaces_and_rejects_missing_format(spark, scratch):
    path = os.path.join(scratch, "result")
    publish(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), path)
    back = publish(spark.createDataFrame([(3, "c")], SCHEMA), path)
    assert [tuple(r) for r in back.collect()] == [(3, "c")]
    try:
        spark._jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension")
        pytest.skip("Delta is installed")
    except Exception:
        pass
    with pytest.raises(Exception):
        publish(spark.createDataFrame([(4, "d")], SCHEMA), os.path.join(scratch, "d"), format="delta")


def test_ingest_resume_and_manifest(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001")
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    names = ["staff", "offices", "product_lines"]
    ingest(store, parquet_tables(spark, src, names[:1]))
    read_source(spark, src, "offices").write.parquet(store.version_path("offices", 1))
    with pytest.raises(RuntimeError):
        ingest(store, parquet_tables(spark, src, names))
    out = {r.table_name: r.row_count for r in ingest(store, parquet_tables(spark, src, names), resume=True).collect()}
    assert out == {n: read_source(spark, src, n).count() for n in names}
    assert store.versions("staff") == [1] and store.versions("offices") == [2]
    m = {r.table_name: r for r in store.manifest().collect()}
    assert set(m) == set(names)
    assert all(r.file_count >= 1 and r.total_bytes > 0 for r in m.values())
    assert m["offices"].row_count == out["offices"]


def test_schema_mismatch_fails(spark, scratch):
    spark.createDataFrame([("1", "x")], "office_code string, city string").write.parquet(
        os.path.join(scratch, "offices.parquet")
    )
    assert "offices" in SOURCE_TABLES
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "offices", verify=True)


def test_publish_partitioned(spark, scratch):
    path = os.path.join(scratch, "by_status")
    rows = [(1, "Shipped"), (2, "Cancelled"), (3, "Shipped"), (4, None)]
    back = publish(spark.createDataFrame(rows, "k int, status string"), path, partition_by=["status"])
    assert sorted(n for n in os.listdir(f"{path}/v000001") if n.startswith("status=")) == sorted(
        ["status=Cancelled", "status=Shipped", "status=__HIVE_DEFAULT_PARTITION__"]
    )
    assert sorted((r.k, r.status) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_version_scanning_skips_uncommitted_folders(spark, scratch):
    store = SnapshotStore(spark, scratch)
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    store.create("t", df)
    store.replace("t", df)
    df.write.parquet(store.version_path("t", 3))  # a stopped write: files, no marker
    store.replace("t", df)
    df.write.parquet(store.version_path("t", 5))
    assert store.versions("t") == [1, 2, 4]
    assert store.current_version("t") == 4
    assert store.versions_after("t", 1) == [2, 4]
    assert store.versions_after("t", 4) == []
    assert store.replace("t", df) == 6


def test_staged_tables_are_dropped_unless_kept(spark):
    outside = Staged(spark, spark.range(2), "outside")
    with temporary_tables() as kept:
        inside = Staged(spark, outside.df, "inside")
        kept.append(Staged(spark, inside.df, "kept"))
    assert not fs.exists(spark, inside.path)
    assert outside.df.count() == kept[0].df.count() == 2
