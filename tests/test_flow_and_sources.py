import os

import pytest

from snapmart.plans.end_to_end import end_to_end_refresh_and_report
from snapmart.sources.jdbc import JdbcConnection
from snapmart.sources.snapshots import SnapshotStore


def test_flow_rerun_gives_the_same_tables(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "flow")
    first = sorted(map(tuple, end_to_end_refresh_and_report(spark, src, root=root).collect()))
    store = SnapshotStore(spark, os.path.join(root, "snapshots"))
    versions = {t: store.versions(t) for t in store.tables()}
    second = sorted(map(tuple, end_to_end_refresh_and_report(spark, src, root=root).collect()))
    assert first == second
    assert {t: store.versions(t) for t in store.tables()} == versions
    assert [n for n, _ in first] == sorted(
        ["product_lines", "cancelled_count_by_country", "revenue_product_line", "office_5_contacts"]
    )
    assert len(store.versions("product_lines")) == 2  # the refresh wrote one new version, once


def test_jdbc_connection_never_shows_the_password():
    # Login details made up for the test.
    conn = JdbcConnection("jdbc:postgresql://db.example:5432/shop", user="reader", password="not-a-real-secret")
    assert "not-a-real-secret" not in repr(conn)
    assert "not-a-real-secret" not in str(conn)
    assert conn.options()["password"] == "not-a-real-secret"


def test_command_line_lists_and_runs_jobs(spark, scratch, data_root, capsys):
    from snapmart.__main__ import _jobs, main

    jobs = _jobs()
    assert "orders.cancelled_by_country" in jobs and "streaming.order_updates_stream_upsert" in jobs
    assert main(["--list"]) == 0
    assert "revenue.product_line_units_2005" in capsys.readouterr().out
    out = os.path.join(scratch, "q1")
    assert main(["orders.cancelled_by_country", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs["orders.cancelled_by_country"](
        spark, os.path.join(data_root, "sf0.001")
    ).count()


def test_read_jdbc_sets_partitioned_read_options(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from snapmart.sources.jdbc import read_jdbc

    seen = {}

    def option(self, key, value):
        seen[key] = value
        return self

    def options(self, **opts):
        seen.update(opts)
        return self

    monkeypatch.setattr(DataFrameReader, "option", option)
    monkeypatch.setattr(DataFrameReader, "options", options)
    monkeypatch.setattr(DataFrameReader, "load", lambda self, *a, **k: "loaded")
    # Connection details made up for the test; nothing is contacted.
    conn = JdbcConnection("jdbc:postgresql://db.example/shop", user="reader", password="pw", driver="org.postgresql.Driver")
    out = read_jdbc(
        spark,
        conn,
        "shop_orders",
        partition_column="order_number",
        num_partitions=8,
        lower_bound=10100,
        upper_bound=20000,
        session_init="SET TRANSACTION ISOLATION LEVEL REPEATABLE READ",
    )
    assert out == "loaded"
    assert seen["dbtable"] == "shop_orders"
    assert (seen["partitionColumn"], seen["lowerBound"], seen["upperBound"], seen["numPartitions"]) == (
        "order_number",
        "10100",
        "20000",
        "8",
    )
    assert seen["user"] == "reader" and seen["password"] == "pw" and seen["driver"] == "org.postgresql.Driver"
    assert seen["sessionInitStatement"].startswith("SET TRANSACTION")
    assert seen["preferTimestampNTZ"] == "true" and seen["fetchsize"] == "10000"


def test_flow_stops_at_the_first_failed_stage(spark, scratch, data_root):
    from snapmart.operators.merge import EmptySource
    from snapmart.plans.end_to_end import run_flow
    from snapmart.schemas import SOURCE_TABLES, schema_of
    from snapmart.sources.tables import read_source

    src = os.path.join(scratch, "source")
    for name in SOURCE_TABLES:
        df = read_source(spark, os.path.join(data_root, "sf0.001"), name)
        if name == "product_lines_extract":
            df = spark.createDataFrame([], schema_of(name))  # an extract that delivered nothing
        df.write.parquet(os.path.join(src, f"{name}.parquet"))
    root = os.path.join(scratch, "flow")
    with pytest.raises(EmptySource):
        run_flow(spark, src, root)
    store = SnapshotStore(spark, os.path.join(root, "snapshots"))
    assert set(store.tables()) == set(SOURCE_TABLES)
    assert store.versions("product_lines") == [1]
    assert store.read("product_lines").count() == read_source(spark, src, "product_lines").count()
    assert not os.path.exists(os.path.join(root, "results"))
