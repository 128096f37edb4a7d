"""Physical-plan properties that matter at scale."""

import os
import re

import pytest

from snapmart.operators.changes import compare
from snapmart.plans.captures import order_updates_latest
from snapmart.plans import contacts, orders, revenue
from snapmart.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_status_and_dates_are_pushed_into_the_scan(spark, sf_dir):
    text = _formatted(orders.shipped_orders_2005(spark, sf_dir))
    assert "EqualTo(status,Shipped)" in text
    assert "GreaterThanOrEqual(order_date,2005-01-01)" in text
    assert "LessThan(order_date,2006-01-01)" in text
    # Only the columns the query uses are read: no comments, no shipped_date.
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "comments" not in schema and "shipped_date" not in schema


def test_line_revenue_reads_only_needed_columns(spark, sf_dir):
    text = _formatted(revenue.revenue_by_product_line_2005(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert not any("product_description" in s or "order_line_number" in s for s in schemas)


def test_reports_leave_joins_to_the_planner(spark, sf_dir):
    """No broadcast is forced, and facts are summed per key before they meet a dimension."""
    t = SourceTables(spark, sf_dir)
    plan = orders.orders_per_country(t.shop_orders, t.shop_customers)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [customer_number" in plan[plan.index("Join Inner") :]
    for df in (
        orders.cancelled_by_country(spark, sf_dir),
        revenue.revenue_by_line_year_status(spark, sf_dir),
        revenue.order_lines_enriched(spark, sf_dir),
    ):
        assert "strategy=broadcast" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_top_rows_are_not_sorted_globally(spark, sf_dir):
    assert "TakeOrderedAndProject" in _plan(orders.top_country_by_cancellations(spark, sf_dir))


def test_masking_reports_run_without_python(spark, sf_dir):
    for df in (
        contacts.staff_email_masks(spark, sf_dir),
        contacts.email_local_part_replaced(spark, sf_dir),
        contacts.contact_name_masks(spark, sf_dir),
    ):
        assert "Python" not in _plan(df)


def test_change_detection_is_one_shuffle_of_both_sides(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(compare(t.customer_extract, t.shop_customers, "customer_number"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_capture_batches_scan_the_orders_without_shuffling_them(spark, sf_dir, scratch):
    from snapmart.sources.snapshots import SnapshotStore
    from snapmart.streaming.captures import ORDERS, SEEN, TIME, CaptureStream, with_captures

    t = SourceTables(spark, sf_dir)
    cs = CaptureStream(SnapshotStore(spark, scratch), t.shop_customers)
    cs.initialise(t.shop_orders)
    captures = order_updates_latest(spark, sf_dir).withColumnRenamed(TIME, SEEN)
    df = with_captures(cs.store.read(ORDERS), captures)
    df.collect()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("BroadcastHashJoin" in line for line in lines)
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :-+"))
        subtree = []
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :-+")) <= depth:
                break
            subtree.append(below)
        # A shuffle may carry stored orders only after the semi join has
        # reduced them to the orders the batch touches.
        scans = [j for j, b in enumerate(subtree) if ORDERS in b and "FileScan" in b]
        for j in scans:
            assert any("LeftSemi" in b for b in subtree[:j]), "\n".join(lines)


def test_hot_product_partition_is_split_when_nothing_is_broadcast(spark, data_root):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        # Thresholds scaled down to the test data: one product is on about a tenth of all lines.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "32",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = revenue.order_lines_enriched(spark, os.path.join(data_root, "sf0.1"))
        df._jdf.queryExecution().toRdd().count()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "product_code" in line]
    assert joins and "skew=true" in joins[0]


def test_capture_upsert_is_one_shuffle(spark, sf_dir):
    from snapmart.operators.changes import compare_latest

    t = SourceTables(spark, sf_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(compare_latest(t.order_updates, t.shop_orders, "order_number", "extracted_at"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
