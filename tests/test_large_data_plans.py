"""The jobs with every broadcast disabled, as on data too large to broadcast, against their SQL."""

import os

import pytest
from pyspark.sql import functions as F

from snapmart.plans import captures, changes, orders, related, revenue, teams
from snapmart.sources.tables import SourceTables
from tests.support import duck, rows_of, sql_rows

CASES = {
    "cancelled_by_country": (orders.cancelled_by_country, orders.CANCELLED_BY_COUNTRY_SQL),
    "cancelled_lines": (orders.cancelled_lines_by_country, orders.CANCELLED_LINES_BY_COUNTRY_SQL),
    "cancelled_units": (orders.cancelled_units_by_country, orders.CANCELLED_UNITS_BY_COUNTRY_SQL),
    "order_status": (orders.order_status_by_country, orders.ORDER_STATUS_BY_COUNTRY_SQL),
    "countries_ranked": (orders.countries_ranked_by_orders, orders.COUNTRIES_RANKED_BY_ORDERS_SQL),
    "revenue_2005": (revenue.revenue_by_product_line_2005, revenue.REVENUE_BY_PRODUCT_LINE_2005_SQL),
    "units_2005": (revenue.product_line_units_2005, revenue.PRODUCT_LINE_UNITS_2005_SQL),
    "line_year_status": (revenue.revenue_by_line_year_status, revenue.REVENUE_BY_LINE_YEAR_STATUS_SQL),
    "enriched": (revenue.order_lines_enriched, revenue.ENRICHED_LINES_SQL),
    "customer_feed": (changes.customer_change_feed, changes.CUSTOMER_CHANGE_FEED_SQL),
    "customer_sync": (changes.customer_snapshot_refresh_sync, changes.CUSTOMER_SNAPSHOT_REFRESH_SYNC_SQL),
    "orders_change_feed": (captures.order_updates_change_feed, captures.ORDER_UPDATES_CHANGE_FEED_SQL),
}


@pytest.fixture(scope="module")
def no_broadcast(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k in keys:
        spark.conf.unset(k)


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffled_plan_matches_sql(spark, no_broadcast, sf_dir, name):
    job, sql = CASES[name]
    df = job(spark, sf_dir)
    cols, got = rows_of(df)
    assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    want_cols, want = sql_rows(duck(sf_dir), sql)
    assert cols == want_cols
    assert got == want


def most_lines_in_a_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lines_are_dealt_out_by_order_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 500)
    lines = spark.range(20_000).selectExpr("id div 4 AS order_number", "concat('P', id % 7) AS product_code")
    dealt = orders.in_small_parts(lines)
    assert most_lines_in_a_partition(dealt) < 1000
    assert dealt.select("order_number", F.spark_partition_id()).distinct().count() == 5000
    assert sorted(dealt.collect()) == sorted(lines.collect())


def sales_by_representative(spark, source_dir):
    t = SourceTables(spark, source_dir)
    return teams.sales_by_representative(t.shop_orders, t.order_details, t.shop_customers)


SALES_BY_REPRESENTATIVE_SQL = """
SELECT sales_rep_employee_number AS employee_number, CAST(sum(quantity_ordered * price_each) AS DECIMAL(31,2)) AS own_sales
FROM (SELECT DISTINCT * FROM order_details) JOIN shop_orders USING (order_number) JOIN shop_customers USING (customer_number)
WHERE status = 'Shipped' GROUP BY ALL
"""

SMALL_PARTS = {
    "revenue_all_orders": (revenue.revenue_by_product_line_all_orders, revenue.REVENUE_BY_PRODUCT_LINE_ALL_ORDERS_SQL),
    "line_year_status": (revenue.revenue_by_line_year_status, revenue.REVENUE_BY_LINE_YEAR_STATUS_SQL),
    "sales_by_representative": (sales_by_representative, SALES_BY_REPRESENTATIVE_SQL),
    "enriched": (revenue.order_lines_enriched, revenue.ENRICHED_LINES_SQL),
    "related_products": (related.related_products, related.RELATED_PRODUCTS_SQL),
}


@pytest.mark.parametrize("name", sorted(SMALL_PARTS))
def test_joins_keep_the_small_parts(spark, no_broadcast, sf_dir, monkeypatch, name):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 3000)
    job, sql = SMALL_PARTS[name]
    df = job(spark, sf_dir)
    cols, got = rows_of(df)
    want_cols, want = sql_rows(duck(sf_dir), sql)
    assert (cols, got) == (want_cols, want)
    assert "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()
