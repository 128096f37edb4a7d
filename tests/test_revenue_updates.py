"""Updates of stored revenue, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from snapmart.plans import revenue_updates
from snapmart.plans.revenue_updates import TABLE, update_revenue
from snapmart.sources.snapshots import SnapshotStore

DAY = dt.date(2005, 3, 1)


@pytest.fixture
def store(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    store.create("shop_orders", orders(spark, [(1, "Shipped"), (2, "Shipped"), (3, "On Hold"), (4, "Shipped")]))
    store.create("product_lines", spark.createDataFrame([("Cars",), ("Ships",), ("Kits",)], "product_line string"))
    return store


def orders(spark, rows):
    return spark.createDataFrame([(n, s, DAY) for n, s in rows], "order_number long, status string, order_date date")


@pytest.fixture
def lines(spark):
    rows = [(1, "c", 2, Decimal(10)), (1, "c", 2, Decimal(10)), (2, "s", 1, Decimal(7)), (3, "c", 1, Decimal(5)), (4, "t", 1, Decimal(3)), (4, "s", None, Decimal(3))]
    return spark.createDataFrame(rows, "order_number long, product_code string, quantity_ordered int, price_each decimal(10,2)")


@pytest.fixture
def products(spark):
    return spark.createDataFrame([("c", "Cars"), ("s", "Ships"), ("t", "Trains"), ("n", None)], "product_code string, product_line string")


def figures(df):
    return {r[0]: tuple(float(v) for v in r[1:]) for r in df.collect()}


def test_updates_follow_orders_and_the_list_of_lines(spark, store, lines, products, monkeypatch):
    assert figures(update_revenue(store, lines, products)) == {"Cars": (20, 0, 0, 20), "Ships": (7, 0, 0, 7)}
    store.replace("shop_orders", orders(spark, [(1, "Shipped"), (2, "Cancelled"), (3, "Shipped"), (4, "Shipped")]))
    store.replace("product_lines", spark.createDataFrame([("Cars",), ("Trains",)], "product_line string"))
    read = []
    whole = revenue_updates.catalog_line_totals
    monkeypatch.setattr(revenue_updates, "catalog_line_totals", lambda *a: read.append(a[1]) or whole(*a))
    assert figures(update_revenue(store, lines, products)) == {"Cars": (20, 5, 0, 25), "Ships": (7, 0, 7, 0), "Trains": (0, 3, 0, 3)}
    assert {r.order_number for df in read for r in df.collect()} == {2, 3}  # lines of other orders are not summed again


def test_the_same_changes_are_not_applied_twice(spark, store, lines, products):
    update_revenue(store, lines, products)
    store.replace("shop_orders", orders(spark, [(1, "Shipped"), (2, "Shipped"), (3, "Shipped")]))
    assert figures(update_revenue(store, lines, products)) == {"Cars": (20, 5, 0, 25), "Ships": (7, 0, 0, 7)}
    version = store.current_version(TABLE)
    assert figures(update_revenue(store, lines, products)) == {"Cars": (25, 0, 0, 25), "Ships": (7, 0, 0, 7)}
    assert store.current_version(TABLE) == version
