"""Frequent sets of products, and ranges of changed keys, on small cases."""

from itertools import combinations

from snapmart.plans import baskets
from snapmart.plans.baskets import frequent_sets
from snapmart.plans.key_ranges import changed_ranges, compared_keys
from snapmart.session import Staged


def test_each_part_of_a_frequent_set_is_listed(spark):
    orders = {1: "abcd", 2: "abcde", 3: "bcd", 4: "xyz", 5: "ab"}
    items = spark.createDataFrame([(n, p) for n, held in orders.items() for p in held], "order_number long, product_code string")
    found = {"".join(r.products): (r.product_count, r.order_count) for r in frequent_sets(items, 2).collect()}
    assert found == {"abcd": (4, 2), "abc": (3, 2), "abd": (3, 2), "acd": (3, 2), "bcd": (3, 3)}
    assert frequent_sets(items.limit(0), 2).count() == 0


def test_orders_are_stored_only_with_sets_that_can_grow(spark, monkeypatch):
    monkeypatch.setattr(baskets, "GROWN_PER_TASK", 40)
    items = spark.range(30).selectExpr("id AS order_number", "explode(split('a b c d e f', ' ')) AS product_code")
    before = list(Staged.stored)
    found = {"".join(r.products): r.order_count for r in frequent_sets(items, 30).collect()}
    assert found == {"".join(s): 30 for n in range(3, 7) for s in combinations("abcdef", n)}
    # Each order holds 63 sets; the empty one and 15 others have two or more products after their last.
    stored = [t.df.count() for t in Staged.stored if t not in before and "stage-orders-with-sets" in t.path]
    assert sum(stored) == 30 * 16


def ranges(keys):
    return sorted(tuple(r) for r in changed_ranges(keys).collect())


def test_a_run_ends_only_at_an_unchanged_key(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (9, "d"), (20, "e")], "id long, name string")
    new = spark.createDataFrame([(2, None), (2, None), (3, "C"), (9, "d"), (9, "D"), (20, "e"), (21, "f")], "id long, name string")
    assert ranges(compared_keys(old, new, "id")) == [(1, 1, 1), (3, 9, 2), (21, 21, 1)]
    assert ranges(compared_keys(old, old, "id")) == []
    assert ranges(compared_keys(old, new.limit(0), "id")) == [(1, 20, 5)]


def test_a_run_goes_on_over_many_partitions(spark):
    keys = spark.range(40_000).selectExpr("id AS key", "id NOT IN (5, 39000) AS changed").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ranges(keys) == [(0, 4, 5), (6, 38_999, 38_994), (39_001, 39_999, 999)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
