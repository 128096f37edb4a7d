import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.operators.changes import (
    ChangeError,
    apply_changes,
    change_counts,
    change_feed,
    changed_rows,
    key_report,
    latest_per_key,
    rows_without_equal,
)

SCHEMA = "k int, a string, b string"
TARGET = [(1, "x", "y"), (2, "x", None), (3, "old", "y"), (4, "x", "y"), (6, "x", None)]
SOURCE = [(1, "x", "y"), (2, "x", None), (3, "new", "y"), (5, "x", "y"), (6, None, "x")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def pair(spark):
    return spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(TARGET, SCHEMA)


def test_case_table_sync_and_upsert(pair):
    s, t = pair
    assert _rows(apply_changes(s, t, "k")) == sorted(SOURCE, key=repr)
    assert _rows(apply_changes(s, t, "k", mode="upsert")) == sorted(SOURCE + [(4, "x", "y")], key=repr)


def test_case_table_feed(pair):
    s, t = pair
    feed = {r["k"]: (r["a"], r["b"], r["change_type"]) for r in change_feed(s, t, "k").collect()}
    assert feed == {
        3: ("new", "y", "update"),
        4: ("x", "y", "delete"),
        5: ("x", "y", "insert"),
        6: (None, "x", "update"),
    }
    counts = {r[0]: r[1] for r in change_counts(change_feed(s, t, "k")).collect()}
    assert counts == {"insert": 1, "update": 2, "delete": 1}


def test_key_in_last_position_and_column_order(spark, pair):
    s, t = pair
    s2 = s.select("b", "a", "k")
    t2 = t.select("a", "b", "k")
    out = apply_changes(s2, t2, "k")
    assert out.columns == ["a", "b", "k"]
    assert sorted((r.k, r.a, r.b) for r in out.collect()) == sorted(SOURCE, key=lambda r: r[0])


def test_composite_and_key_only(spark):
    t = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0)], "k1 int, k2 string, v double")
    s = spark.createDataFrame([(1, "a", 1.0), (1, "b", 3.0), (2, "a", 0.5)], "k1 int, k2 string, v double")
    feed = {(r.k1, r.k2): r.change_type for r in change_feed(s, t, ["k1", "k2"]).collect()}
    assert feed == {(1, "b"): "update", (2, "a"): "insert"}
    kt = spark.createDataFrame([(1,), (2,)], "k int")
    ks = spark.createDataFrame([(2,), (3,), (3,)], "k int")
    assert _rows(apply_changes(ks, kt, "k")) == [(2,), (3,)]
    assert {r.k: r.change_type for r in change_feed(ks, kt, "k").collect()} == {1: "delete", 3: "insert"}


def test_empty_target(spark, pair):
    s, _ = pair
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(apply_changes(s, empty, "k")) == sorted(SOURCE, key=repr)


def test_invalid_keys_are_quarantined(spark):
    t = spark.createDataFrame([(1, "x", "y"), (2, "x", "y")], SCHEMA)
    s = spark.createDataFrame(
        [(1, "p", "q"), (1, "p", "r"), (None, "n", "n"), (2, "x", "z"), (2, "x", "z"), (9, "a", "a"), (9, "b", "b")],
        SCHEMA,
    )
    # key 1 conflicts (target row stays), key 9 conflicts and is unknown (no row), NULL key dropped.
    assert _rows(apply_changes(s, t, "k")) == [(1, "x", "y"), (2, "x", "z")]
    report = {(r.k, r.reason): (r.row_count, r.distinct_rows) for r in key_report(s, "k").collect()}
    assert report == {(1, "conflicting_rows"): (2, 2), (None, "null_key"): (1, 1), (9, "conflicting_rows"): (2, 2)}


def test_mismatched_columns_fail(spark, pair):
    s, t = pair
    with pytest.raises(ChangeError):
        apply_changes(s.drop("b"), t, "k")
    with pytest.raises(ChangeError):
        apply_changes(s.withColumn("a", s.a.cast("binary")), t, "k")


def test_changed_rows_is_null_safe_and_plain_equality_is_not(spark, pair):
    s, t = pair
    assert _rows(changed_rows(s, t)) == sorted([(3, "new", "y"), (5, "x", "y"), (6, None, "x")], key=repr)
    # Plain equality: rows holding a NULL never find an equal row.
    assert _rows(rows_without_equal(t, s)) == sorted([(2, "x", None), (3, "old", "y"), (4, "x", "y"), (6, "x", None)], key=repr)


def test_product_lines_golden(spark):
    names = ["Classic Cars", "Motorcycles", "Planes", "Ships", "Trains", "Trucks and Buses", "Vintage Cars"]
    schema = "product_line string, text_description string, html_description string, image binary"
    t = spark.createDataFrame([(n, n.lower(), None, None) for n in names], schema)
    src_rows = [(n, n.lower(), "https://example.org/vc" if n == "Vintage Cars" else None, None) for n in names]
    s = spark.createDataFrame(src_rows + [("Uno com Escada", "a cada dia", None, None)], schema)
    counts = {r[0]: r[1] for r in change_counts(change_feed(s, t, "product_line")).collect()}
    assert counts == {"insert": 1, "update": 1, "delete": 0}
    for mode in ("sync", "upsert"):
        assert apply_changes(s, t, "product_line", mode=mode).count() == 8


def test_latest_per_key_ignores_arrival_order(spark):
    rows = [(1, 3, "c"), (1, 1, "a"), (1, 3, "c"), (2, 5, "x"), (1, 2, "b")]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    assert _rows(latest_per_key(df, "k", "ts")) == [(1, 3, "c"), (2, 5, "x")]


row = st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]))


@settings(max_examples=12, deadline=None)
@given(st.lists(row, max_size=8), st.lists(row, max_size=8))
def test_merge_properties(spark, src, tgt):
    tgt = list({r[0]: r for r in tgt}.values())  # a snapshot has unique keys
    s = spark.createDataFrame(src, SCHEMA)
    t = spark.createDataFrame(tgt, SCHEMA)
    distinct = set(src)
    by_key = {}
    for r in distinct:
        by_key.setdefault(r[0], []).append(r)
    valid = {k: rs[0] for k, rs in by_key.items() if len(rs) == 1}
    bad = set(by_key) - set(valid)
    tk = {r[0]: r for r in tgt}
    synced = apply_changes(s, t, "k")
    want = set(valid.values()) | {tk[k] for k in bad if k in tk}
    assert set(map(tuple, synced.collect())) == want
    # Applying the same extract again changes nothing.
    assert change_feed(s, synced, "k").count() == 0
    up = apply_changes(s, t, "k", mode="upsert")
    assert {r.k for r in up.collect()} == set(valid) | set(tk)


def test_a_target_key_held_twice_fails(spark, pair):
    s, _ = pair
    t = spark.createDataFrame([(1, "x", "y"), (1, "x", "z")], SCHEMA)
    with pytest.raises(Exception, match="more than once"):
        apply_changes(s, t, "k").collect()


cap = st.tuples(st.integers(0, 5), st.integers(0, 4), st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]))


@settings(max_examples=10, deadline=None)
@given(st.lists(cap, max_size=10), st.lists(row, max_size=6))
def test_compare_latest_equals_latest_then_upsert(spark, caps, tgt):
    from snapmart.operators.changes import compare_latest

    tgt = list({r[0]: r for r in tgt}.values())
    # Captures of one key taken at the same time are copies of each other.
    caps = list({(k, ts): (k, ts, a, b) for k, ts, a, b in caps}.values())
    c = spark.createDataFrame(caps, "k int, ts int, a string, b string")
    t = spark.createDataFrame(tgt, SCHEMA)
    flagged = compare_latest(c, t, "k", "ts")
    latest = latest_per_key(c, "k", "ts").drop("ts")
    want = apply_changes(latest, t, "k", mode="upsert")
    assert _rows(flagged.drop("_change")) == _rows(want)
    feed = {r.k: r._change for r in flagged.collect() if r._change in ("insert", "update")}
    assert feed == {r.k: r.change_type for r in change_feed(latest, t, "k").collect() if r.change_type != "delete"}


keyed = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]))


@settings(max_examples=10, deadline=None)
@given(st.lists(keyed, max_size=12))
def test_key_report_matches_brute_force(spark, rows):
    from collections import Counter, defaultdict

    df = spark.createDataFrame(rows, SCHEMA)
    per_key = defaultdict(Counter)
    for r in rows:
        per_key[r[0]][r] += 1
    want = {
        (k, "null_key" if k is None else "conflicting_rows"): (sum(c.values()), len(c))
        for k, c in per_key.items()
        if k is None or len(c) > 1
    }
    got = {(r.k, r.reason): (r.row_count, r.distinct_rows) for r in key_report(df, "k").collect()}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(keyed, max_size=8), st.lists(keyed, max_size=8))
def test_keyless_comparisons_match_brute_force(spark, src, tgt):
    s = spark.createDataFrame(src, SCHEMA)
    t = spark.createDataFrame(tgt, SCHEMA)
    # NULL-safe: a row is unchanged when an identical row exists.
    assert set(map(tuple, changed_rows(s, t).collect())) == set(src) - set(tgt)
    assert changed_rows(s, t).count() == len(set(src) - set(tgt))

    # Plain equality: a NULL anywhere never equals anything.
    def equal(a, b):
        return all(x is not None and y is not None and x == y for x, y in zip(a, b))

    want = sorted((r for r in tgt if not any(equal(r, x) for x in src)), key=repr)
    assert _rows(rows_without_equal(t, s)) == want
