"""Change detection between a fresh extract (source) and a snapshot (target).

The central step, :func:`compare`, matches source and target per key with
one grouped aggregate over the union of both: the source's row count and
its least and greatest row under Spark's struct ordering, and the target's
row. Two rows compare equal under that ordering exactly when they are equal
column by column with NULL equal to NULL, so the aggregate both removes
exact repeats and detects keys that carry two different rows, without
hashing. Its partial aggregation runs before the shuffle, so a key repeated
in a third of all rows still reaches the shuffle as one row per task.

Both sides are shuffled once, together, and every output (feed, merged
table, counts) is a projection of the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

INSERT, UPDATE, DELETE = "insert", "update", "delete"
UNCHANGED, KEPT, QUARANTINED = "unchanged", "kept", "quarantined"
# An invalid source key that the target does not hold: quarantined, no row.
REJECTED = "rejected"
# Labels whose rows do not belong to the merged table.
DROPPED = (DELETE, REJECTED)
CHANGE_TYPES = (INSERT, UPDATE, DELETE)
MODES = ("sync", "upsert")


class ChangeError(ValueError):
    """Invalid key specification or incompatible tables."""


def key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def aligned(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``source`` with the target's columns in the target's order.

    Columns are matched by name; a missing or extra column or a different
    type is an error rather than a silent positional match.
    """
    s_types = {f.name: f.dataType for f in source.schema.fields}
    t_types = {f.name: f.dataType for f in target.schema.fields}
    if set(s_types) != set(t_types):
        raise ChangeError(
            f"column sets differ: only in source {sorted(set(s_types) - set(t_types))}, "
            f"only in target {sorted(set(t_types) - set(s_types))}"
        )
    bad = [c for c in t_types if s_types[c] != t_types[c]]
    if bad:
        raise ChangeError(f"column types differ for {bad}")
    if any(isinstance(t, MapType) for t in t_types.values()):
        raise ChangeError("map columns cannot be compared; convert them with map_entries first")
    return source.select(*target.columns)


def _value_struct(df: DataFrame, keys: list[str]) -> Column:
    values = [c for c in df.columns if c not in keys]
    # A key-only table still needs a comparable value; a constant one.
    return F.struct(*values) if values else F.struct(F.lit(True).alias("_present"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (NULL equals NULL)."""
    return df.distinct()


def changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source rows that equal no target row; deletions are not visible.

    No key is used. Rows compare column by column in the target's order,
    NULL equal to NULL (``EXCEPT DISTINCT``).
    """
    return aligned(source, target).subtract(target)


def rows_without_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows that no right row equals in every column under plain ``=``.

    A NULL in any column never equals anything, so left rows holding a NULL
    always survive. This is a deliberate contrast to :func:`changed_rows`.
    """
    right = aligned(right, left)
    cond = [left[c] == right[c] for c in left.columns]
    return left.join(right, cond, "left_anti")


def keys_present(target: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Target rows whose key occurs in ``other``, with the target's own values.

    ``other``'s keys are de-duplicated first (combined before the shuffle),
    so a key repeated many times costs one row; the join reuses that
    partitioning.
    """
    keys = key_list(keys)
    return target.join(other.select(*keys).distinct(), keys, "left_semi")


def keys_absent(target: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Target rows whose key occurs nowhere in ``other`` (its keys de-duplicated first)."""
    keys = key_list(keys)
    return target.join(other.select(*keys).distinct(), keys, "left_anti")


def resolve_source(source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per source key: ``keys``, ``_rows``, ``_row`` (the values) and ``_valid``.

    A key is valid when it has no NULL part and all its rows are identical;
    exact repeats alone keep it valid. ``_row`` is the key's row when valid.
    """
    keys = key_list(keys)
    if not keys:
        raise ChangeError("at least one key column is required")
    row = _value_struct(source, keys)
    agg = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()
    return agg.select(
        *keys,
        "_rows",
        F.col("_lo").alias("_row"),
        (key_ok & F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_valid"),
    )


def key_report(source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys of ``source`` that cannot be merged, with the reason and row counts.

    Columns: the keys, ``reason`` (``null_key`` or ``conflicting_rows``),
    ``row_count`` (rows with the key) and ``distinct_rows`` (different rows
    among them). Both aggregates combine partially before their shuffle.
    """
    keys = key_list(keys)
    per_row = source.groupBy(*source.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_c").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return per_key.where(null_key | (F.col("distinct_rows") > 1)).select(
        *keys,
        F.when(null_key, F.lit("null_key")).otherwise(F.lit("conflicting_rows")).alias("reason"),
        "row_count",
        "distinct_rows",
    )


def compare(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str], *, mode: str = "sync"
) -> DataFrame:
    """Match the source to the target by key and label every key.

    Output columns: the target's columns holding each key's resulting row
    (the source row for inserts and updates, the target row otherwise) and
    ``_change``, one of ``insert``, ``update``, ``delete`` (sync mode only),
    ``unchanged``, ``kept`` (upsert mode: key only in the target),
    ``quarantined`` (invalid source key; the target row stays) and
    ``rejected`` (invalid source key the target does not hold; no row).

    The full outer match is one grouped aggregate over the union of both
    sides: per key, the source's row count and least and greatest row, and
    the target's row. Both sides are shuffled once, together, after partial
    aggregation, and no join stage follows. A key held twice by the target
    fails the query, since a snapshot holds one row per key.
    """
    if mode not in MODES:
        raise ChangeError(f"mode must be one of {MODES}")
    keys = key_list(keys)
    missing = [k for k in keys if k not in target.columns]
    if missing:
        raise ChangeError(f"key columns {missing} are not in the table")
    src = aligned(source, target)
    side = F.col("_side")
    both = src.select(*keys, _value_struct(src, keys).alias("_v"), F.lit(1).alias("_side")).unionByName(
        target.select(*keys, _value_struct(target, keys).alias("_v"), F.lit(2).alias("_side"))
    )
    from_s = F.when(side == 1, F.col("_v"))
    agg = both.groupBy(*keys).agg(
        F.count(F.when(side == 1, F.lit(1))).alias("_rows"),
        F.min(from_s).alias("_lo"),
        F.max(from_s).alias("_row"),
        F.count(F.when(side == 2, F.lit(1))).alias("_t_rows"),
        F.max(F.when(side == 2, F.col("_v"))).alias("_old"),
    )
    key_ok = F.lit(True)
    for k in keys:
        key_ok = key_ok & F.col(k).isNotNull()

    in_s = F.col("_rows") > 0
    in_t = F.col("_t_rows") > 0
    valid = in_s & key_ok & F.col("_lo").eqNullSafe(F.col("_row"))
    change = (
        F.when(F.col("_t_rows") > 1, F.raise_error(F.lit("the target holds a key more than once")))
        .when(valid & ~in_t, F.lit(INSERT))
        .when(valid & ~F.col("_row").eqNullSafe(F.col("_old")), F.lit(UPDATE))
        .when(valid, F.lit(UNCHANGED))
        .when(in_s & in_t, F.lit(QUARANTINED))
        .when(in_s, F.lit(REJECTED))
        .otherwise(F.lit(DELETE if mode == "sync" else KEPT))
    )
    labelled = agg.select(*keys, "_row", "_old", change.cast("string").alias("_change"))
    use_new = F.col("_change").isin(INSERT, UPDATE, UNCHANGED)
    values = [c for c in target.columns if c not in keys]
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        else:
            out.append(F.when(use_new, F.col("_row")[c]).otherwise(F.col("_old")[c]).alias(c))
    if not values:
        out = [F.col(c) for c in target.columns]
    return labelled.select(*out, "_change")


def compare_latest(
    captures: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    order_by: str,
    *,
    mode: str = "upsert",
) -> DataFrame:
    """Label every key by its newest capture against the target row, in one aggregate.

    ``captures`` holds the target's columns plus ``order_by``; rows of one key
    equal in ``order_by`` are copies. Output as :func:`compare`: the target's
    columns (the newest capture's values where the key has captures) and
    ``_change``: ``insert``, ``update``, ``unchanged``, and for keys without
    captures ``kept`` (upsert) or ``delete`` (sync). Captures and target are
    shuffled once, together; the newest capture per key is found by a
    partial ``max`` before the shuffle, whatever the arrival order.
    """
    if mode not in MODES:
        raise ChangeError(f"mode must be one of {MODES}")
    keys = key_list(keys)
    if order_by not in captures.columns:
        raise ChangeError(f"{order_by} is not a column of the captures")
    aligned(captures.drop(order_by), target)
    values = [c for c in target.columns if c not in keys]
    cap_struct = F.struct(F.col(order_by), *[F.col(c) for c in values])
    c_type = captures.select(cap_struct.alias("s")).schema["s"].dataType
    t_type = target.select(_value_struct(target, keys).alias("s")).schema["s"].dataType
    both = captures.select(*keys, cap_struct.alias("_c"), F.lit(None).cast(t_type).alias("_t")).unionByName(
        target.select(*keys, F.lit(None).cast(c_type).alias("_c"), _value_struct(target, keys).alias("_t"))
    )
    agg = both.groupBy(*keys).agg(
        F.max("_c").alias("_new"), F.max("_t").alias("_old"), F.count("_t").alias("_t_rows")
    )
    new_row = F.struct(*[F.col("_new")[c].alias(c) for c in values]) if values else None
    has_new = F.col("_new").isNotNull()
    in_t = F.col("_t_rows") > 0
    differs = ~new_row.eqNullSafe(F.col("_old")) if values else F.lit(False)
    change = (
        F.when(F.col("_t_rows") > 1, F.raise_error(F.lit("the target holds a key more than once")))
        .when(has_new & ~in_t, F.lit(INSERT))
        .when(has_new & differs, F.lit(UPDATE))
        .when(has_new, F.lit(UNCHANGED))
        .otherwise(F.lit(DELETE if mode == "sync" else KEPT))
    )
    out = [
        F.col(c)
        if c in keys
        else F.when(has_new, F.col("_new")[c]).otherwise(F.col("_old")[c]).alias(c)
        for c in target.columns
    ]
    return agg.select(*out, change.cast("string").alias("_change"))


def change_feed(source: DataFrame, target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Differences by key: the table's columns plus ``change_type``.

    ``insert`` (key only in the source, source values), ``update`` (key in
    both, some column differs, source values) or ``delete`` (key only in the
    target, target values). Unchanged keys and invalid source keys (NULL, or
    two different rows) give no row.
    """
    flagged = compare(source, target, keys, mode="sync")
    return flagged.where(F.col("_change").isin(*CHANGE_TYPES)).withColumnRenamed(
        "_change", "change_type"
    )


def apply_changes(
    source: DataFrame, target: DataFrame, keys: str | Sequence[str], *, mode: str = "sync"
) -> DataFrame:
    """The target after applying the source by key.

    ``sync``: the result holds every valid source key with the source row,
    and invalid source keys with the target row; keys only in the target are
    deleted. ``upsert``: the same, but keys only in the target are kept.
    """
    flagged = compare(source, target, keys, mode=mode)
    return flagged.where(~F.col("_change").isin(*DROPPED)).drop("_change")


def change_counts(feed: DataFrame, column: str = "change_type") -> DataFrame:
    """Rows per change type, all three types present (0 when absent).

    One global aggregate (partial per task, a single row to combine), then
    unpivoted into one row per type.
    """
    counts = feed.agg(
        *[F.count(F.when(F.col(column) == F.lit(t), F.lit(1))).alias(f"_{t}") for t in CHANGE_TYPES]
    )
    pairs = ", ".join(f"'{t}', _{t}" for t in CHANGE_TYPES)
    return counts.select(
        F.expr(f"stack({len(CHANGE_TYPES)}, {pairs}) AS (change_type, row_count)")
    ).select("change_type", F.col("row_count").cast("bigint"))


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str) -> DataFrame:
    """For each key, the row with the greatest ``order_by`` value.

    Uses one grouped ``max`` over a struct led by ``order_by``: partial
    aggregation keeps a single candidate per key and task before the shuffle,
    so arrival order, repeats and hot keys do not matter. Ties on
    ``order_by`` are settled by the remaining columns, deterministically.
    """
    keys = key_list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    best = F.max(F.struct(order_by, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) for c in df.columns if c in keys]
        + [F.col("_best")[c].alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)
