"""Apply a fresh extract to a stored snapshot and store the result as a new version."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.changes import (
    CHANGE_TYPES,
    DELETE,
    DROPPED,
    KEPT,
    QUARANTINED,
    REJECTED,
    key_list,
    compare,
)
from snapmart.session import Staged
from snapmart.sources.snapshots import SnapshotStore


class EmptySource(ValueError):
    """A merge was given an empty extract: a failed delivery, or one that would empty the snapshot."""


@dataclass
class MergeResult:
    """Outcome of a stored merge: the current version and what changed."""

    table: str
    version: int
    written: bool
    changes: dict[str, int] = field(default_factory=dict)
    quarantined: int = 0


def merge_snapshot(
    store: SnapshotStore,
    table: str,
    source: DataFrame,
    keys: str | Sequence[str],
    *,
    mode: str = "sync",
    allow_empty: bool = False,
    quarantine_path: str | None = None,
) -> MergeResult:
    """Bring ``table`` in ``store`` in line with ``source`` by key.

    The comparison (:func:`snapmart.operators.changes.compare`) is computed
    once and staged as Parquet below the shared folder; the change counts
    and the new version are read from that staged copy. When nothing
    differs no version is written. Otherwise the new version is written
    beside the current one and becomes current only once complete. The source
    rows of invalid keys are written to ``quarantine_path`` when given, whole
    and with a ``_reason``; the snapshot keeps its own row for such a key.
    """
    keys = key_list(keys)
    flagged = compare(source, store.read(table), keys, mode=mode)
    return store_labelled(
        store,
        table,
        flagged,
        keys,
        mode=mode,
        allow_empty=allow_empty,
        quarantine_path=quarantine_path,
        source=source,
    )


def store_labelled(
    store: SnapshotStore,
    table: str,
    flagged: DataFrame,
    keys: str | Sequence[str],
    *,
    mode: str = "sync",
    allow_empty: bool = False,
    quarantine_path: str | None = None,
    source: DataFrame | None = None,
) -> MergeResult:
    """Store the rows of a labelled comparison (``_change`` column) as the next version.

    The second half of :func:`merge_snapshot`, for comparisons built another
    way (for instance :func:`snapmart.operators.changes.compare_latest`).
    """
    keys = key_list(keys)
    staged = Staged(store.spark, flagged, f"merge-{table}")
    try:
        counts = {
            r["_change"]: r["n"]
            for r in staged.df.groupBy("_change").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        # Every source key is labelled insert, update, unchanged, quarantined
        # or rejected; with none of those the extract was empty.
        if not allow_empty and not (set(counts) - {DELETE, KEPT}):
            raise EmptySource(f"{table}: the extract is empty; pass allow_empty=True to apply it")
        changes = {t: int(counts.get(t, 0)) for t in CHANGE_TYPES}
        quarantined = int(counts.get(QUARANTINED, 0)) + int(counts.get(REJECTED, 0))
        if quarantine_path is not None and quarantined:
            bad = F.col("_change").isin(QUARANTINED, REJECTED)
            found = staged.df.where(bad).select(*[F.col(k).alias(f"_bad_{k}") for k in keys])
            rejected = source if source is not None else staged.df.drop("_change")
            same = reduce(and_, [rejected[k].eqNullSafe(found[f"_bad_{k}"]) for k in keys])
            null_key = reduce(or_, [rejected[k].isNull() for k in keys])
            reason = F.when(null_key, "null key").otherwise("different rows for one key")
            rejected = rejected.join(found, same, "left_semi").withColumn("_reason", reason)
            rejected.write.mode("errorifexists").parquet(quarantine_path)
        current = store.current_version(table)
        if not any(changes.values()):
            return MergeResult(table, current, False, changes, quarantined)
        new_rows = staged.df.where(~F.col("_change").isin(*DROPPED)).drop("_change")
        expected = sum(n for label, n in counts.items() if label not in DROPPED)
        version = store.replace(table, new_rows, expected_rows=expected, based_on=current, mode=mode, changes=changes)
        return MergeResult(table, version, True, changes, quarantined)
    finally:
        staged.drop()
