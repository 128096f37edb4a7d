"""Copy source tables into first snapshots, one per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.schemas import SOURCE_TABLES, schema_of
from snapmart.sources.snapshots import SnapshotExists, SnapshotStore
from snapmart.sources.tables import check_schema, read_source


def parquet_tables(
    spark: SparkSession, source_dir: str, names: list[str] | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Readers for source tables stored as ``<source_dir>/<name>.parquet``."""
    names = names or list(SOURCE_TABLES)
    return {n: (lambda n=n: read_source(spark, source_dir, n, verify=True)) for n in names}


def _store_one(store: SnapshotStore, name: str, reader: Callable[[], DataFrame]) -> None:
    df = reader()
    if name in SOURCE_TABLES:
        df = check_schema(df, schema_of(name), name)
    store.create(name, df, expected_rows=df.count())


def ingest(
    store: SnapshotStore,
    sources: Mapping[str, Callable[[], DataFrame]],
    *,
    resume: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Store each source table as its first snapshot and report rows stored per table.

    Each table is read with its declared schema (a different schema fails
    the table), written to a fresh version folder, and committed only after
    the read-back row count equals the source's. A table that already has a
    committed snapshot is refused, unless ``resume`` is set, in which case it
    is left untouched; folders of interrupted writes are ignored and the
    table is written again beside them. Tables are written by up to
    ``parallelism`` concurrent Spark jobs.

    The completed snapshots (table, version, files, rows, bytes) are, even if
    other tables fail, recorded in a manifest table under ``<root>/_manifests/``. Returns
    table_name, row_count as recorded there.
    """
    if not sources:
        return store.spark.createDataFrame([], "table_name STRING, row_count BIGINT")
    todo, refused = [], []
    for name in sources:
        if store.current_version(name) is None:
            todo.append(name)
        elif not resume:
            refused.append(name)
    errors: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(_store_one, store, name, sources[name]) for name in todo}
        for name, fut in futures.items():
            exc = fut.exception()
            if exc is not None:
                errors[name] = exc
    if refused:
        errors.update({n: SnapshotExists(store.table_path(n)) for n in refused})
    path = f"{store.root}/_manifests/ingest-{uuid.uuid4().hex[:12]}"
    done = [n for n in sources if n not in errors]
    if done:
        versions = [F.when(F.col("table_name") == F.lit(n), F.lit(store.current_version(n))) for n in done]
        manifest = store.manifest(done).withColumn("version", F.coalesce(*versions))
        manifest.write.mode("errorifexists").parquet(path)
    if errors:
        first = next(iter(errors.values()))
        raise RuntimeError(f"ingest failed for {sorted(errors)}: {first}") from first
    return store.spark.read.parquet(path).select("table_name", "row_count")
