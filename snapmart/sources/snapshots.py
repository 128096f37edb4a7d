"""Versioned Parquet snapshots, first-snapshot writes and result-table publishing.

Layout of a store::

    <root>/<table>/v000001/part-*.parquet
    <root>/<table>/v000001/_COMMITTED      written last; JSON with the row count

A version is current once its ``_COMMITTED`` marker exists, and the current
version of a table is its highest committed one. A new version is always
written beside the current one, in a folder no earlier run used, so a job
may read the version it replaces, and a stop at any point leaves the
previous version current and intact. Folders without a marker are leftovers
of stopped runs; they are never read and never reused. One writer per table
is assumed.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.sources import fs

MARKER = "_COMMITTED"
TRANSACTIONAL = ("delta", "iceberg", "hudi")
_VERSION = re.compile(r"^v(\d+)$")


class SnapshotExists(FileExistsError):
    """A first snapshot was requested where one already exists."""


class NoSnapshot(FileNotFoundError):
    """A table has no committed version."""


def write_new(df: DataFrame, path: str, *, expected_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a first snapshot at ``path`` and return what reads back.

    Refuses an existing path and leaves it untouched. When ``expected_rows``
    is given the read-back row count must equal it.
    """
    spark = df.sparkSession
    if fs.exists(spark, path):
        raise SnapshotExists(path)
    df.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    if expected_rows is not None:
        stored = back.count()
        if stored != expected_rows:
            raise IOError(f"{path}: stored {stored} rows, expected {expected_rows}")
    return back


def publish(
    df: DataFrame, path: str, *, format: str = "parquet", partition_by: list[str] | None = None
) -> DataFrame:
    """Publish a result table at ``path`` in ``format``, replacing any earlier table.

    ``format`` is used as given: a format whose connector is not installed
    (``delta`` without its package, say) fails rather than falling back.
    ``partition_by`` lays a large result out in folders per value, so that
    readers filtering on those columns skip the rest. Returns the table read
    back from ``path``.

    A table of plain files is stored as the next version of a snapshot at
    ``path``, and one small file makes it current once it reads back. Readers
    call :func:`read_published`, which finds a whole table at every moment; a
    failed or stopped publish leaves the earlier one current. Earlier versions
    stay, for you to keep or remove. Formats with transactions replace their
    table themselves.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if format in TRANSACTIONAL:
        writer = df.write.format(format).mode("overwrite")
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)
        return spark.read.format(format).load(path)
    root, name = path.rsplit("/", 1)
    SnapshotStore(spark, root).replace(name, df, format=format, partition_by=partition_by)
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table of plain files last published at ``path``."""
    root, name = path.rstrip("/").rsplit("/", 1)
    return SnapshotStore(spark, root).read(name)


class SnapshotStore:
    """Versioned snapshots of many tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout -----------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_path(table)}/v{version:06d}"

    def _version_numbers(self, table: str) -> list[int]:
        nums = []
        for name in fs.list_names(self.spark, self.table_path(table)):
            m = _VERSION.match(name)
            if m:
                nums.append(int(m.group(1)))
        return sorted(nums)

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first."""
        return [
            v
            for v in self._version_numbers(table)
            if fs.exists(self.spark, f"{self.version_path(table, v)}/{MARKER}")
        ]

    def versions_after(self, table: str, version: int) -> list[int]:
        """Committed versions of ``table`` newer than ``version``, oldest first.

        Only the newer folders are checked for a marker, so the cost follows
        the number of new versions, not the table's whole history.
        """
        return [
            v
            for v in self._version_numbers(table)
            if v > version and fs.exists(self.spark, f"{self.version_path(table, v)}/{MARKER}")
        ]

    def current_version(self, table: str) -> int | None:
        """The highest committed version, found from the newest folder down."""
        for v in reversed(self._version_numbers(table)):
            if fs.exists(self.spark, f"{self.version_path(table, v)}/{MARKER}"):
                return v
        return None

    def commit_info(self, table: str, version: int | None = None) -> dict:
        version = version if version is not None else self.current_version(table)
        if version is None:
            raise NoSnapshot(table)
        return json.loads(fs.read_text(self.spark, f"{self.version_path(table, version)}/{MARKER}"))

    def tables(self) -> list[str]:
        """Tables with at least one committed version."""
        return sorted(t for t in fs.list_names(self.spark, self.root) if self.versions(t))

    # -- read -------------------------------------------------------------------
    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a committed version (the current one by default), schema from the files."""
        version = version if version is not None else self.current_version(table)
        if version is None:
            raise NoSnapshot(table)
        format = self.commit_info(table, version).get("format", "parquet")
        return self.spark.read.format(format).load(self.version_path(table, version))

    # -- write ------------------------------------------------------------------
    def _write_version(
        self,
        table: str,
        df: DataFrame,
        extra: dict | None,
        expected_rows: int | None,
        format: str = "parquet",
        partition_by: list[str] | None = None,
    ) -> int:
        """Write the next version; it becomes current only if it holds the expected rows."""
        version = (self._version_numbers(table) or [0])[-1] + 1
        path = self.version_path(table, version)
        df.write.format(format).mode("errorifexists").partitionBy(*partition_by or ()).save(path)
        rows = self.spark.read.format(format).load(path).count()
        if expected_rows is not None and rows != expected_rows:
            raise IOError(f"{table} v{version}: stored {rows} rows, expected {expected_rows}")
        info = {"version": version, "rows": rows, "format": format}
        info.update(extra or {})
        # Written under another name first, so that no reader finds half a marker.
        fs.write_text(self.spark, f"{path}/{MARKER}.new", json.dumps(info, sort_keys=True))
        fs.rename(self.spark, f"{path}/{MARKER}.new", f"{path}/{MARKER}")
        return version

    def create(self, table: str, df: DataFrame, *, expected_rows: int | None = None) -> int:
        """Store the first snapshot of ``table``; refuses a table that already has one."""
        if self.versions(table):
            raise SnapshotExists(self.table_path(table))
        extra = {"expected_rows": expected_rows} if expected_rows is not None else None
        return self._write_version(table, df, extra, expected_rows)

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        expected_rows: int | None = None,
        format: str = "parquet",
        partition_by: list[str] | None = None,
        **extra,
    ) -> int:
        """Store ``df`` as the next version of ``table`` and make it current.

        ``df`` may read the current version: the new files go to a fresh
        folder and the switch is the marker written after the write.
        """
        return self._write_version(table, df, extra or None, expected_rows, format, partition_by)

    # -- inspection -----------------------------------------------------------
    def manifest(self, tables: list[str] | None = None) -> DataFrame:
        """One row per current snapshot: table_name, file_count, row_count, total_bytes.

        Data files are listed with Spark's binary-file source (contents are
        not read); markers such as ``_SUCCESS`` and ``_COMMITTED`` are not
        data and are left out. Row counts come from the Parquet footers.
        """
        tables = tables if tables is not None else self.tables()
        parts = []
        for table in tables:
            path = self.version_path(table, self.current_version(table))
            files = (
                self.spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .load(path)
                .select(
                    F.lit(table).alias("table_name"),
                    F.lit(1).alias("files"),
                    F.col("length").alias("bytes"),
                    F.lit(0).alias("rows"),
                )
            )
            rows = self.spark.read.parquet(path).select(
                F.lit(table).alias("table_name"),
                F.lit(0).alias("files"),
                F.lit(0).cast("bigint").alias("bytes"),
                F.lit(1).alias("rows"),
            )
            parts.extend([files, rows])
        if not parts:
            return self.spark.createDataFrame(
                [], "table_name STRING, file_count BIGINT, row_count BIGINT, total_bytes BIGINT"
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("table_name").agg(
            F.sum("files").cast("bigint").alias("file_count"),
            F.sum("rows").cast("bigint").alias("row_count"),
            F.sum("bytes").cast("bigint").alias("total_bytes"),
        )
