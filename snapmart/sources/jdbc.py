"""Read database tables over JDBC in parallel key ranges.

Spark splits ``[lower_bound, upper_bound)`` on ``partition_column`` into
``num_partitions`` strides; the first range also takes values below the
lower bound and NULLs, the last takes everything above the upper bound, so
every row is read exactly once whatever bounds are chosen. Bounds only
steer the balance of the ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect. The password is never shown in ``repr`` or logs."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts


def key_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    return row[0], row[1]  # databases differ in the case of column names


def read_jdbc(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound=None,
    upper_bound=None,
    fetch_size: int = 10_000,
    session_init: str | None = None,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel ranges of ``partition_column``.

    Without bounds the database is asked for the column's range first.
    ``session_init`` runs on every connection before reading; with
    PostgreSQL it can pin all connections to one exported snapshot so that
    parallel ranges and several tables agree with each other.
    """
    reader = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    if partition_column and num_partitions and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            lo, hi = key_bounds(spark, conn, table, partition_column)
            lower_bound = lo if lower_bound is None else lower_bound
            upper_bound = hi if upper_bound is None else upper_bound
        if lower_bound is not None and upper_bound is not None:
            if upper_bound <= lower_bound:
                upper_bound = lower_bound + (dt.timedelta(days=1) if isinstance(lower_bound, dt.date) else 1)
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()


def jdbc_tables(
    spark: SparkSession,
    conn: JdbcConnection,
    tables: dict[str, tuple[str | None, int]],
    **kwargs,
) -> dict[str, Callable[[], DataFrame]]:
    """Readers for :func:`snapmart.sources.ingest.ingest`: name -> (partition column, ranges)."""
    return {
        name: (lambda name=name, col=col, n=n: read_jdbc(
            spark, conn, name, partition_column=col, num_partitions=n, **kwargs
        ))
        for name, (col, n) in tables.items()
    }
