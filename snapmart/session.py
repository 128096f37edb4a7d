"""Session-level helpers: runtime settings, the shared work folder, staging tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

# Runtime settings the jobs are designed for: adaptive execution re-plans joins
# on measured sizes, splits skewed partitions (a hot customer or product) and
# merges small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Shuffle partitions (and so snapshot files written after a merge) of about this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession, conf: dict[str, str] | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (or ``conf``) to the session's runtime settings."""
    for key, value in (conf or RECOMMENDED_CONF).items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Work tables (staged merges, stream checkpoints, result tables of the
    bundled jobs) live below it, so they survive the loss of any executor.
    A local session without the setting gets a fresh scratch folder, since
    its only executor is the local process; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        import tempfile

        conf = tempfile.mkdtemp(prefix="snapmart-")
    sc.setCheckpointDir(conf)
    return str(sc._jsc.sc().getCheckpointDir().get())


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/snapmart/{label}-{uuid.uuid4().hex[:12]}"


class Staged:
    """A DataFrame written once as Parquet below the shared folder and read back.

    Cuts the lineage of an expensive plan (a merge join, say) so that several
    actions reuse one computation, and so that a lost executor costs only
    the re-read of a file, not a recomputation. ``drop()`` removes the folder,
    which this object created itself. With ``by``, rows that differ in these
    columns are in different folders. :func:`temporary_tables` drops those that
    nobody else does.
    """

    stored: ClassVar[list[Staged]] = []

    def __init__(self, spark: SparkSession, df: DataFrame, label: str, by: tuple[str, ...] = ()):
        from snapmart.sources import fs

        self._spark = spark
        self.path = new_work_dir(spark, f"stage-{label}")
        df.write.mode("errorifexists").partitionBy(*by).parquet(self.path)
        # The types of columns in folder names would be guessed, and they would come last.
        self.df = spark.read.schema(df.schema).parquet(self.path).select(*df.columns) if by else spark.read.parquet(self.path)
        self._fs = fs
        self.stored.append(self)

    def drop(self) -> None:
        self.stored.remove(self)
        self._fs.delete(self._spark, self.path)


@contextmanager
def temporary_tables() -> Iterator[list[Staged]]:
    """Drop the tables staged inside the block at its end, but for those it adds to the list that it gets.

    A job's result may still read its staged tables, so write it inside the block.
    """
    before, kept = list(Staged.stored), []
    try:
        yield kept
    finally:
        for table in [t for t in Staged.stored if t not in before and t not in kept]:
            table.drop()
