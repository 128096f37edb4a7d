"""Small file-system calls through Hadoop's FileSystem API.

Going through the JVM keeps every path scheme Spark supports (local, HDFS,
object stores) working for commit markers and listings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _resolve(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, jpath = _resolve(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it exists (a create is atomic)."""
    fs, jpath = _resolve(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _resolve(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Move ``path`` to ``to``, which must not exist."""
    fs, jpath = _resolve(spark, path)
    if not fs.rename(jpath, spark._jvm.org.apache.hadoop.fs.Path(to)):
        raise IOError(f"{path} could not be renamed to {to}")


def state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of every file at or below ``path``."""
    fs, jpath = _resolve(spark, path)
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath()), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


def changed_at(spark: SparkSession, path: str) -> tuple[int, int]:
    """Time of change (0 where the store keeps none) and size of the file or folder ``path`` itself."""
    fs, jpath = _resolve(spark, path)
    status = fs.getFileStatus(jpath)
    return int(status.getModificationTime()), int(status.getLen())


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively. Callers only pass folders they created."""
    fs, jpath = _resolve(spark, path)
    fs.delete(jpath, True)
