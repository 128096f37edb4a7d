"""Read source tables stored as Parquet, checked against their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapmart.schemas import SOURCE_TABLES, schema_of
from snapmart.sources import fs


#: When the tables were last changed whose schema was found right; an unchanged one is not checked again.
_CHECKED: dict[str, tuple[int, int]] = {}


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Return ``df`` if its column names and types equal ``declared`` (nullability aside)."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(
            f"{name}: stored columns {[(n, t.simpleString()) for n, t in got]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in want]}"
        )
    return df


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, *, verify: bool = True) -> DataFrame:
    """Read source table ``name`` from ``source_dir``.

    The stored schema must equal the declared one, so a renamed or missing
    column raises :class:`SchemaMismatch` instead of reading as NULL. That is
    checked once, and again when the table has changed. Without
    ``verify`` the declared schema is imposed unchecked, which spares reading
    a file footer.
    Column pruning and filter pushdown reach the Parquet scan either way.
    """
    path = source_path(source_dir, name)
    if name not in SOURCE_TABLES:
        return spark.read.parquet(path)
    if verify:
        changed = fs.changed_at(spark, path)
        if not changed[0] or _CHECKED.get(path) != changed:
            check_schema(spark.read.parquet(path), schema_of(name), name)
            _CHECKED[path] = changed
    return spark.read.schema(schema_of(name)).parquet(path)


class SourceTables:
    """The e-commerce source tables in one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)
