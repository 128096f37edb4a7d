"""Jobs whose result no SQL states, checked by brute force and exact round trips."""

import glob
import os
from collections import Counter

from snapmart.plans.snapshots import OPERATIONAL_TABLES, consistent_source_extract, ingested_store
from snapmart.sources.tables import read_source


def _multiset(df):
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def test_manifest_matches_a_direct_listing(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001")
    names = ["staff", "payments", "product_lines"]
    store = ingested_store(spark, src, names, store_root=os.path.join(scratch, "store"))
    rows = {r.table_name: r for r in store.manifest().collect()}
    assert set(rows) == set(names)
    for name in names:
        folder = store.version_path(name, store.current_version(name)).replace("file:", "")
        files = glob.glob(os.path.join(folder, "*.parquet"))
        assert rows[name].file_count == len(files)
        assert rows[name].total_bytes == sum(os.path.getsize(f) for f in files)
        assert rows[name].row_count == read_source(spark, src, name).count()


def test_consistent_extract_round_trips_every_table(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "extract")
    out = {r.table_name: (r.version, r.row_count) for r in consistent_source_extract(spark, src, store_root=root).collect()}
    assert set(out) == set(OPERATIONAL_TABLES)
    assert os.path.exists(os.path.join(root, "_EXTRACT_SET"))
    from snapmart.sources.snapshots import SnapshotStore

    store = SnapshotStore(spark, root)
    for name in OPERATIONAL_TABLES:
        stored = store.read(name)
        source = read_source(spark, src, name)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in source.schema]
        assert _multiset(stored) == _multiset(source)
        assert out[name][1] == source.count()
