"""snapmart: keep Parquet copies of operational tables current and report on them.

The library ingests source tables into versioned Parquet snapshots, detects
inserted, updated and deleted rows between a fresh extract and a snapshot,
merges those changes without ever exposing a half-written version, answers
order and revenue questions, masks e-mail addresses and publishes results.
Everything runs as Spark DataFrame plans; see the README for the layout.
"""

__version__ = "0.1.0"
