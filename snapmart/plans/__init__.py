"""Jobs over the e-commerce source tables.

Each public job takes ``(spark, source_dir)``, where ``source_dir`` holds the
source tables as ``<name>.parquet``, and returns a DataFrame. Jobs that store
snapshots or result tables write below a fresh folder inside the session's
shared checkpoint folder unless given a path.
"""
