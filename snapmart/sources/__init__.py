"""Sources and sinks: database reads, source tables, versioned snapshots, result tables."""
