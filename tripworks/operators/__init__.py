"""Relational helpers, table layout (partitioned and clustered tables,
pruning, reclustering, retention, incremental loads) and exact order
statistics."""
