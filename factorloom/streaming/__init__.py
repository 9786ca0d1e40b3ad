"""Structured Streaming jobs that incrementally update stored tables.

Each micro-batch reads and rewrites only the affected partitions in a ``TableStore``. A job
restarted on the same store resumes without losing or duplicating rows.

Watermarks are not used, because corrections can arrive decades late and must still be applied.
Fixed-size state is retained for every key. On a cluster, use Spark's RocksDB state store.
"""
