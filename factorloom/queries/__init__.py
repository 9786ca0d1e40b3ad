"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables use a new
scratch store under ``spark.checkpoint.dir``. To keep those tables, call the underlying job in
``factorloom.plans`` or ``factorloom.streaming`` with your own store.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL. The tests compare the
results of the two implementations.
"""
