"""Spark session setup, size limits and shared scratch storage."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
GROUP_ROW_LIMIT = "spark.factorloom.groupRowLimit"
DEFAULT_GROUP_ROW_LIMIT = 100_000
BUCKET_CELL_LIMIT = "spark.factorloom.bucketCellLimit"
DEFAULT_BUCKET_CELL_LIMIT = 5_000_000

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One job generates more classes than the default cache holds, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows query planning on 60-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_TUNING_SETTINGS = {
    # Whole-stage codegen on wide tables produces methods too large for the JVM to compile well.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Window stages are compute-intensive, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_pending_cleanup: ContextVar[list[str]] = ContextVar("released_later")


def build_session(
    app_name: str = "factorloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned SparkSession. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return tune(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def tune(spark: SparkSession) -> SparkSession:
    """Tune a session for wide panels without overriding explicitly configured settings."""
    for key, value in _TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`tune` temporarily, restoring the session configuration on exit."""
    unset_keys = [key for key in _TUNING_SETTINGS if spark.conf.get(key, None) is None]
    tune(spark)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROW_LIMIT, str(DEFAULT_GROUP_ROW_LIMIT)))


def bucket_cell_limit(spark: SparkSession) -> int:
    """Return the maximum average bucket size (rows x columns); larger tables get more buckets."""
    return int(spark.conf.get(BUCKET_CELL_LIMIT, str(DEFAULT_BUCKET_CELL_LIMIT)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, visible to every executor.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because files on one machine are lost with that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR, None) or _get_local_dir(spark)
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so the result survives executor loss.

    Storing it as Parquet enables column pruning and gives Spark accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    _pending_cleanup.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, so streams do not accumulate files."""
    scratch_paths = []
    token = _pending_cleanup.set(scratch_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        sc = spark.sparkContext
        for path in map(sc._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def _get_local_dir(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="factorloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
