"""Named Parquet tables that are replaced or upserted atomically."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from factorloom.buckets import get_bucket_count, with_bucket_count
from factorloom.functions import quoted
from factorloom.session import materialize, new_scratch_path, shuffle_partitions, tuned

_PARQUET_OPTIONS = {"compression": "zstd"}


def partition_by_year(date_col: str) -> str:
    """Return a partition expression for the year of a date column; null dates map to 0."""
    return f"coalesce(year({date_col}), 0)"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a partition expression that hashes ``key`` modulo the shuffle partition count."""
    return f"pmod(xxhash64({key}), {shuffle_partitions(spark)})"


class _TableVersion(NamedTuple):
    """Table version metadata, including partition directories and the last committed batch ID."""

    folders: dict[str, str]
    schema: dict
    layout: str = "0"
    batch: int = -1
    buckets: tuple[int, str] | None = None


class TableStore:
    """A directory of named tables on any Hadoop-compatible file system.

    Every write is staged in a new Parquet directory, then committed by a small version file that
    points to it. That file is the commit marker: a failed job leaves the previous version intact,
    and a job can safely overwrite a table it is reading. Nothing is ever deleted;
    :meth:`superseded` lists what a retention policy may remove. Use one writer per table.

    An incrementally updated table has a *layout*: a SQL partition expression that maps each row
    to one of a bounded set of integer partition IDs. An update reads and rewrites only the
    affected partitions. The layout is fixed until the table is fully overwritten.

    A table written in full can be *bucketed* by a key. Windows and aggregations on that key then
    need no shuffle, even after a union with identically bucketed tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _MetadataFiles(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "tables"))

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._version_number(name) > 0

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table, and return its stored rows.

        ``check`` validates the staged rows before the commit. If it raises, the table is unchanged.
        With ``bucket_by``, the bucket count is the one recorded for that key (see
        :mod:`factorloom.buckets`), defaulting to the shuffle partition count. The rows are
        computed with the session tuned for wide tables.
        """
        if bucket_by and partition_by:
            raise ValueError("a table is either partitioned or bucketed")
        bucket_spec = None
        if bucket_by:
            bucket_spec = (
                get_bucket_count(df, bucket_by) or shuffle_partitions(self.spark),
                bucket_by,
            )
        with tuned(df.sparkSession):
            data_dir = self._stage(name, df, partition_by, bucket_spec)
        staged = self._load(name, [data_dir], df.schema, bucket_spec)
        if check is not None:
            check(staged)
        self._publish(
            name,
            _TableVersion({"0": data_dir}, df.schema.jsonValue(), buckets=bucket_spec),
        )
        return staged

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: str,
        partitions: Collection[int] | None = None,
        batch: int = -1,
        gather: bool = True,
    ) -> None:
        """Atomically overwrite ``partitions`` (by default, the whole table) with ``rows``.

        With ``gather``, rows are rebalanced by partition to avoid small files. Otherwise there is
        no shuffle, and each task writes one file per table partition present in its input.
        """
        version = _TableVersion({}, rows.schema.jsonValue(), layout, batch)
        if partitions is not None and self.exists(name):
            old = self._current(name)
            retained = {
                part_id: path
                for part_id, path in old.folders.items()
                if int(part_id) not in partitions
            }
            version = version._replace(
                folders=retained, layout=old.layout, batch=max(batch, old.batch)
            )

        output_df = rows.withColumn("partition_no", expr(version.layout))
        if gather:
            output_df = output_df.hint("rebalance", "partition_no")
        data_dir = self._stage(name, output_df, ["partition_no"])
        for subdir in self._files.names(
            f"{self.root}/{name}/{data_dir}", "partition_no=*"
        ):
            if (part_id := subdir.partition("=")[2]) in version.folders:
                raise ValueError(
                    f"some rows lie in partition {part_id}, which is not being replaced"
                )
            version.folders[part_id] = f"{data_dir}/{subdir}"
        self._publish(name, version)

    def upsert(
        self,
        name: str,
        changes: DataFrame,
        keys: Sequence[str],
        layout: str,
        keep: str = "true",
        moved_from: Collection[int] = (),
        batch: int = -1,
    ) -> DataFrame:
        """Upsert ``changes``, which must be unique on ``keys``, and return them materialized.

        A change that fails the SQL predicate ``keep`` deletes the matching row. If the keys do not
        determine the partition, ``moved_from`` lists the partitions that may hold the old rows.
        Upserts are idempotent, so a stream can replay a batch after a failure.
        """
        changes = materialize(changes)
        rows = changes.filter(keep)
        affected_partitions = None
        if self.exists(name):
            join_key = struct(*keys)
            affected_partitions = {*self.partitions_of(name, changes), *moved_from}
            changed_keys = changes.select(join_key.alias("_key"))
            unchanged = self.read(name, affected_partitions).join(
                changed_keys, join_key == col("_key"), "left_anti"
            )
            rows = unchanged.unionByName(rows)
        self.replace(name, rows, layout, affected_partitions, batch)
        return changes

    def has_batch(self, name: str, batch: int) -> bool:
        """Return whether this batch ID or a later one has been committed to the table."""
        return self.exists(name) and self._current(name).batch >= batch

    def partitions_of(self, name: str, rows: DataFrame) -> set[int]:
        """Return the IDs of the table partitions that ``rows`` belong to."""
        return {
            row[0]
            for row in rows.selectExpr(self._current(name).layout).distinct().collect()
        }

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version of the table or selected partitions, using the stored schema."""
        version = self._current(name)
        partition_dirs = version.folders.items()
        selected_dirs = (
            path
            for part_id, path in partition_dirs
            if partitions is None or int(part_id) in partitions
        )
        return self._load(
            name, selected_dirs, StructType.fromJson(version.schema), version.buckets
        )

    def superseded(self, name: str) -> list[str]:
        """List data directories unused by the current version, including in-progress writes."""
        table_path, used, unused = (
            f"{self.root}/{name}",
            set(self._current(name).folders.values()),
            [],
        )
        for data_dir in set(self._files.names(table_path, "data-*")) - used:
            subdirs = self._files.names(f"{table_path}/{data_dir}", "partition_no=*")
            partition_dirs = {f"{data_dir}/{subdir}" for subdir in subdirs}
            unused += partition_dirs - used if partition_dirs & used else [data_dir]
        return [f"{table_path}/{data_dir}" for data_dir in sorted(unused)]

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the streaming query that writes to the table."""
        return f"{self.root}/{name}/stream"

    def _stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        bucket_spec: tuple[int, str] | None = None,
    ) -> str:
        data_dir = f"data-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{data_dir}"
        if bucket_spec is None:
            df.write.options(**_PARQUET_OPTIONS).parquet(
                path, partitionBy=list(partition_by) or None
            )
            return data_dir
        # Spark skips this shuffle if the input already has the required partitioning.
        writer = (
            df.repartition(*bucket_spec)
            .write.bucketBy(*bucket_spec)
            .options(**_PARQUET_OPTIONS)
        )
        with self._catalog_entry() as table:
            writer.saveAsTable(table, "parquet", path=self._files.qualified(path))
        return data_dir

    def _load(
        self,
        name: str,
        data_dirs: Iterable[str],
        schema: StructType,
        bucket_spec: tuple[int, str] | None,
    ) -> DataFrame:
        paths = [f"{self.root}/{name}/{data_dir}" for data_dir in data_dirs]
        if bucket_spec is not None:
            return self._load_buckets(*paths, schema, *bucket_spec)
        df = self.spark.read.schema(schema).parquet(*paths)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def _load_buckets(
        self, path: str, schema: StructType, num_buckets: int, key: str
    ) -> DataFrame:
        location = self._files.qualified(path).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            # A union loses bucketing when the key is qualified by its table name. Attaching
            # metadata makes the key a new attribute, which a plain alias would not.
            return with_bucket_count(self.spark.table(table), key, num_buckets)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

        The table is dropped on exit. Its files, and DataFrames that read them, remain valid.
        """
        table = f"factorloom_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _publish(self, name: str, version: _TableVersion) -> None:
        path = self._version_path(name, self._version_number(name) + 1)
        self._files.create(path, json.dumps(version._asdict()))

    def _current(self, name: str) -> _TableVersion:
        version_number = self._version_number(name)
        if version_number == 0:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return _TableVersion(
            **json.loads(self._files.read(self._version_path(name, version_number)))
        )

    def _version_number(self, name: str) -> int:
        latest_file = self._files.last_name(f"{self.root}/{name}/versions", "*.json")
        return 0 if latest_file is None else int(latest_file.removesuffix(".json"))

    def _version_path(self, name: str, version_number: int) -> str:
        return f"{self.root}/{name}/versions/{version_number:010d}.json"


class _MetadataFiles:
    """Read and write small metadata files through the Hadoop file system Spark uses for data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._sorted_matches(directory, pattern)
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        matches = self._sorted_matches(directory, pattern)
        return matches[-1].getPath().getName() if matches else None

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has just created {path}")

    def _sorted_matches(self, directory: str, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []
