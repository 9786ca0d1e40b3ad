"""Read input tables from a data directory, where table ``name`` is stored as ``name.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.selection import nullify_non_finite
from factorloom.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without cleaning its values."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_company_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the company-month panel, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "company_months"))


def read_factor_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the factor series, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "factor_months"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only directories and globs. A glob also supports single-file tables.
    return reader.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
