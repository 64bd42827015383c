"""Reading the Parquet tables a deployment keeps its data in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cycler_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned cycler export rows, one row per export line."""
    return read_table(spark, tables_dir, "cycler_samples")


def raw_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tester log lines, one row per text line of a log file."""
    return read_table(spark, tables_dir, "raw_log_lines")


def oem_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The OEM sources the jobs are configured to read."""
    return read_table(spark, tables_dir, "oem_sources")
