"""Read result tables stored as Parquet, one ``<name>.parquet`` per table.

Parquet keeps column pruning and filter push-down at the scan, so every job
that starts here reads only the columns and row groups it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))
