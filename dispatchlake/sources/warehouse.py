"""Read stored warehouse tables by folder or by catalog name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlake import schemas
from dispatchlake.sinks.warehouse import read_stored, read_stored_path


def parquet_path_scan(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored, partitioned table read by folder with its declared schema.

    The declared schema also types the partition column, so a hydrology label
    such as ``01`` comes back as the text it was, padding included.
    """
    return read_stored_path(spark, path, schema)


def stored_block_bus(spark: SparkSession, path: str) -> DataFrame:
    return parquet_path_scan(spark, path, schemas.STORED_BLOCK_BUS)


def stored_calendar(spark: SparkSession, path: str) -> DataFrame:
    return parquet_path_scan(spark, path, schemas.STORED_CALENDAR)


def catalog_table_scan(spark: SparkSession, db: str, table: str) -> DataFrame:
    """A stored table by database and table name; the database is a parameter."""
    return read_stored(spark, db, table)
