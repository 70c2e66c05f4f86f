"""Read a database table in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table_scan(spark: SparkSession, url: str, table: str, column: str, lower: int,
                    upper: int, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Spark's partitioned JDBC scan: ``num_partitions`` range queries over
    ``column``.  The bounds only set the stride; the first and last ranges are
    open, so rows outside the bounds (and null values) are still read once."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
