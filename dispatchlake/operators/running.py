"""Running totals over groups of any size.

A window function sorts each of its groups in one task, so a group that grows
with the data ends up as one long task.  Here rows are sorted across tasks: a
range partitioning cuts large groups into stretches, each stretch is summed on
its own, and the sums of the stretches before it are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.session import ensure_checkpoint_dir


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   value: str) -> DataFrame:
    """``rows`` with ``running``, the sum of ``value`` over the rows of the same
    ``keys`` up to and including this one in ``order``, and ``total``, over all of them.

    Null keys form a group of their own.  The order must tell the rows of a
    group apart for the totals between equal rows to be settled.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # The stretch of a row must not change when a task is run again, hence the checkpoint.
    placed = rows.repartitionByRange(*keys, *order).withColumn(
        "_stretch", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy(*keys, "_stretch").agg(F.sum(value).alias("_sum")).select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_stretch").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(group).alias("total"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys),
                  F.col("_stretch") == F.col("_at"))
    within = Window.partitionBy(*keys, "_stretch").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("running", F.sum(value).over(within)).join(stretches, same).select(
        *rows.columns, (F.col("_before") + F.col("running")).alias("running"), "total")
