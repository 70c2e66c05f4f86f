"""Handing what was worked out for a group back to each of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that hold more than one row in so many are sent to the rows; there are fewer than this.
LARGE_GROUPS = 2000


def with_group_totals(rows: DataFrame, key: str, groups: DataFrame, size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each ``key``
    (null included) and the number of its rows in ``size``.

    Joining by key would gather a large group in one task.  Groups large enough for
    that are few, whatever the table, so they go to the rows as a broadcast; only
    rows of the others are shuffled.
    """
    groups = groups.withColumnRenamed(key, "_of").checkpoint()
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_GROUPS > total
    same = F.col(key).eqNullSafe(F.col("_of"))
    few, many = F.broadcast(groups.where(large)), groups.where(~large)
    return rows.join(few, same).unionByName(
        rows.join(few, same, "left_anti").join(many, same)).drop("_of")
