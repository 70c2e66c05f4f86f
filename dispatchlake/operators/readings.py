"""One reading per element and hour or block, however often its rows were delivered.

Result files repeat rows, and corrected values arrive beside the old ones.  The
reports that add up energy, flow or income first settle on one value for each
element, so repeated rows never count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_label(label: str | Column = "Hidro") -> Column:
    """A hydrology label without spaces, so ``Sim 1`` and ``Sim1`` are one hydrology."""
    return F.translate(F.col(label) if isinstance(label, str) else label, " ", "")


def _mean(values: Column) -> Column:
    return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, v: total + v), F.size(values))


def one_reading(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys``, each measure being the mean of its
    distinct values (null where it has none).

    The few values of a reading are gathered, so each row is shuffled once, however many
    measures it has; adding 0 makes -0 and 0 one value."""
    gathered = rows.groupBy(*keys).agg(*(F.collect_set(F.col(f"`{m}`") + F.lit(0.0)).alias(m) for m in measures))
    return gathered.select(*keys, *(_mean(F.col(f"`{m}`")).alias(m) for m in measures))
