"""Helpers that read the caller's session and never change its settings.

* :class:`Provenance` fixes the study columns once per load.
* :func:`sized_broadcast` broadcasts a dimension only after proving its row
  count is under a bound; beyond the bound the join stays a shuffle join and
  adaptive execution picks the strategy.
* :func:`listing_session` reads tables of many partitions with few listing tasks.
* :func:`shared_dir` names a folder for lineage cuts and staging under the
  cluster's ``spark.checkpoint.dir``; :func:`ensure_checkpoint_dir` points
  ``DataFrame.checkpoint`` at that same folder when nothing else has.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
import weakref
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions under this many rows are broadcast to every task.  At about
# 200 bytes a row this keeps a broadcast under roughly 100 MB.
BROADCAST_MAX_ROWS = 500_000


@dataclass(frozen=True)
class Provenance:
    """User, load day and study name stamped on every row of one load."""

    user: str
    day: _dt.date
    study: str

    @classmethod
    def resolve(cls, spark: SparkSession, study: str, user: str | None = None,
                day: _dt.date | None = None) -> "Provenance":
        """Fill unset values once: the user from ``$USER`` (``unknown`` when
        unset) and the day as today's date in the session time zone."""
        if user is None:
            user = os.environ.get("USER") or "unknown"
        if day is None:
            zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
            try:
                day = _dt.datetime.now(ZoneInfo(zone)).date()
            except (ValueError, KeyError, OSError):
                day = spark.range(1).select(F.current_date()).first()[0]
        return cls(user=user, day=day, study=study)

    def columns(self) -> dict:
        return {
            "User": F.lit(self.user).cast("string"),
            "DateStudy": F.lit(self.day).cast("date"),
            "NameStudy": F.lit(self.study).cast("string"),
        }


def stamp(df: DataFrame, prov: Provenance) -> DataFrame:
    """Add the three provenance columns as constants."""
    return df.withColumns(prov.columns())


_CHECKED: "weakref.WeakKeyDictionary[DataFrame, tuple[int, bool]]" = weakref.WeakKeyDictionary()


def within_rows(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows.  The answer is remembered for this
    DataFrame object (its plan and file listing are fixed once created), so
    a dimension joined twice in one job is counted once.
    """
    known = _CHECKED.get(df)
    if known is not None and known[0] == max_rows:
        return known[1]
    fits = df.limit(max_rows + 1).count() <= max_rows
    _CHECKED[df] = (max_rows, fits)
    return fits


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    ``bounded_by`` may name a DataFrame with at least as many rows as ``df``
    (``df`` being a projection or filter of it), whose checked size then
    bounds ``df``.  A larger side is returned unchanged and joins by shuffle,
    where adaptive execution picks the strategy from run-time sizes.
    """
    if within_rows(bounded_by if bounded_by is not None else df, max_rows):
        return F.broadcast(df)
    return df


def listing_session(spark: SparkSession) -> SparkSession:
    """A new session with the caller's settings, but one listing task per core.

    Spark lists a table of many partitions in one task per folder, which takes longer
    than reading small folders.  The caller's own session keeps its settings.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key) and own.conf.get(key, None) != value:
            own.conf.set(key, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                 str(spark.sparkContext.defaultParallelism))
    return own


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    The setting must name storage every executor can reach; the library
    never falls back to a machine-local temporary folder.
    """
    return f"{checkpoint_base(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the cluster can reach")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` when set."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
