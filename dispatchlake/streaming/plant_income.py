"""Spot income of plants from two streams: plant results and bus prices.

Either side of a meeting may arrive first, by any time, so both are kept as
state until the other comes; no bound on lateness would be right.  Rows are
reduced to the columns that matter and repeats are dropped before the join, on
each side, so every meeting is written once and the state holds one copy of
each row.  The state lies in the checkpoint folder with the progress of both
sources, so a stopped job goes on where it was.

The state grows with the distinct rows of both streams.  On a cluster use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which
keeps it on disk, and set ``spark.sql.shuffle.partitions`` for the size the
streams will reach: it is fixed when the checkpoint folder is first used.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.operators import loaders
from dispatchlake.streaming.ts_stream import drain

INCOME_SCHEMA = ("Simul bigint, Eta bigint, Blo bigint, CenNum bigint, BarNum bigint, "
                 "CenPgen double, CMgBar double, Ingreso double")


def _measure(name: str) -> Column:
    """Adding 0.0 folds -0.0 into 0.0: rows equal in value are repeats."""
    return (F.col(name) + F.lit(0.0)).alias(name)


def stream_plant_income(plants: DataFrame, buses: DataFrame, target: str, checkpoint: str) -> None:
    """Append the income of every plant and hour to Parquet folder ``target``.

    A plant row meets every bus row of the same simulation and hour at its bus.
    ``Ingreso`` is power times price, null if either is.  Order of arrival, batch
    sizes, stops and restarts do not change what the target holds in the end.
    """
    place = ["Simul", "Eta", "Blo", "BarNum"]
    power = loaders.load_ts_plant(plants).select(
        "Simul", "Eta", "Blo", "CenNum", F.col("CenBar").alias("BarNum"), _measure("CenPgen")).dropDuplicates()
    price = loaders.load_ts_bus(buses).select(*place, _measure("CMgBar")).dropDuplicates()
    met = power.join(price, place).select(
        "Simul", "Eta", "Blo", "CenNum", "BarNum", "CenPgen", "CMgBar",
        (F.col("CenPgen") * F.col("CMgBar")).alias("Ingreso"))
    drain(met.writeStream.format("parquet").option("checkpointLocation", checkpoint)
          .outputMode("append").trigger(availableNow=True).start(target))


def read_plant_income(spark: SparkSession, target: str) -> DataFrame:
    """What the stream has committed to ``target``; no rows before its first batch."""
    try:
        return spark.read.schema(INCOME_SCHEMA).parquet(target)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INCOME_SCHEMA)
