"""Inflow forecasts per hydrology and reservoir from past blocks.

For each hydrology, reservoir and block, the forecast inflow is the mean
inflow of the ``lags`` preceding blocks of the same hydrology and reservoir
(a trailing moving average, the simplest persistence forecast for
hydrology series).  The block after the last observed one is forecast too.
Blocks precede by number: one that is missing is left out of the mean, and no
older block takes its place.  Identical input rows count once, rows of one block
are averaged first, and rows without a block number are left out.  The window
runs over one reservoir's blocks in one hydrology, whose length is bounded by
the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions.columns import trim_spaces

DEFAULT_LAGS = 3


def inflow_forecast(reservoirs: DataFrame, lags: int = DEFAULT_LAGS) -> DataFrame:
    """``Hidro``, ``EmbNum``, ``Bloque``, observed ``EmbAflu`` (null for the block
    to come), ``pronostico`` (mean of the previous ``lags`` blocks' inflow, null for the first block),
    ``previos`` (blocks it used) and ``error`` (observed minus forecast)."""
    if lags < 1:
        raise ValueError("lags must be at least 1")
    per_block = (reservoirs.where("Bloque IS NOT NULL").dropDuplicates()
                 .select(trim_spaces("Hidro").alias("Hidro"), "EmbNum", "Bloque", "EmbAflu")
                 .groupBy("Hidro", "EmbNum", "Bloque").agg(F.avg("EmbAflu").alias("EmbAflu")))
    blocks = Window.partitionBy("Hidro", "EmbNum").orderBy("Bloque")
    observed = F.struct("Bloque", "EmbAflu")
    to_come = F.struct((F.col("Bloque") + 1).alias("Bloque"), F.lit(None).cast("double").alias("EmbAflu"))
    series = per_block.withColumn("next", F.lead("Bloque").over(blocks)).select(
        "Hidro", "EmbNum",
        F.inline(F.when(F.col("next").isNull(), F.array(observed, to_come)).otherwise(F.array(observed))))
    past = blocks.rangeBetween(-lags, -1)
    out = series.select(
        "Hidro", "EmbNum", "Bloque", "EmbAflu",
        F.avg("EmbAflu").over(past).alias("pronostico"),
        F.count("EmbAflu").over(past).alias("previos"))
    return out.withColumn("error", F.col("EmbAflu") - F.col("pronostico"))
