"""Choose the few hydrologies that stand best for all others.

A study over every hydrology is often too long to run, so a few are chosen and
weighted.  Hydrologies are compared by the volume of water that reaches the
reservoirs each month: their distance is the sum of the monthly differences.
The choice is greedy: each step adds the hydrology that brings all others
closest to a chosen one.

Every candidate has to be held against every hydrology, so the work grows with
the square of their number.  It is dealt out in blocks: a task compares one
block of candidates with one block of hydrologies and returns one sum for each
candidate, so neither pairs nor distances are ever stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.operators.readings import one_reading, plain_label
from dispatchlake.operators.reports import with_month
from dispatchlake.session import ensure_checkpoint_dir

#: Hydrologies in a block; a task keeps the distances of one pair of blocks (8 MB).
BLOCK = 1024
#: Relative difference below which two distances are equal.
TIE = 1e-9


def monthly_inflow_volumes(reservoirs: DataFrame, etapas: DataFrame) -> DataFrame:
    """``Hidro`` and ``volumen``, the inflow of all reservoirs in each month of the
    study in order, flow times hours; 0 in months without any."""
    flows = one_reading(
        reservoirs.select(plain_label().alias("Hidro"), "EmbNum", "Bloque", "EmbAflu"),
        ["Hidro", "EmbNum", "Bloque"], ["EmbAflu"])
    volumes = with_month(flows, etapas).where("Fecha IS NOT NULL").groupBy("Hidro", "Fecha").agg(
        F.coalesce(F.sum(F.col("EmbAflu") * F.col("Duracion")), F.lit(0.0)).alias("volumen")).checkpoint()
    # As many months as the calendar has.
    months = [r[0] for r in volumes.select("Fecha").distinct().orderBy("Fecha").collect()]
    by_month = F.map_from_entries(F.collect_list(F.struct("Fecha", "volumen")))
    calendar = F.array(*(F.lit(m) for m in months)).cast("array<date>")
    return volumes.groupBy("Hidro").agg(by_month.alias("_m")).select("Hidro", F.transform(
        calendar, lambda m: F.coalesce(F.try_element_at("_m", m), F.lit(0.0))).alias("volumen"))


def _distance_to(volumes: list[float]) -> Column:
    gaps = F.zip_with("volumen", F.array(*map(F.lit, volumes)), lambda a, b: F.abs(a - b))
    return F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b)


def _summed_distances(candidates: pa.Table, others: pa.Table) -> pa.Table:
    """Sum over the others of the distance to the nearest choice, if the candidate were one."""
    if not candidates.num_rows or not others.num_rows:
        return pa.table({"Hidro": pa.array([], pa.string()), "distancia": pa.array([], pa.float64())})
    a, b = (np.array(t["volumen"].to_pylist(), float) for t in (candidates, others))
    distance = np.zeros((len(a), len(b)))
    for one, other in zip(a.T, b.T, strict=True):
        distance += np.abs(one[:, None] - other)
    sums = np.minimum(distance, others["nearest"].to_numpy()).sum(axis=1)
    return pa.table({"Hidro": candidates["Hidro"].cast(pa.string()), "distancia": sums})


def representative_hydrologies(reservoirs: DataFrame, etapas: DataFrame, k: int = 3) -> DataFrame:
    """``k`` hydrologies (all, if there are fewer) in the order chosen.

    ``distancia`` is the sum over all hydrologies of the distance to the nearest
    one chosen so far, ``peso`` the number of hydrologies nearest to this one in
    the end.  Equal distances go to the label that sorts first, equally near
    hydrologies to the earlier choice.
    """
    spark = reservoirs.sparkSession
    ensure_checkpoint_dir(spark)
    volumes = monthly_inflow_volumes(reservoirs, etapas).checkpoint()
    blocks = -(-volumes.count() // BLOCK) or 1
    own = F.pmod(F.xxhash64("Hidro"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    chosen: list[tuple[int, str, float]] = []
    distances: list[Column] = []
    while len(chosen) < k:
        nearest = F.least(*distances, F.lit(float("inf"))) if distances else F.lit(float("inf"))
        candidates = volumes.where(~F.col("Hidro").isin([c[1] for c in chosen])).select(
            own.alias("a"), every.alias("b"), "Hidro", "volumen")
        others = volumes.select(every.alias("a"), own.alias("b"), "volumen", nearest.alias("nearest"))
        sums = candidates.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(
            _summed_distances, "Hidro string, distancia double").groupBy("Hidro").agg(
            F.sum("distancia").alias("distancia")).checkpoint()
        least = sums.agg(F.min("distancia")).first()[0]
        if least is None:
            break
        best = sums.where(F.col("distancia") - least <= TIE * F.col("distancia")).join(
            volumes, "Hidro").orderBy("Hidro").first()
        chosen.append((len(chosen) + 1, best["Hidro"], best["distancia"]))
        distances.append(_distance_to(best["volumen"]))
    table = spark.createDataFrame(chosen, "orden int, Hidro string, distancia double")
    if not chosen:
        return table.withColumn("peso", F.lit(0).cast("long"))
    nearest = F.least(*distances, F.lit(float("inf"))) * (1 + TIE)
    first = F.coalesce(*(F.when(d <= nearest, n) for (n, *_), d in zip(chosen, distances, strict=True)))
    weights = volumes.groupBy(first.alias("orden")).agg(F.count("*").alias("peso"))
    return table.join(weights, "orden", "left").select(
        "orden", "Hidro", "distancia", F.coalesce("peso", F.lit(0)).alias("peso"))
