"""Curves of water value against stored volume, from the results of a study.

The more water a reservoir holds, the less another unit is worth.  A curve is
the falling step function closest to the points of all hydrologies (isotonic
regression).

Neighbouring points that break the order are pooled, which is fast but has to
see a curve's points in one place.  Their number grows with the hydrologies, so
long curves are cut first.  Left of the place where the sum of values above the
mean peaks, the best curve is nowhere below the mean, and right of it nowhere
above.  Both sides can then be solved alone, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.operators.readings import plain_label
from dispatchlake.operators.reports import with_month
from dispatchlake.operators.running import running_totals
from dispatchlake.session import ensure_checkpoint_dir

#: Distinct volumes that one task pools in one go.
MAX_POINTS = 500_000


def pooled(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The falling sequence closest to points given in order as sums and counts."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(sums.tolist(), counts.tolist(), strict=True):
        width = 1
        while pools and pools[-1][0] * count <= total * pools[-1][1]:
            earlier = pools.pop()
            total, count, width = total + earlier[0], count + earlier[1], width + earlier[2]
        pools.append((total, count, width))
    totals, sizes, widths = (np.array(c) for c in zip(*pools, strict=True))
    return np.repeat(totals / sizes, widths)


def _fit(points: pa.Table) -> pa.Table:
    points = points.sort_by("x")
    fit = pooled(points["value"].to_numpy(), points["n"].to_numpy())
    return points.drop_columns(["fit"]).append_column("fit", pa.array(fit))


def falling_curves(points: DataFrame, keys: Sequence[str], max_points: int = MAX_POINTS) -> DataFrame:
    """Fit a falling curve to the points of every group of ``keys``.

    ``points`` holds ``keys``, ``x`` and ``y``; rows where any of them is null are left
    out.  Returns ``keys``, each distinct ``x``, ``n`` (its points) and ``fit``.  No task
    pools more than ``max_points`` distinct ``x``; that number does not change the result.
    """
    ensure_checkpoint_dir(points.sparkSession)
    part = [*keys, "part"]
    parts = points.dropna(subset=[*keys, "x", "y"]).groupBy(*keys, "x").agg(
        F.count("*").alias("n"), F.sum("y").alias("value")).select(
        "*", F.lit("").alias("part"), F.lit(None).cast("double").alias("fit")).checkpoint()
    while True:
        long_parts = parts.where("fit IS NULL").groupBy(*part).agg(
            F.count("*").alias("_size"), (F.sum("value") / F.sum("n")).alias("_mean")).where(
            F.col("_size") > max_points).checkpoint()
        if long_parts.isEmpty():
            break
        above = parts.join(long_parts, part).withColumn("_above", F.col("value") - F.col("_mean") * F.col("n"))
        summed = running_totals(above, part, [F.asc("x")], "_above").checkpoint()
        peaks = summed.groupBy(*part).agg(
            F.max(F.struct("running", "x"))["x"].alias("_peak"), F.max("x").alias("_last"))
        # A sum that peaks at its end means that no beginning lies above the mean: one flat step.
        cut = summed.join(peaks, part).withColumns({
            "fit": F.when(F.col("_peak") == F.col("_last"), F.col("_mean")),
            "part": F.concat("part", F.when(F.col("x") <= F.col("_peak"), "a").otherwise("b"))})
        parts = parts.join(long_parts, part, "left_anti").select(*parts.columns).unionByName(
            cut.select(*parts.columns)).checkpoint()
    fitted = parts.where("fit IS NULL").groupBy(*part).applyInArrow(_fit, parts.schema)
    return fitted.unionByName(parts.where("fit IS NOT NULL")).select(*keys, "x", "n", "fit")


def water_value_curves(reservoirs: DataFrame, etapas: DataFrame) -> DataFrame:
    """Water value (``Valor``) at every end volume (``Volumen``) that a reservoir has in a
    month, over all hydrologies and blocks, with the number of points at that volume.

    A reservoir has one volume and one water value in a block, the highest of those
    delivered; blocks that lack either are left out.
    """
    states = reservoirs.groupBy(plain_label().alias("Hidro"), "EmbNum", "Bloque").agg(
        F.max("EmbVfin").alias("x"), F.max("EmbPSom").alias("y"))
    return falling_curves(with_month(states, etapas), ["EmbNum", "Fecha"]).select(
        "EmbNum", "Fecha", F.col("x").alias("Volumen"), F.col("fit").alias("Valor"), F.col("n").alias("puntos"))
