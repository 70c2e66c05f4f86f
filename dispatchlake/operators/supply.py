"""Trace the energy at every bus back to the kinds of plant it comes from.

Energy mixes at a bus: whatever leaves it carries each kind of plant in the
proportion in which the bus received it.  Lines may pass energy round in
circles, so the shares of a block solve a linear system with one unknown per
bus.  A task solves the blocks of one hydrology and month; what it holds is
bounded by the grid and the calendar, however many hydrologies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.operators.grid import LINE
from dispatchlake.operators.readings import one_reading, plain_label
from dispatchlake.operators.reports import with_month


def shares_of_kinds(to: np.ndarray, source: np.ndarray, kind: np.ndarray, energy: np.ndarray,
                    buses: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Energy received at each bus, and each kind's share of it.

    Every delivery has a positive ``energy`` and arrives at bus ``to``, either from a plant
    (``source`` -1, and ``kind`` -1 if that is unknown) or from the bus ``source``.
    """
    received = np.bincount(to, energy, buses)
    portion = energy / received[to]
    own, carried = np.zeros((buses, kinds)), np.zeros((buses, buses))
    known, moved = kind >= 0, source >= 0
    np.add.at(own, (to[known], kind[known]), portion[known])
    np.add.at(carried, (to[moved], source[moved]), portion[moved])
    # Buses that no plant reaches have no kinds, and would leave the system without a single solution.
    reached = own.any(axis=1)
    while (wider := reached | (carried[:, reached] > 0).any(axis=1)).sum() > reached.sum():
        reached = wider
    shares = np.zeros((buses, kinds))
    shares[reached] = np.linalg.solve(np.eye(reached.sum()) - carried[np.ix_(reached, reached)], own[reached])
    shares = np.maximum(shares, 0)
    return received, shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)


def _trace_month(kinds: list[str]):
    def run(key: tuple[pa.Scalar, ...], deliveries: pa.Table) -> pa.Table:
        blocks, source, to, energy = (deliveries[c].to_numpy() for c in ("Bloque", "_from", "BarNum", "_energy"))
        kind = np.array([kinds.index(k) if k in kinds else -1 for k in deliveries["CenTip"].to_pylist()])
        plant = deliveries["_from"].is_null().to_numpy()
        buses, places = np.unique(np.concatenate([to, np.where(plant, to, source).astype(to.dtype)]),
                                  return_inverse=True)
        to, source = places[:len(to)], np.where(plant, -1, places[len(to):])
        total, by_kind = np.zeros(len(buses)), np.zeros((len(buses), len(kinds)))
        for block in np.unique(blocks):
            on = blocks == block
            received, shares = shares_of_kinds(to[on], source[on], kind[on], energy[on], len(buses), len(kinds))
            total += received
            by_kind += received[:, None] * shares
        fed = np.flatnonzero(total)
        n = len(fed) * len(kinds)
        return pa.table({
            "Hidro": pa.repeat(key[0], n), "Fecha": pa.repeat(key[1], n),
            "BarNum": np.repeat(buses[fed], len(kinds)), "CenTip": pa.array(kinds * len(fed), pa.string()),
            "Energia": by_kind[fed].ravel(), "Paso": np.repeat(total[fed], len(kinds))})
    return run


def supply_origin(plants: DataFrame, lines: DataFrame, etapas: DataFrame) -> DataFrame:
    """Energy each bus received per hydrology and month (``Paso``), and how much of
    it came from each kind of plant (``Energia``).

    A bus receives what its plants inject and what lines bring.  Every kind among
    the plants has a row, 0 where none of its energy arrives.  Energy from plants of
    unknown kind, from an unknown bus or from no plant counts in ``Paso`` alone.
    Negative and unknown injections are left out, as is what arrives at no known bus.
    """
    kind = F.trim("CenTip").alias("CenTip")
    # Kinds of plant are a handful of codes.
    kinds = sorted(r[0] for r in plants.select(kind).distinct().collect() if r[0] is not None)
    block = [plain_label().alias("Hidro"), "Bloque"]
    injected = one_reading(plants.select(*block, "CenNum", "CenBar", kind, "CenInyE"),
                           ["Hidro", "Bloque", "CenNum", "CenBar", "CenTip"], ["CenInyE"]).select(
        "Hidro", "Bloque", F.lit(None).cast("bigint").alias("_from"), F.col("CenBar").alias("BarNum"),
        "CenTip", F.col("CenInyE").alias("_energy"))
    flow = F.col("LinFluE")
    carried = one_reading(lines.select(*block, *LINE, "LinFluE"), ["Hidro", "Bloque", *LINE], ["LinFluE"]).select(
        "Hidro", "Bloque", F.when(flow > 0, F.col("BarA")).otherwise(F.col("BarB")).alias("_from"),
        F.when(flow > 0, F.col("BarB")).otherwise(F.col("BarA")).alias("BarNum"),
        F.lit(None).cast("string").alias("CenTip"), F.abs(flow).alias("_energy"))
    deliveries = with_month(injected.unionByName(carried).where("_energy > 0 AND BarNum IS NOT NULL"), etapas)
    return deliveries.where("Fecha IS NOT NULL").select(
        "Hidro", "Fecha", "Bloque", "_from", "BarNum", "CenTip", "_energy").groupBy("Hidro", "Fecha").applyInArrow(
        _trace_month(kinds),
        "Hidro string, Fecha date, BarNum bigint, CenTip string, Energia double, Paso double")
