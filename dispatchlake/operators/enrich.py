"""Joins that enrich facts and marts with calendar and rank data.

Dimension sides (calendar, ranks) are broadcast after a size check; the join
between the two marts is left to adaptive execution, which turns it into a
broadcast join when the bus side is small at run time and otherwise splits
skewed partitions of the sort-merge join.

Calendar joins use the block *and* the three provenance columns, so a
warehouse holding several studies pairs each study's facts only with its own
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions.columns import scenario_number_literal, scenario_number_trailing
from dispatchlake.session import sized_broadcast

CALENDAR_ATTRS = ("TipoBlo", "Duracion", "Fecha", "Categoria")
PRICE_JOIN_KEYS = ("BarNom", "Fecha", "Categoria", "Hidro")


def join_calendar(facts: DataFrame, calendar: DataFrame,
                  study_keys: tuple[str, ...] = schemas.PROVENANCE) -> DataFrame:
    """Inner join of block facts with the calendar on block and provenance.

    Adds ``TipoBlo``, ``Duracion``, ``Fecha`` and ``Categoria``; blocks
    outside the calendar drop out.  With ``study_keys=()`` (both sides hold
    one study) the join is on the block alone and the calendar's study
    columns are not carried.
    """
    cal = calendar.select(F.col("BloqueE").alias("Bloque"), *study_keys, *CALENDAR_ATTRS)
    return facts.join(sized_broadcast(cal, bounded_by=calendar), ["Bloque", *study_keys], "inner")


def join_bus_calendar(bus: DataFrame, calendar: DataFrame) -> DataFrame:
    """Loaded bus rows with their block's type, hours, date and category."""
    out = join_calendar(bus, calendar)
    return out.select("Hidro", "Bloque", "BarNom", "CMgBar", "DemBarE", *schemas.PROVENANCE,
                      *CALENDAR_ATTRS)


def join_plant_calendar(plant: DataFrame, calendar: DataFrame) -> DataFrame:
    """Loaded plant rows (owner repeats kept) with their block's calendar data."""
    out = join_calendar(plant, calendar)
    return out.select("Hidro", "Bloque", "CenNom", "BarNom", "CenEgen", "Type", "Empresa",
                      *schemas.PROVENANCE, *CALENDAR_ATTRS)


def join_plant_price(plant_mart: DataFrame, bus_mart: DataFrame,
                     study_keys: tuple[str, ...] = schemas.PROVENANCE) -> DataFrame:
    """Pair each plant group with the bus groups of its bus, date, category,
    hydrology and study (inner; null keys never match).

    With the literal bus mart a plant row meets every block length of its
    bus; with the corrected one the join is many-to-one.  With ``study_keys=()``
    (both sides hold one study) the study columns are not carried.
    """
    keys = [*PRICE_JOIN_KEYS, *study_keys]
    out = plant_mart.join(bus_mart.select(*keys, "CMg"), keys, "inner")
    return out.select("Fecha", "Hidro", "Categoria", "CenNom", "BarNom", "CMg", "Produccion",
                      *study_keys)


def scenario_number(label: str, semantics: str):
    col = F.col(label)
    return scenario_number_literal(col) if semantics == "literal" else scenario_number_trailing(col)


def join_scenario_rank(df: DataFrame, ranks: DataFrame, semantics: str = "literal") -> DataFrame:
    """Left join of rows carrying ``Fecha`` and ``Hidro`` with the hydrology
    rank of their month; ``ordhid`` is the rank, null when unmatched.

    The scenario number comes from the label: the second space-separated
    piece (literal) or its trailing digits (corrected).  A repeated rank row
    repeats the matching rows.
    """
    rank = sized_broadcast(ranks.select("Fecha", F.col("Sim").alias("_sim"),
                                        F.col("Index").alias("ordhid")), bounded_by=ranks)
    keyed = df.withColumn("_sim", scenario_number("Hidro", semantics))
    out = keyed.join(rank, ["Fecha", "_sim"], "left")
    return out.select(*df.columns, "ordhid")
