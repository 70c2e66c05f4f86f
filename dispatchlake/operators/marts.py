"""The three marts of a block-family study.

* ``barsl`` — marginal cost (price) and demand per bus group.
* ``censl`` — hours, average dispatch and production per plant group.
* ``barcen`` — plant production beside its bus price and hydrology rank.

``semantics="literal"`` groups as the marts were first specified: block length is a
key of the bus mart (so blocks of different length stay apart and the price
is a plain mean inside a group), block length and energy are keys of the
plant mart, and the price join omits block length, so a plant group meets
every block length of its bus.  ``semantics="corrected"`` merges all blocks
of a date and category, weights price by the hours that have a price, and
counts each plant group once.

Every aggregate is one ``groupBy().agg()``: Spark aggregates partially before
the shuffle, so a hot bus or hydrology is combined on the map side and never
lands whole in one task.  Columns that are functions of a key (year of the
date, plant type of the name) are derived after aggregating, keeping the
shuffled key narrow.  When the caller passes the one study's provenance
(``prov``), the constant study columns are left out of joins and grouping
keys and stamped on the result instead; without it (stored tables holding
several studies) they are keys, so studies never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions.columns import calendar_year, plant_type, safe_ratio
from dispatchlake.operators.enrich import join_calendar, join_plant_price, join_scenario_rank
from dispatchlake.operators.loaders import check_semantics
from dispatchlake.session import Provenance, stamp

PROV = list(schemas.PROVENANCE)


def _calendar_rows(facts: DataFrame, calendar: DataFrame, prov: Provenance | None):
    """Calendar-matched facts and the study columns to group by."""
    if prov is None:
        return join_calendar(facts, calendar), PROV
    return join_calendar(facts.drop(*PROV), calendar, study_keys=()), []


def _restamp(groups: DataFrame, prov: Provenance | None) -> DataFrame:
    return groups if prov is None else stamp(groups, prov)


# --- bus mart ------------------------------------------------------------------

def _bus_groups(bus: DataFrame, calendar: DataFrame, semantics: str,
                prov: Provenance | None = None) -> DataFrame:
    """Aggregated bus groups with the sums every bus measure is made of."""
    check_semantics(semantics)
    rows, study = _calendar_rows(bus, calendar, prov)
    hours = F.col("Duracion")
    price = F.col("CMgBar")
    if semantics == "literal":
        keys = ["Fecha", "Categoria", "Duracion", "Hidro", "BarNom", *study]
        out = rows.groupBy(*keys).agg(
            F.sum(price * hours).alias("_cost"),
            F.sum(hours).alias("_hours"),
            F.sum("DemBarE").alias("Demanda"),
        )
    else:
        keys = ["Fecha", "Categoria", "Hidro", "BarNom", *study]
        out = rows.groupBy(*keys).agg(
            F.sum(price * hours).alias("_cost"),
            F.sum(F.when(price.isNotNull(), hours)).alias("_hours"),
            F.sum(hours).alias("Duracion"),
            F.sum("DemBarE").alias("Demanda"),
        )
    return _restamp(out.withColumn("CMg", safe_ratio("_cost", "_hours")), prov)


def weighted_marginal_cost(bus: DataFrame, calendar: DataFrame, semantics: str = "literal",
                           prov: Provenance | None = None) -> DataFrame:
    """Hour-weighted marginal cost per bus group (the price part of ``barsl``)."""
    g = _bus_groups(bus, calendar, semantics, prov)
    return g.select("Fecha", "Categoria", "Duracion", "Hidro", "BarNom", *PROV,
                    calendar_year("Fecha").alias("Anio"), "CMg")


def bus_demand(bus: DataFrame, calendar: DataFrame, semantics: str = "literal",
               prov: Provenance | None = None) -> DataFrame:
    """Demand energy per bus group (the demand part of ``barsl``)."""
    g = _bus_groups(bus, calendar, semantics, prov)
    return g.select("Fecha", "Categoria", "Duracion", "Hidro", "BarNom", *PROV,
                    calendar_year("Fecha").alias("Anio"), "Demanda")


def bus_price_mart(bus: DataFrame, calendar: DataFrame, semantics: str = "literal",
                   prov: Provenance | None = None) -> DataFrame:
    """``barsl``: price and demand per date, category, hydrology and bus.

    ``bus`` is a loaded bus table (literal: with coordinates, so buses without
    them are already gone; corrected: every bus row).  ``calendar`` is a
    :func:`~dispatchlake.operators.loaders.calendar_scan` result.
    """
    g = _bus_groups(bus, calendar, semantics, prov)
    return g.select("Fecha", "Categoria", "Duracion", "Hidro", "BarNom", "CMg", "Demanda", *PROV,
                    calendar_year("Fecha").alias("Anio"))


# --- plant mart ----------------------------------------------------------------

def _plant_groups(plant: DataFrame, calendar: DataFrame, semantics: str,
                  prov: Provenance | None = None) -> DataFrame:
    check_semantics(semantics)
    rows, study = _calendar_rows(plant, calendar, prov)
    if semantics == "literal":
        keys = ["Fecha", "Hidro", "Categoria", "Duracion", "CenNom", "BarNom", "CenEgen", *study]
    else:
        keys = ["Fecha", "Hidro", "Categoria", "CenNom", "BarNom", *study]
    out = rows.groupBy(*keys).agg(
        F.sum("CenEgen").alias("Produccion"),
        F.sum("Duracion").alias("Horas"),
    ).withColumn("Type", plant_type("CenNom"))
    return _restamp(out, prov)


def plant_production(plant: DataFrame, calendar: DataFrame, semantics: str = "literal",
                     prov: Provenance | None = None) -> DataFrame:
    """Energy and hours per plant group."""
    g = _plant_groups(plant, calendar, semantics, prov)
    return g.select("Fecha", "Hidro", "Categoria", "Type", "CenNom", "BarNom", *PROV,
                    "Produccion", "Horas")


def average_dispatch(plant: DataFrame, calendar: DataFrame, semantics: str = "literal",
                     prov: Provenance | None = None) -> DataFrame:
    """Production divided by hours per plant group, with no unit change."""
    g = _plant_groups(plant, calendar, semantics, prov)
    return g.select("Fecha", "Hidro", "CenNom", "BarNom", *PROV,
                    safe_ratio("Produccion", "Horas").alias("Despacho"))


def plant_dispatch_mart(plant: DataFrame, calendar: DataFrame, semantics: str = "literal",
                        prov: Provenance | None = None) -> DataFrame:
    """``censl``: hours, dispatch and production per plant group.

    Literal: ``plant`` is the owner-enriched plant table, so co-owned plants
    count once per owner.  Corrected: pass the plant facts before the owner
    join so each result row counts once.
    """
    g = _plant_groups(plant, calendar, semantics, prov)
    return g.select("Fecha", "Hidro", "Categoria", "Type", "Horas", "CenNom", "BarNom",
                    safe_ratio("Produccion", "Horas").alias("Despacho"), "Produccion", *PROV)


# --- plant price mart ------------------------------------------------------------

def plant_price_mart(plant_mart: DataFrame, bus_mart: DataFrame, ranks: DataFrame,
                     semantics: str = "literal", prov: Provenance | None = None) -> DataFrame:
    """``barcen``: each plant group beside its bus price and hydrology rank.

    ``ranks`` is a :func:`~dispatchlake.operators.loaders.scenario_rank_scan`
    result.  Price times production is left to :func:`plant_revenue`.
    """
    check_semantics(semantics)
    paired = join_plant_price(plant_mart, bus_mart, schemas.PROVENANCE if prov is None else ())
    ranked = _restamp(join_scenario_rank(paired, ranks, semantics), prov)
    return ranked.select(*schemas.PLANT_PRICE_COLUMNS)


def plant_revenue(plant_price: DataFrame) -> DataFrame:
    """Spot revenue of each plant group: production times its bus price."""
    return plant_price.select(
        "Fecha", "Hidro", "Categoria", "CenNom", "BarNom", "Produccion", "CMg",
        (F.col("Produccion") * F.col("CMg")).alias("Ingreso"))
