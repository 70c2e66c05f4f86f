"""Jobs over a folder of result tables stored as Parquet.

Each function takes a session and a folder ``d`` holding ``<name>.parquet`` tables
(``blk_bar``, ``blk_cen``, ``blk_lin``, ``blk_ser``, ``blk_emb``, ``etapas``,
``barras``, ``empresas``, ``ordhid``, ``ts_bar``, ``ts_cen``, ``ts_emb``)
and returns a lazy DataFrame.  The block-family facts of the folder are
treated as one study; its provenance is fixed (user ``analyst``, load day
2024-01-01, study ``base``) so results are reproducible, and every function
accepts another :class:`~dispatchlake.session.Provenance`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions.columns import (bus_key, calendar_year, parse_day_first_date,
                                            parse_number, plant_type, safe_ratio,
                                            scenario_number_literal, scenario_number_trailing,
                                            shift_timestamp, trim_spaces, truncate_to_long)
from dispatchlake.operators import (conform, enrich, exposure, grid, loaders, marts, reports,
                                    representatives, supply, water_values)
from dispatchlake.operators.critical_lines import critical_lines as lines_that_split
from dispatchlake.operators.forecast import inflow_forecast as forecast_inflows
from dispatchlake.operators.network import bus_islands
from dispatchlake.session import Provenance, sized_broadcast
from dispatchlake.sources.tables import read_table

# Provenance stamped by the jobs over a table folder.
TABLE_PROVENANCE = Provenance(user="analyst", day=_dt.date(2024, 1, 1), study="base")


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# --- loaded tables ---------------------------------------------------------------

def calendar(spark: SparkSession, d: str, prov=TABLE_PROVENANCE, semantics="literal") -> DataFrame:
    return loaders.calendar_scan(_t(spark, d, "etapas"), prov, semantics)


def bus_locations(spark: SparkSession, d: str) -> DataFrame:
    return loaders.bus_location_scan(_t(spark, d, "barras"))


def plant_owners(spark: SparkSession, d: str) -> DataFrame:
    return loaders.plant_owner_scan(_t(spark, d, "empresas"))


def scenario_ranks(spark: SparkSession, d: str) -> DataFrame:
    return loaders.scenario_rank_scan(_t(spark, d, "ordhid"))


def block_bus(spark: SparkSession, d: str, prov=TABLE_PROVENANCE, semantics="literal") -> DataFrame:
    return loaders.load_block_bus(_t(spark, d, "blk_bar"), bus_locations(spark, d), prov, semantics)


def block_bus_facts(spark: SparkSession, d: str, prov=TABLE_PROVENANCE,
                    semantics="corrected") -> DataFrame:
    """Bus facts without the coordinate join (every bus row kept)."""
    return loaders.clean_block_fact(_t(spark, d, "blk_bar"), schemas.BLOCK_BUS, prov, semantics)


def block_plant(spark: SparkSession, d: str, prov=TABLE_PROVENANCE,
                semantics="literal") -> DataFrame:
    return loaders.load_block_plant(_t(spark, d, "blk_cen"), plant_owners(spark, d), prov,
                                    semantics)


def block_plant_facts(spark: SparkSession, d: str, prov=TABLE_PROVENANCE,
                      semantics="corrected") -> DataFrame:
    """Plant facts without the owner join (each plant row once)."""
    return loaders.clean_block_fact(_t(spark, d, "blk_cen"), schemas.BLOCK_PLANT, prov, semantics)


def load_block_bus(spark: SparkSession, d: str) -> DataFrame:
    return block_bus(spark, d)


def load_block_plant(spark: SparkSession, d: str) -> DataFrame:
    return block_plant(spark, d)


def load_block_line(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_block_line(_t(spark, d, "blk_lin"), TABLE_PROVENANCE)


def load_block_cascade(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_block_cascade(_t(spark, d, "blk_ser"), TABLE_PROVENANCE)


def load_block_reservoir(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_block_reservoir(_t(spark, d, "blk_emb"), TABLE_PROVENANCE)


def load_ts_bus(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_ts_bus(_t(spark, d, "ts_bar"))


def load_ts_plant(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_ts_plant(_t(spark, d, "ts_cen"))


def load_ts_line(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_ts_line(_t(spark, d, "ts_lin"))


def load_ts_cascade(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_ts_cascade(_t(spark, d, "ts_ser"))


def load_ts_reservoir(spark: SparkSession, d: str) -> DataFrame:
    return loaders.load_ts_reservoir(_t(spark, d, "ts_emb"))


def calendar_scan(spark: SparkSession, d: str) -> DataFrame:
    return calendar(spark, d)


def bus_location_scan(spark: SparkSession, d: str) -> DataFrame:
    return bus_locations(spark, d)


def plant_owner_scan(spark: SparkSession, d: str) -> DataFrame:
    return plant_owners(spark, d)


def scenario_rank_scan(spark: SparkSession, d: str) -> DataFrame:
    return scenario_ranks(spark, d)


# --- marts -------------------------------------------------------------------------

def bus_price_mart(spark: SparkSession, d: str) -> DataFrame:
    return marts.bus_price_mart(block_bus(spark, d), calendar(spark, d), "literal",
                                TABLE_PROVENANCE)


def bus_price_mart_corrected(spark: SparkSession, d: str) -> DataFrame:
    return marts.bus_price_mart(block_bus_facts(spark, d),
                                calendar(spark, d, semantics="corrected"),
                                "corrected", TABLE_PROVENANCE)


def weighted_marginal_cost(spark: SparkSession, d: str) -> DataFrame:
    return marts.weighted_marginal_cost(block_bus(spark, d), calendar(spark, d), "literal",
                                        TABLE_PROVENANCE)


def bus_demand(spark: SparkSession, d: str) -> DataFrame:
    return marts.bus_demand(block_bus(spark, d), calendar(spark, d), "literal", TABLE_PROVENANCE)


def plant_dispatch_mart(spark: SparkSession, d: str) -> DataFrame:
    return marts.plant_dispatch_mart(block_plant(spark, d), calendar(spark, d), "literal",
                                     TABLE_PROVENANCE)


def plant_dispatch_mart_corrected(spark: SparkSession, d: str) -> DataFrame:
    return marts.plant_dispatch_mart(block_plant_facts(spark, d),
                                     calendar(spark, d, semantics="corrected"), "corrected",
                                              TABLE_PROVENANCE)


def plant_production(spark: SparkSession, d: str) -> DataFrame:
    return marts.plant_production(block_plant(spark, d), calendar(spark, d), "literal",
                                  TABLE_PROVENANCE)


def average_dispatch(spark: SparkSession, d: str) -> DataFrame:
    return marts.average_dispatch(block_plant(spark, d), calendar(spark, d), "literal",
                                  TABLE_PROVENANCE)


def plant_price_mart(spark: SparkSession, d: str) -> DataFrame:
    cal = calendar(spark, d)
    return marts.plant_price_mart(
        marts.plant_dispatch_mart(block_plant(spark, d), cal, "literal", TABLE_PROVENANCE),
        marts.bus_price_mart(block_bus(spark, d), cal, "literal", TABLE_PROVENANCE),
        scenario_ranks(spark, d), "literal")


def plant_price_mart_corrected(spark: SparkSession, d: str) -> DataFrame:
    cal = calendar(spark, d, semantics="corrected")
    return marts.plant_price_mart(
        marts.plant_dispatch_mart(block_plant_facts(spark, d), cal, "corrected", TABLE_PROVENANCE),
        marts.bus_price_mart(block_bus_facts(spark, d), cal, "corrected", TABLE_PROVENANCE),
        scenario_ranks(spark, d), "corrected")


def plant_revenue(spark: SparkSession, d: str) -> DataFrame:
    return marts.plant_revenue(plant_price_mart_corrected(spark, d))


def join_bus_location(spark: SparkSession, d: str) -> DataFrame:
    return block_bus(spark, d).select("Hidro", "Bloque", "BarNum", "BarNom", "CMgBar",
                                      "Longitud", "Latitud")


def join_plant_owner(spark: SparkSession, d: str) -> DataFrame:
    return block_plant(spark, d).select("Hidro", "Bloque", "CenNum", "CenNom", "CenEgen",
                                        "Empresa", "Participacion")


def join_bus_calendar(spark: SparkSession, d: str) -> DataFrame:
    return enrich.join_bus_calendar(block_bus(spark, d), calendar(spark, d))


def join_plant_calendar(spark: SparkSession, d: str) -> DataFrame:
    return enrich.join_plant_calendar(block_plant(spark, d), calendar(spark, d))


def join_plant_price(spark: SparkSession, d: str) -> DataFrame:
    cal = calendar(spark, d)
    return enrich.join_plant_price(
        marts.plant_dispatch_mart(block_plant(spark, d), cal, "literal", TABLE_PROVENANCE),
        marts.bus_price_mart(block_bus(spark, d), cal, "literal", TABLE_PROVENANCE))


def join_scenario_rank(spark: SparkSession, d: str) -> DataFrame:
    cal = calendar(spark, d)
    plant = marts.plant_dispatch_mart(block_plant(spark, d), cal, "literal", TABLE_PROVENANCE)
    out = enrich.join_scenario_rank(plant, scenario_ranks(spark, d), "literal")
    return out.select("Fecha", "Hidro", "CenNom", "Produccion", "ordhid")


# --- conforming steps ------------------------------------------------------------

def stamp_provenance(spark: SparkSession, d: str) -> DataFrame:
    """Cascade rows unchanged plus the study provenance."""
    return conform.stamp_provenance(_t(spark, d, "blk_ser"), TABLE_PROVENANCE)


def project_contract(spark: SparkSession, d: str) -> DataFrame:
    """Reservoir volumes projected to a declared, renamed column list."""
    return conform.project_contract(_t(spark, d, "blk_emb"),
                   ["Hidro", "Bloque", "EmbNum", "EmbNom", ("EmbVini", "VolumenInicial"),
                    ("EmbVfin", "VolumenFinal")], source="blk_emb")


def coerce_types(spark: SparkSession, d: str) -> DataFrame:
    """Every raw numeric text value of lines and reservoirs, read as double and integer."""
    parts = []
    for table, column in (("blk_lin", "LinITP"), ("blk_lin", "LinITE"), ("blk_emb", "EmbFac")):
        parts.append(_t(spark, d, table).select(
            F.lit(table).alias("source"), F.lit(column).alias("column"),
            F.col(column).cast("string").alias("raw")))
    raw = parts[0].unionByName(parts[1]).unionByName(parts[2])
    value = parse_number("raw")
    return raw.select("source", "column", "raw", value.alias("as_double"),
                      truncate_to_long(value).alias("as_int"))


# --- column derivations over distinct values ------------------------------------------

def trim_names(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct plant name with its trimmed form."""
    names = _t(spark, d, "blk_cen").select(F.col("CenNom").alias("raw")).where(
        F.col("raw").isNotNull())
    return names.distinct().select("raw", trim_spaces("raw").alias("trimmed"))


def normalize_bus_key(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct raw bus name of the facts and coordinates with its join key."""
    parts = [_t(spark, d, t).select(F.col(c).alias("raw"))
             for t, c in (("blk_bar", "BarNom"), ("blk_cen", "BarNom"), ("blk_ser", "BarNom"),
                          ("barras", "Nombre"))]
    raw = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return raw.where(F.col("raw").isNotNull()).distinct().select(
        "raw", bus_key("raw").alias("buskey"))


def plant_type_of_names(spark: SparkSession, d: str) -> DataFrame:
    names = _t(spark, d, "blk_cen").select(trim_spaces("CenNom").alias("CenNom"))
    return names.where(F.col("CenNom").isNotNull()).distinct().select(
        "CenNom", plant_type("CenNom").alias("Type"))


def _labels(spark: SparkSession, d: str) -> DataFrame:
    parts = [_t(spark, d, t).select("Hidro")
             for t in ("blk_bar", "blk_cen", "blk_lin", "blk_ser", "blk_emb")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def scenario_number(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct hydrology label with its number as the second space-separated piece."""
    return _labels(spark, d).select("Hidro", scenario_number_literal("Hidro").alias("Sim"))


def scenario_number_corrected(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct hydrology label with the number formed by its trailing digits."""
    return _labels(spark, d).select("Hidro", scenario_number_trailing("Hidro").alias("Sim"))


def shift_timestamp_of_text(spark: SparkSession, d: str) -> DataFrame:
    parts = [_t(spark, d, t).select(F.col("Date").alias("raw"))
             for t in ("ts_bar", "ts_cen", "ts_emb")]
    raw = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return raw.where(F.col("raw").isNotNull()).distinct().select(
        "raw", shift_timestamp("raw").alias("Date"))


def parse_calendar_date(spark: SparkSession, d: str) -> DataFrame:
    parts = [_t(spark, d, t).select(F.col("Fecha").alias("raw")) for t in ("etapas", "ordhid")]
    raw = parts[0].unionByName(parts[1])
    return raw.where(F.col("raw").isNotNull()).distinct().select(
        "raw", parse_day_first_date("raw").alias("Fecha"))


def calendar_year_of_blocks(spark: SparkSession, d: str) -> DataFrame:
    cal = calendar(spark, d)
    return cal.select("BloqueE", "Fecha", "Anno", calendar_year("Fecha").alias("Anio"))


def measure_arithmetic(spark: SparkSession, d: str) -> DataFrame:
    """Price times hours and energy over hours for each calendar-matched bus row."""
    bus = _t(spark, d, "blk_bar").select("Hidro", "Bloque", "BarNum", "CMgBar", "DemBarE")
    cal = _t(spark, d, "etapas").select("Bloque", "Duracion")
    rows = bus.join(sized_broadcast(cal), "Bloque", "inner")
    return rows.select("Hidro", "Bloque", "BarNum", "Duracion",
                       (F.col("CMgBar") * F.col("Duracion")).alias("cruce"),
                       safe_ratio("DemBarE", "Duracion").alias("potencia"))


# --- reports -----------------------------------------------------------------------

def price_quantiles_across_hydrologies(spark: SparkSession, d: str) -> DataFrame:
    return reports.price_quantiles_across_hydrologies(bus_price_mart_corrected(spark, d))


def approx_dispatched_plants(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_dispatched_plants(_t(spark, d, "blk_cen"), _t(spark, d, "etapas"))


def price_demand_regression(spark: SparkSession, d: str) -> DataFrame:
    return reports.price_demand_regression(_t(spark, d, "blk_bar"))


def plant_capacity_factor(spark: SparkSession, d: str) -> DataFrame:
    return reports.plant_capacity_factor(load_ts_plant(spark, d))


def owner_production(spark: SparkSession, d: str) -> DataFrame:
    return reports.owner_production(_t(spark, d, "blk_cen"), _t(spark, d, "empresas"),
                                    _t(spark, d, "etapas"))


def system_cost_by_scenario(spark: SparkSession, d: str) -> DataFrame:
    return reports.system_cost_by_scenario(_t(spark, d, "blk_cen"), _t(spark, d, "etapas"))


def price_by_hydrology_rank(spark: SparkSession, d: str) -> DataFrame:
    return reports.price_by_hydrology_rank(bus_price_mart_corrected(spark, d),
                                           scenario_ranks(spark, d))


def scenario_price_spread(spark: SparkSession, d: str) -> DataFrame:
    return reports.scenario_price_spread(bus_price_mart_corrected(spark, d))


def top_price_buses(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_price_buses(_t(spark, d, "blk_bar"), _t(spark, d, "etapas"))


def reservoir_volume_continuity(spark: SparkSession, d: str) -> DataFrame:
    return reports.reservoir_volume_continuity(_t(spark, d, "blk_emb"))


def line_loss_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.line_loss_summary(_t(spark, d, "blk_lin"), _t(spark, d, "etapas"))


def ts_daily_bus_price(spark: SparkSession, d: str) -> DataFrame:
    return reports.ts_daily_bus_price(load_ts_bus(spark, d))


def bus_network_islands(spark: SparkSession, d: str) -> DataFrame:
    return bus_islands(_t(spark, d, "blk_lin"))


def inflow_forecast(spark: SparkSession, d: str) -> DataFrame:
    return forecast_inflows(_t(spark, d, "blk_emb"))


def system_price_by_scenario(spark: SparkSession, d: str) -> DataFrame:
    return reports.system_price_by_scenario(_t(spark, d, "blk_bar"), _t(spark, d, "etapas"))


def reservoir_storage_by_scenario(spark: SparkSession, d: str) -> DataFrame:
    return reports.reservoir_storage_by_scenario(_t(spark, d, "blk_emb"), _t(spark, d, "etapas"))


def generation_mix_by_scenario(spark: SparkSession, d: str) -> DataFrame:
    return reports.generation_mix_by_scenario(_t(spark, d, "blk_cen"), _t(spark, d, "etapas"))


def spilled_water_by_scenario(spark: SparkSession, d: str) -> DataFrame:
    return reports.spilled_water_by_scenario(_t(spark, d, "blk_emb"), _t(spark, d, "etapas"))


# --- grid and exposure -----------------------------------------------------------------

def bus_energy_balance(spark: SparkSession, d: str) -> DataFrame:
    return grid.bus_energy_balance(_t(spark, d, "blk_cen"), _t(spark, d, "blk_lin"),
                                   _t(spark, d, "blk_bar"), _t(spark, d, "etapas"))


def line_congestion(spark: SparkSession, d: str) -> DataFrame:
    return grid.line_congestion(load_ts_line(spark, d), load_ts_bus(spark, d))


def congestion_spells(spark: SparkSession, d: str) -> DataFrame:
    return grid.congestion_spells(load_ts_line(spark, d))


def price_duration_curve(spark: SparkSession, d: str) -> DataFrame:
    return exposure.price_duration_curve(_t(spark, d, "blk_bar"), _t(spark, d, "etapas"))


def owner_income_risk(spark: SparkSession, d: str) -> DataFrame:
    return exposure.owner_income_risk(_t(spark, d, "blk_cen"), _t(spark, d, "blk_bar"),
                                      plant_owners(spark, d), _t(spark, d, "etapas"))


def representative_hydrologies(spark: SparkSession, d: str) -> DataFrame:
    return representatives.representative_hydrologies(_t(spark, d, "blk_emb"), _t(spark, d, "etapas"))


def supply_origin(spark: SparkSession, d: str) -> DataFrame:
    return supply.supply_origin(_t(spark, d, "blk_cen"), _t(spark, d, "blk_lin"), _t(spark, d, "etapas"))


def water_value_curves(spark: SparkSession, d: str) -> DataFrame:
    return water_values.water_value_curves(_t(spark, d, "blk_emb"), _t(spark, d, "etapas"))


def critical_lines(spark: SparkSession, d: str) -> DataFrame:
    return lines_that_split(_t(spark, d, "blk_lin"))
