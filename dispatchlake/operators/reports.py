"""Reports over loaded facts and marts: prices across hydrologies, system
cost and price, generation mix, ownership, line losses, reservoir continuity,
storage and spills, and hourly statistics.

All are declarative aggregations and joins.  Group keys are dates, buses,
plants, lines or scenario numbers, and every aggregate is partial before its
shuffle, so one hot bus or hydrology is combined on the map side.  Windows
run only over already aggregated rows of one hydrology-month (the top buses:
bounded by the buses of the network; the generation mix: by the plant kinds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions.columns import (bus_key, parse_day_first_date,
                                            scenario_number_trailing, trim_spaces)
from dispatchlake.session import sized_broadcast

# Relative accuracy handed to the approximate aggregates: 1/1000 of the rank
# for percentiles and about 1% standard error for distinct counts.
PERCENTILE_ACCURACY = 1000


def block_calendar_dates(etapas: DataFrame) -> DataFrame:
    """``Bloque``, hours and parsed ``Fecha`` of each calendar block."""
    return etapas.select("Bloque", "Duracion", parse_day_first_date("Fecha").alias("Fecha"))


def with_month(facts: DataFrame, etapas: DataFrame) -> DataFrame:
    """Facts joined (inner) to their block's hours and date."""
    return facts.join(sized_broadcast(block_calendar_dates(etapas)), "Bloque", "inner")


def price_quantiles_across_hydrologies(bus_mart: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of each bus's monthly price
    over all hydrologies and categories, with the exact number of prices."""
    priced = bus_mart.where(F.col("CMg").isNotNull())
    q = F.percentile_approx("CMg", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    out = priced.groupBy("BarNom", "Fecha").agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
    return out.select("BarNom", "Fecha", F.col("_q")[0].alias("P10"), F.col("_q")[1].alias("P50"),
                      F.col("_q")[2].alias("P90"), "n")


def approx_dispatched_plants(plants: DataFrame, etapas: DataFrame) -> DataFrame:
    """Number of distinct plants with positive energy per
    hydrology number and month (0 when none)."""
    rows = with_month(plants.select("Hidro", "Bloque", "CenNum", "CenEgen"), etapas)
    producing = F.when(F.col("CenEgen") > 0, F.col("CenNum"))
    return rows.groupBy(scenario_number_trailing("Hidro").alias("Sim"), "Fecha").agg(
        F.count_distinct(producing).alias("plantas"))


def price_demand_regression(bus: DataFrame) -> DataFrame:
    """Ordinary least-squares line of price against demand power per bus."""
    rows = bus.select(bus_key("BarNom").alias("BarNom"), "CMgBar", "DemBarP").where(
        F.col("BarNom").isNotNull() & F.col("CMgBar").isNotNull() & F.col("DemBarP").isNotNull())
    fit = rows.groupBy("BarNom").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("CMgBar", "DemBarP").alias("_a"),
        F.regr_slope("CMgBar", "DemBarP").alias("_b"),
        (F.min("DemBarP") < F.max("DemBarP")).alias("_v"),
    )
    varies = F.col("_v")
    return fit.select("BarNom", "n", F.when(varies, F.col("_a")).alias("intercept"),
                      F.when(varies, F.col("_b")).alias("slope"))


def plant_capacity_factor(plants_ts: DataFrame) -> DataFrame:
    """Energy over the capacity of the same hours, per simulation and plant."""
    rows = plants_ts.where(F.col("CenPgen").isNotNull() & F.col("PotMax").isNotNull())
    out = rows.groupBy("Simul", "CenNum").agg(F.sum("CenPgen").alias("energia"),
                                              F.sum("PotMax").alias("capacidad"))
    return out.withColumn("factor", F.try_divide("energia", "capacidad"))


def owner_production(plants: DataFrame, owners: DataFrame, etapas: DataFrame) -> DataFrame:
    """Energy per owning company, month and hydrology number, split by share.

    Owners match on trimmed names; a plant without owner gives its whole
    energy to a null company.  Co-owned plants give one share per owner.
    """
    rows = with_month(plants.select("Hidro", "Bloque", trim_spaces("CenNom").alias("CenNom"),
                                    "CenEgen"), etapas)
    own = sized_broadcast(owners.select(trim_spaces("Central").alias("CenNom"), "Empresa",
                                        "Participacion").withColumn("_owned", F.lit(True)))
    joined = rows.join(own, "CenNom", "left")
    share = F.when(F.col("_owned"), F.col("CenEgen") * F.col("Participacion") / 100).otherwise(
        F.col("CenEgen"))
    return joined.groupBy("Empresa", "Fecha", scenario_number_trailing("Hidro").alias("Sim")).agg(
        F.sum(share).alias("Produccion"))


def system_cost_by_scenario(plants: DataFrame, etapas: DataFrame) -> DataFrame:
    """Operating cost and energy of the whole system per hydrology number and month."""
    rows = with_month(plants.select("Hidro", "Bloque", "CenCostOp", "CenEgen"), etapas)
    return rows.groupBy(scenario_number_trailing("Hidro").alias("Sim"), "Fecha").agg(
        F.sum("CenCostOp").alias("Costo"), F.sum("CenEgen").alias("Energia"))


def price_by_hydrology_rank(bus_mart: DataFrame, ranks: DataFrame) -> DataFrame:
    """Mean bus price per month and hydrology rank (inner join on month and number)."""
    marts = bus_mart.select("Fecha", scenario_number_trailing("Hidro").alias("Sim"), "CMg")
    joined = marts.join(sized_broadcast(ranks.select("Fecha", "Sim", "Index")), ["Fecha", "Sim"])
    return joined.groupBy("Fecha", "Index").agg(F.avg("CMg").alias("CMgMedio"),
                                                F.count(F.lit(1)).alias("grupos"))


def scenario_price_spread(bus_mart: DataFrame) -> DataFrame:
    """Least, greatest and mean price of each bus over its hydrologies, per
    month and category, with the number of hydrologies that have a price."""
    priced_label = F.when(F.col("CMg").isNotNull(), F.col("Hidro"))
    return bus_mart.groupBy("Fecha", "Categoria", "BarNom").agg(
        F.min("CMg").alias("CMgMin"), F.max("CMg").alias("CMgMax"), F.avg("CMg").alias("CMgMedio"),
        F.countDistinct(priced_label).alias("hidrologias"))


def top_price_buses(bus: DataFrame, etapas: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` buses with the highest hour-weighted price per hydrology number
    and month; ties go to the bus name that sorts first."""
    rows = with_month(bus.select("Hidro", "Bloque", bus_key("BarNom").alias("BarNom"), "CMgBar"),
                      etapas)
    rows = rows.withColumn("Sim", scenario_number_trailing("Hidro")).where(
        F.col("Sim").isNotNull() & F.col("CMgBar").isNotNull())
    prices = rows.groupBy("Sim", "Fecha", "BarNom").agg(
        F.try_divide(F.sum(F.col("CMgBar") * F.col("Duracion")), F.sum("Duracion")).alias("CMg"))
    order = Window.partitionBy("Sim", "Fecha").orderBy(F.col("CMg").desc_nulls_last(),
                                                       F.col("BarNom").asc())
    ranked = prices.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("Sim", "Fecha", F.col("rank").cast("int"),
                                                   "BarNom", "CMg")


def reservoir_volume_continuity(reservoirs: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Blocks whose start volume differs from the previous block's end volume.

    Identical rows count once.  Rows meet their successor block through an
    equi-join on hydrology number, reservoir and block, so each comparison
    is local to one key.
    """
    rows = reservoirs.dropDuplicates().select(
        scenario_number_trailing("Hidro").alias("Sim"), "EmbNum", "Bloque", "EmbVini", "EmbVfin")
    prev = rows.where(F.col("EmbVfin").isNotNull()).select(
        "Sim", "EmbNum", (F.col("Bloque") + 1).alias("Bloque"),
        F.col("EmbVfin").alias("VfinPrevio"))
    nxt = rows.where(F.col("EmbVini").isNotNull()).select(
        "Sim", "EmbNum", "Bloque", F.col("EmbVini").alias("Vini"))
    pairs = nxt.join(prev, ["Sim", "EmbNum", "Bloque"], "inner")
    gap = F.col("Vini") - F.col("VfinPrevio")
    return pairs.where(F.abs(gap) > tolerance).select("Sim", "EmbNum", "Bloque", "VfinPrevio",
                                                      "Vini", gap.alias("gap"))


def line_loss_summary(lines: DataFrame, etapas: DataFrame) -> DataFrame:
    """Transported energy, losses and hydrology count per line and month."""
    rows = with_month(lines.select("Hidro", "Bloque", "LinNum", "LinFluE", "LinPerE"), etapas)
    return rows.groupBy("LinNum", "Fecha").agg(
        F.sum(F.abs("LinFluE")).alias("Flujo"), F.sum("LinPerE").alias("Perdidas"),
        F.countDistinct(trim_spaces("Hidro")).alias("hidrologias"))


def compare_studies(bus_mart: DataFrame, base: str, alt: str) -> DataFrame:
    """Price per bus group in two studies side by side, with their difference.

    Groups present in either study are kept (full outer join, null-safe keys).
    """
    keys = ["Fecha", "Categoria", "Hidro", "BarNom"]
    a = bus_mart.where(F.col("NameStudy") == base).select(*keys, F.col("CMg").alias("CMgBase"))
    b = bus_mart.where(F.col("NameStudy") == alt).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("CMg").alias("CMgAlt"))
    cond = [a[k].eqNullSafe(b[f"_{k}"]) for k in keys]
    joined = a.join(b, cond, "full_outer")
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_{k}")).alias(k) for k in keys],
                         "CMgBase", "CMgAlt",
                         (F.col("CMgAlt") - F.col("CMgBase")).alias("diferencia"))


def ts_daily_bus_price(bus_ts: DataFrame) -> DataFrame:
    """Daily mean and greatest price and hour count per simulation and bus."""
    rows = bus_ts.where(F.col("Date").isNotNull()).withColumn("day", F.to_date("Date"))
    return rows.groupBy("Simul", "BarNum", "day").agg(
        F.avg("CMgBar").alias("CMgMedio"), F.max("CMgBar").alias("CMgMax"),
        F.count(F.lit(1)).alias("horas"))


def system_price_by_scenario(bus: DataFrame, etapas: DataFrame) -> DataFrame:
    """Demand-weighted system marginal cost per hydrology number and month:
    the price paid on average by a unit of demand energy, over rows that have
    both a price and a demand."""
    rows = with_month(bus.select("Hidro", "Bloque", "CMgBar", "DemBarE"), etapas).where(
        F.col("CMgBar").isNotNull() & F.col("DemBarE").isNotNull())
    out = rows.groupBy(scenario_number_trailing("Hidro").alias("Sim"), "Fecha").agg(
        F.sum(F.col("CMgBar") * F.col("DemBarE")).alias("_cost"),
        F.sum("DemBarE").alias("Demanda"))
    return out.select("Sim", "Fecha", F.try_divide("_cost", "Demanda").alias("CMgSistema"),
                      "Demanda")


def reservoir_storage_by_scenario(reservoirs: DataFrame, etapas: DataFrame) -> DataFrame:
    """System water storage at the end of each month per hydrology number: the
    end volume of every reservoir in the month's last block that has one,
    summed.  Identical rows count once; rows of one reservoir and block (label
    spellings of one hydrology) are averaged first."""
    rows = with_month(reservoirs.dropDuplicates().select("Hidro", "Bloque", "EmbNum", "EmbVfin"),
                      etapas).withColumn("Sim", scenario_number_trailing("Hidro"))
    per_block = rows.groupBy("Sim", "Fecha", "EmbNum", "Bloque").agg(
        F.avg("EmbVfin").alias("v")).where(F.col("v").isNotNull())
    last = per_block.groupBy("Sim", "Fecha", "EmbNum").agg(F.max_by("v", "Bloque").alias("v"))
    return last.groupBy("Sim", "Fecha").agg(F.sum("v").alias("Volumen"),
                                            F.count(F.lit(1)).alias("embalses"))


def generation_mix_by_scenario(plants: DataFrame, etapas: DataFrame) -> DataFrame:
    """Energy per plant kind (``CenTip``: reservoir, series, run-of-river,
    thermal, other) per hydrology number and month, with its share of the
    month's total energy (null when the total is zero or unknown)."""
    rows = with_month(plants.select("Hidro", "Bloque", trim_spaces("CenTip").alias("CenTip"),
                                    "CenEgen"), etapas)
    mix = rows.groupBy(scenario_number_trailing("Hidro").alias("Sim"), "Fecha", "CenTip").agg(
        F.sum("CenEgen").alias("Energia"))
    month = Window.partitionBy("Sim", "Fecha")
    return mix.withColumn("participacion", F.try_divide(F.col("Energia"),
                                                         F.sum("Energia").over(month)))


def spilled_water_by_scenario(reservoirs: DataFrame, etapas: DataFrame) -> DataFrame:
    """Spilled flow (``EmbQver``) and inflow (``EmbAflu``) of all reservoirs per
    hydrology number and month, hour-weighted so blocks of different length
    count by their hours, and the spilled share of the inflow.  Rows that lack
    either flow are left out.  Wet
    hydrologies spill; dry ones do not."""
    known = reservoirs.where("EmbQver is not null and EmbAflu is not null")
    rows = with_month(known.select("Hidro", "Bloque", "EmbQver", "EmbAflu"), etapas)
    out = rows.groupBy(scenario_number_trailing("Hidro").alias("Sim"), "Fecha").agg(
        F.sum(F.col("EmbQver") * F.col("Duracion")).alias("Vertimiento"),
        F.sum(F.col("EmbAflu") * F.col("Duracion")).alias("Afluente"))
    return out.withColumn("fraccion", F.try_divide("Vertimiento", "Afluente"))
