"""Reports on the transmission grid: energy balance of every bus, congested
lines and how long they stay so.

Every report first settles on one reading per element and hour or block, then
adds up.  Sums are partial before their shuffle, so the busiest bus is combined
where its rows lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.operators.readings import one_reading, plain_label
from dispatchlake.operators.reports import with_month

LINE = ("LinNum", "BarA", "BarB")
HOURS_A_DAY = 24


def bus_energy_balance(plants: DataFrame, lines: DataFrame, buses: DataFrame,
                       etapas: DataFrame) -> DataFrame:
    """Energy injected by plants, brought by lines and withdrawn at every bus per
    hydrology and month, and ``Descuadre``, what does not add up.

    ``FlujoNeto`` counts a line's flow for the bus it leads to and against the
    bus it comes from, so it adds up to 0 over the grid.  Unknown energies count
    as 0, and a bus has a row in every month in which any element names it.
    """
    def readings(rows, keys, measure):
        rows = rows.select(plain_label().alias("Hidro"), "Bloque", *keys, measure)
        return one_reading(rows, ["Hidro", "Bloque", *keys], [measure])

    injected = readings(plants, ["CenNum", "CenBar"], "CenInyE").select(
        "Hidro", "Bloque", F.col("CenBar").alias("BarNum"), F.col("CenInyE").alias("Inyeccion"))
    carried = readings(lines, LINE, "LinFluE").select("Hidro", "Bloque", F.inline(F.array(
        F.struct(F.col("BarB").alias("BarNum"), F.col("LinFluE").alias("FlujoNeto")),
        F.struct(F.col("BarA").alias("BarNum"), (-F.col("LinFluE")).alias("FlujoNeto")))))
    withdrawn = readings(buses, ["BarNum"], "BarRetE").withColumnRenamed("BarRetE", "Retiro")
    books = injected.unionByName(carried, True).unionByName(withdrawn, True)
    sums = with_month(books, etapas).where("Fecha IS NOT NULL AND BarNum IS NOT NULL").groupBy(
        "Hidro", "Fecha", "BarNum").agg(
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("Inyeccion", "FlujoNeto", "Retiro")))
    return sums.withColumn("Descuadre", F.col("Inyeccion") + F.col("FlujoNeto") - F.col("Retiro"))


def _at_limit():
    return F.coalesce(F.abs("LinFlu") >= F.col("FMax"), F.lit(False))


def line_congestion(lines: DataFrame, buses: DataFrame) -> DataFrame:
    """Hours each line of the hourly results stands at its limit, per simulation,
    with its congestion rent and reported tariff income.

    ``lines`` and ``buses`` are loaded hourly results.  ``Renta`` is what a unit
    gains on its way, the price where the line ends less the price where it
    starts, times the flow; hours without flow or either price are left out.
    Prices grow with the simulations and take far less room stored than in memory,
    so they are joined by sorting and never held whole by a task.
    """
    hour = ["Simul", "Eta", "Blo"]
    states = one_reading(lines, [*hour, *LINE], ["LinFlu", "FMax", "LinIT_UM"])
    prices = one_reading(buses, [*hour, "BarNum"], ["CMgBar"]).where("CMgBar IS NOT NULL")

    def price_at(end):
        return prices.select(*hour, F.col("BarNum").alias(end), F.col("CMgBar").alias(f"CMg{end}")).hint("merge")

    priced = states.join(price_at("BarA"), [*hour, "BarA"], "left").join(
        price_at("BarB"), [*hour, "BarB"], "left")
    return priced.groupBy("Simul", *LINE).agg(
        F.count("*").alias("horas"), F.count_if(_at_limit()).alias("horas_limite"),
        F.sum(F.col("LinFlu") * (F.col("CMgBarB") - F.col("CMgBarA"))).alias("Renta"),
        F.sum("LinIT_UM").alias("Tarifa"))


def congestion_spells(lines: DataFrame) -> DataFrame:
    """Unbroken runs of hours in which a line stands at its limit, per simulation.

    Hours count through the horizon, so a run may pass midnight.  An hour without
    rows or without flow or limit ends a run.  Only hours at the limit are sorted,
    each line's within one simulation, and those are bounded by the horizon.
    """
    hours = one_reading(lines, ["Simul", "Eta", "Blo", *LINE], ["LinFlu", "FMax"]).where(
        _at_limit()).withColumn("hora", HOURS_A_DAY * (F.col("Eta") - 1) + F.col("Blo"))
    # Hours in a row keep their distance from their place in the sorted list.
    order = Window.partitionBy("Simul", *LINE).orderBy("hora")
    runs = hours.withColumn("_run", F.col("hora") - F.row_number().over(order))
    return runs.groupBy("Simul", *LINE, "_run").agg(
        F.min("hora").alias("inicio"), F.max("hora").alias("fin"),
        F.count("*").alias("horas")).drop("_run")
