"""What prices mean over all hydrologies: price duration curves and the income
that owners can count on in bad years.

Both rank values whose number grows with the hydrologies.  They are ranked by
:func:`~dispatchlake.operators.running.running_totals`, across tasks, so no
group has to fit into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.columns import trim_spaces
from dispatchlake.operators.readings import one_reading, plain_label
from dispatchlake.operators.reports import block_calendar_dates, with_month
from dispatchlake.operators.running import running_totals
from dispatchlake.session import sized_broadcast

#: Share of hydrologies, as one in so many, whose mean income is the income at risk.
WORST_SHARE = 20


def price_duration_curve(buses: DataFrame, etapas: DataFrame) -> DataFrame:
    """Hours that each bus's price stands at or above each of its levels.

    One row per bus and distinct price, with the hours over all hydrologies and
    their share of the bus's hours.  A block counts once per hydrology, with the
    highest price reported for it; blocks without price or hours are left out.
    """
    hours = sized_broadcast(block_calendar_dates(etapas)).where("Duracion > 0").select(
        "Bloque", "Duracion")
    prices = buses.where("BarNum IS NOT NULL").groupBy(
        plain_label().alias("Hidro"), "Bloque", "BarNum").agg(F.max("CMgBar").alias("CMg")).where(
        "CMg IS NOT NULL")
    levels = prices.join(hours, "Bloque").groupBy("BarNum", "CMg").agg(
        F.sum("Duracion").alias("Duracion"))
    curve = running_totals(levels, ["BarNum"], [F.desc("CMg")], "Duracion")
    return curve.select("BarNum", "CMg", F.col("running").alias("horas"),
                        (F.col("running") / F.col("total")).alias("parte"))


def owner_yearly_income(plants: DataFrame, buses: DataFrame, owners: DataFrame,
                        etapas: DataFrame) -> DataFrame:
    """Spot income per company, calendar year and hydrology: energy injected times
    the price at the plant's bus, split by ownership share.

    Owners match on trimmed plant names; plants without owner belong to the null
    company, and an owner without a stated share gets nothing.
    """
    block = ["Hidro", "Bloque"]
    energy = one_reading(
        plants.select(plain_label().alias("Hidro"), "Bloque", trim_spaces("CenNom").alias("CenNom"),
                      F.col("CenBar").alias("BarNum"), "CenInyE"),
        [*block, "CenNom", "BarNum"], ["CenInyE"]).where("CenInyE IS NOT NULL")
    prices = one_reading(buses.select(plain_label().alias("Hidro"), "Bloque", "BarNum", "CMgBar"),
                         [*block, "BarNum"], ["CMgBar"]).where("CMgBar IS NOT NULL")
    income = with_month(energy.join(prices, [*block, "BarNum"]), etapas).where(
        "Fecha IS NOT NULL").groupBy("Hidro", F.year("Fecha").alias("Anio"), "CenNom").agg(
        F.sum(F.col("CenInyE") * F.col("CMgBar")).alias("Ingreso"))
    shares = sized_broadcast(owners.select(
        trim_spaces("Central").alias("CenNom"), "Empresa",
        (F.col("Participacion") / 100).alias("_share"), F.lit(True).alias("_owned")))
    split = income.join(shares, "CenNom", "left").withColumn(
        "Ingreso", F.col("Ingreso") * F.when(F.col("_owned"), F.col("_share")).otherwise(1.0))
    return split.where("Ingreso IS NOT NULL").groupBy("Empresa", "Anio", "Hidro").agg(
        F.sum("Ingreso").alias("Ingreso"))


def owner_income_risk(plants: DataFrame, buses: DataFrame, owners: DataFrame,
                      etapas: DataFrame) -> DataFrame:
    """Mean yearly income of each company over all hydrologies, and over the worst
    twentieth of them (rounded up)."""
    yearly = owner_yearly_income(plants, buses, owners, etapas).withColumn("_one", F.lit(1))
    ranked = running_totals(yearly, ["Empresa", "Anio"], [F.asc("Ingreso"), F.asc("Hidro")], "_one")
    worst = F.col("running") <= F.ceil(F.col("total") / WORST_SHARE)
    return ranked.groupBy("Empresa", "Anio").agg(
        F.count("*").alias("hidrologias"), F.avg("Ingreso").alias("IngresoMedio"),
        F.avg(F.when(worst, F.col("Ingreso"))).alias("IngresoPeor"))
