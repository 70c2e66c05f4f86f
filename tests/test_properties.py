"""Laws of the corrected marts on generated studies (values made up by Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dispatchlake.operators import loaders, marts
from dispatchlake.session import Provenance

PROV = Provenance("analyst", dt.date(2024, 1, 1), "prop")
CAL_SCHEMA = ("Bloque long, Nombre string, TipoEta string, TipoBlo string, Anno long, Mes long, "
              "Duracion double, FactEner double, PctjMes double, Fecha string, Categoria string")
BAR_SCHEMA = ("Hidro string, Bloque long, TipoEtapa string, BarNum long, BarNom string, "
              "CMgBar double, DemBarP double, DemBarE double, PerBarP double, PerBarE double, "
              "BarRetP double, BarRetE double")
CEN_SCHEMA = ("Hidro string, Bloque long, TipoEtapa string, CenNum long, CenNom string, "
              "CenTip string, CenBar long, BarNom string, CenQgen double, CenPgen double, "
              "CenEgen double, CenInyP double, CenInyE double, CenRen double, CenCVar double, "
              "CenCostOp double")

quarter = st.integers(0, 400).map(lambda v: v / 4)
calendar_rows = st.lists(
    st.tuples(st.sampled_from([0.0, 4.0, 8.0, 10.0]), st.sampled_from(["01/04/2019", "1/5/2019"]),
              st.sampled_from(["Dia", "Noche ", "Noche"])), min_size=1, max_size=6)
bus_rows = st.lists(
    st.tuples(st.sampled_from(["Sim 1", "Sim 1  ", "Sim  2", "MEDIA"]), st.integers(1, 7),
              st.sampled_from(["Norte", " NORTE ", "Sur"]), st.one_of(st.none(), quarter),
              st.one_of(st.none(), quarter)), min_size=1, max_size=25)
plant_rows = st.lists(
    st.tuples(st.sampled_from(["Sim 1", "Sim  2"]), st.integers(1, 7),
              st.sampled_from(["HID.A", "TER.B ", "C"]), st.sampled_from(["norte", "SUR"]),
              st.one_of(st.none(), quarter)), min_size=1, max_size=25)


def make_calendar(spark, rows):
    data = [(i + 1, "B", "M", "1", 2019, 4, d, 1.0, 0.1, f, c) for i, (d, f, c) in enumerate(rows)]
    return loaders.calendar_scan(spark.createDataFrame(data, CAL_SCHEMA), PROV, "corrected")


def make_bus(spark, rows):
    data = [(h, b, "M", 1, n, p, 0.0, e, 0.0, 0.0, 0.0, 0.0) for h, b, n, p, e in rows]
    from dispatchlake import schemas
    return loaders.clean_block_fact(spark.createDataFrame(data, BAR_SCHEMA), schemas.BLOCK_BUS,
                                    PROV, "corrected")


def make_plant(spark, rows):
    data = [(h, b, "M", 1, n, "E", 1, bn, 0.0, 0.0, e, 0.0, 0.0, 0.0, 0.0, 0.0)
            for h, b, n, bn, e in rows]
    from dispatchlake import schemas
    return loaders.clean_block_fact(spark.createDataFrame(data, CEN_SCHEMA), schemas.BLOCK_PLANT,
                                    PROV, "corrected")


SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(cal=calendar_rows, bus=bus_rows)
def test_corrected_price_lies_within_group_prices(spark, cal, bus):
    calendar = make_calendar(spark, cal)
    facts = make_bus(spark, bus)
    mart = marts.bus_price_mart(facts, calendar, "corrected")
    rows = marts.join_calendar(facts, calendar).where(F.col("CMgBar").isNotNull())
    bounds = rows.groupBy("Fecha", "Categoria", "Hidro", "BarNom").agg(
        F.min("CMgBar").alias("lo"), F.max("CMgBar").alias("hi"), F.sum("Duracion").alias("h"))
    joined = mart.join(bounds, ["Fecha", "Categoria", "Hidro", "BarNom"], "left").collect()
    for r in joined:
        if r.CMg is not None:
            assert r.lo - 1e-9 <= r.CMg <= r.hi + 1e-9
        else:
            assert r.h is None or r.h == 0


@SETTINGS
@given(cal=calendar_rows, bus=bus_rows, plant=plant_rows)
def test_corrected_plant_price_conserves_production(spark, cal, bus, plant):
    calendar = make_calendar(spark, cal)
    censl = marts.plant_dispatch_mart(make_plant(spark, plant), calendar, "corrected")
    barsl = marts.bus_price_mart(make_bus(spark, bus), calendar, "corrected")
    ranks = spark.createDataFrame([], "Fecha date, Sim long, Index long")
    out = marts.plant_price_mart(censl, barsl, ranks, "corrected")
    keys = ["BarNom", "Fecha", "Categoria", "Hidro"]
    matched = censl.join(barsl.select(*keys).distinct(), keys, "left_semi")
    total = out.agg(F.sum("Produccion")).first()[0]
    want = matched.agg(F.sum("Produccion")).first()[0]
    assert (total is None and want is None) or abs(total - want) < 1e-6
    assert out.count() == matched.count()


@SETTINGS
@given(cal=calendar_rows, bus=bus_rows)
def test_marts_ignore_row_order(spark, cal, bus):
    calendar = make_calendar(spark, cal)
    a = marts.bus_price_mart(make_bus(spark, bus), calendar, "corrected")
    b = marts.bus_price_mart(make_bus(spark, list(reversed(bus))), calendar, "corrected")
    norm = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                              for r in df.collect()), key=repr)
    assert norm(a) == norm(b)
