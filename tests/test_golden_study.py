"""A small hand-made study with hand-computed marts in both semantics.

All values are made up for the test.  The study has two block lengths in one
date and category, a zero-length block, a block outside the calendar, a null
price, a bus without coordinates, padded and number-less hydrology labels, a
padded owner key and a month without a hydrology rank.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dispatchlake.plans.jobs import build_block_study
from dispatchlake.session import Provenance
from tests.helpers import assert_same_rows, rows_of_spark

PROV = Provenance("analyst", dt.date(2024, 1, 1), "golden")
D = dt.date


def raw_study(spark):
    etapas = spark.createDataFrame(
        [(1, "B1 ", "Mensual", "1", 2019, 4, 10.0, 1.0, 0.1, "01/04/2019", "Dia"),
         (2, "B2", "Mensual", "2", 2019, 4, 10.0, 1.0, 0.1, "1/4/2019", "Dia"),
         (3, " B3", "Mensual", "3", 2019, 4, 20.0, 1.0, 0.1, " 01/04/2019 ", "Dia"),
         (4, "B4", "Mensual", "1", 2019, 5, 0.0, 1.0, 0.1, "01/05/2019", "Noche")],
        "Bloque long, Nombre string, TipoEta string, TipoBlo string, Anno long, Mes long, "
        "Duracion double, FactEner double, PctjMes double, Fecha string, Categoria string")
    barras = spark.createDataFrame(
        [(1, "Norte  ", -70.25, -23.5), (2, "SUR    ", -73.0, -41.5)],
        "Numero long, Nombre string, Longitud double, Latitud double")
    bar_rows = [("Sim 1", 1, "NORTE  ", 40.0, 100.0), ("Sim 1", 2, "Norte  ", 60.0, 120.0),
                ("Sim 1", 3, "Norte  ", 80.0, 300.0), ("Sim 1", 4, "Norte  ", 70.0, 0.0),
                ("Sim 1", 9, "Norte  ", 99.0, 1.0), ("Sim 1", 1, "Isla   ", 55.0, 10.0),
                ("Sim  2", 1, "Sur    ", 30.0, 50.0), ("Sim  2", 2, "Sur    ", None, 50.0),
                ("MEDIA", 1, "Sur    ", 45.0, 60.0)]
    bar = spark.createDataFrame(
        [(h, b, "Mensual", 1, n, p, 1.0, e, 0.0, 0.0, 0.0, 0.0) for h, b, n, p, e in bar_rows],
        "Hidro string, Bloque long, TipoEtapa string, BarNum long, BarNom string, CMgBar double, "
        "DemBarP double, DemBarE double, PerBarP double, PerBarE double, BarRetP double, BarRetE double")
    cen_rows = [("Sim 1", 1, "HID.Alto ", "Norte ", 50.0), ("Sim 1", 2, "HID.Alto ", "Norte ", 50.0),
                ("Sim 1", 3, "HID.Alto ", "Norte ", 200.0), ("Sim 1", 4, "HID.Alto ", "Norte ", 0.0),
                ("Sim 1", 1, "EOL.Faro ", "Isla  ", 5.0), ("Sim  2", 1, "Vapor    ", "SUR   ", 20.0),
                ("Sim  2", 2, "Vapor    ", "SUR   ", 30.0), ("MEDIA", 1, "Vapor    ", "Sur   ", 25.0)]
    cen = spark.createDataFrame(
        [(h, b, "Mensual", 7, n, "E", 1, bn, 0.0, 0.0, e, 0.0, 0.0, 0.0, 0.0, 0.0)
         for h, b, n, bn, e in cen_rows],
        "Hidro string, Bloque long, TipoEtapa string, CenNum long, CenNom string, CenTip string, "
        "CenBar long, BarNom string, CenQgen double, CenPgen double, CenEgen double, CenInyP double, "
        "CenInyE double, CenRen double, CenCVar double, CenCostOp double")
    empresas = spark.createDataFrame(
        [("HID.Alto", "H", "Andes", 100.0), ("Vapor ", "T", "Costa", 100.0)],
        "Central string, Tipo string, Empresa string, Participacion double")
    ordhid = spark.createDataFrame([("01/04/2019", 1, 7), ("01/04/2019", 2, 3)],
                                   "Fecha string, Sim long, Index long")
    empty_lin = spark.createDataFrame(
        [], "Hidro string, Bloque long, TipoEtapa string, LinNum long, LinNom string, BarA long, "
            "BarB long, LinFluP double, LinFluE double, LinPerP double, LinPerE double, "
            "LinPer2P double, LinPer2E double, LinITP string, LinITE string")
    empty_ser = spark.createDataFrame(
        [], "Hidro string, Bloque long, TipoEtapa string, SerNum long, SerNom string, SerBar long, "
            "BarNom string, SerQGen double, SerQVer double, SerPSom double, SerPSom2 double, "
            "SerPGen double, SerAflu double")
    empty_emb = spark.createDataFrame(
        [], "Hidro string, Bloque long, TipoEtapa string, EmbNum long, EmbNom string, EmbFac string, "
            "EmbVini double, EmbVfin double, EmbQgen double, EmbQver double, EmbQdef double, "
            "EmbPSom double, EmbPSom2 double, EmbAflu double")
    return {"bar": bar, "cen": cen, "lin": empty_lin, "ser": empty_ser, "emb": empty_emb,
            "etapas": etapas, "barras": barras, "empresas": empresas, "ordhid": ordhid}


LITERAL = {
    "barsl": (["Fecha", "Categoria", "Duracion", "Hidro", "BarNom", "CMg", "Demanda"], [
        (D(2019, 4, 1), "Dia", 10.0, "Sim 1", "norte", 50.0, 220.0),
        (D(2019, 4, 1), "Dia", 20.0, "Sim 1", "norte", 80.0, 300.0),
        (D(2019, 5, 1), "Noche", 0.0, "Sim 1", "norte", None, 0.0),
        (D(2019, 4, 1), "Dia", 10.0, "Sim  2", "sur", 15.0, 100.0),
        (D(2019, 4, 1), "Dia", 10.0, "MEDIA", "sur", 45.0, 60.0)]),
    "censl": (["Fecha", "Hidro", "Categoria", "Type", "Horas", "CenNom", "BarNom", "Despacho",
               "Produccion"], [
        (D(2019, 4, 1), "Sim 1", "Dia", "HID", 20.0, "HID.Alto", "norte", 5.0, 100.0),
        (D(2019, 4, 1), "Sim 1", "Dia", "HID", 20.0, "HID.Alto", "norte", 10.0, 200.0),
        (D(2019, 5, 1), "Sim 1", "Noche", "HID", 0.0, "HID.Alto", "norte", None, 0.0),
        (D(2019, 4, 1), "Sim 1", "Dia", "EOL", 10.0, "EOL.Faro", "isla", 0.5, 5.0),
        (D(2019, 4, 1), "Sim  2", "Dia", "Vapor", 10.0, "Vapor", "sur", 2.0, 20.0),
        (D(2019, 4, 1), "Sim  2", "Dia", "Vapor", 10.0, "Vapor", "sur", 3.0, 30.0),
        (D(2019, 4, 1), "MEDIA", "Dia", "Vapor", 10.0, "Vapor", "sur", 2.5, 25.0)]),
    "barcen": (["Fecha", "Hidro", "Categoria", "CenNom", "BarNom", "CMg", "Produccion", "ordhid"], [
        (D(2019, 4, 1), "Sim 1", "Dia", "HID.Alto", "norte", 50.0, 100.0, 7),
        (D(2019, 4, 1), "Sim 1", "Dia", "HID.Alto", "norte", 80.0, 100.0, 7),
        (D(2019, 4, 1), "Sim 1", "Dia", "HID.Alto", "norte", 50.0, 200.0, 7),
        (D(2019, 4, 1), "Sim 1", "Dia", "HID.Alto", "norte", 80.0, 200.0, 7),
        (D(2019, 5, 1), "Sim 1", "Noche", "HID.Alto", "norte", None, 0.0, None),
        (D(2019, 4, 1), "Sim  2", "Dia", "Vapor", "sur", 15.0, 20.0, None),
        (D(2019, 4, 1), "Sim  2", "Dia", "Vapor", "sur", 15.0, 30.0, None),
        (D(2019, 4, 1), "MEDIA", "Dia", "Vapor", "sur", 45.0, 25.0, None)]),
}

CORRECTED = {
    "barsl": (LITERAL["barsl"][0], [
        (D(2019, 4, 1), "Dia", 40.0, "Sim 1", "norte", 65.0, 520.0),
        (D(2019, 5, 1), "Noche", 0.0, "Sim 1", "norte", None, 0.0),
        (D(2019, 4, 1), "Dia", 10.0, "Sim 1", "isla", 55.0, 10.0),
        (D(2019, 4, 1), "Dia", 20.0, "Sim  2", "sur", 30.0, 100.0),
        (D(2019, 4, 1), "Dia", 10.0, "MEDIA", "sur", 45.0, 60.0)]),
    "censl": (LITERAL["censl"][0], [
        (D(2019, 4, 1), "Sim 1", "Dia", "HID", 40.0, "HID.Alto", "norte", 7.5, 300.0),
        (D(2019, 5, 1), "Sim 1", "Noche", "HID", 0.0, "HID.Alto", "norte", None, 0.0),
        (D(2019, 4, 1), "Sim 1", "Dia", "EOL", 10.0, "EOL.Faro", "isla", 0.5, 5.0),
        (D(2019, 4, 1), "Sim  2", "Dia", "Vapor", 20.0, "Vapor", "sur", 2.5, 50.0),
        (D(2019, 4, 1), "MEDIA", "Dia", "Vapor", 10.0, "Vapor", "sur", 2.5, 25.0)]),
    "barcen": (LITERAL["barcen"][0], [
        (D(2019, 4, 1), "Sim 1", "Dia", "HID.Alto", "norte", 65.0, 300.0, 7),
        (D(2019, 5, 1), "Sim 1", "Noche", "HID.Alto", "norte", None, 0.0, None),
        (D(2019, 4, 1), "Sim 1", "Dia", "EOL.Faro", "isla", 55.0, 5.0, 7),
        (D(2019, 4, 1), "Sim  2", "Dia", "Vapor", "sur", 30.0, 50.0, 3),
        (D(2019, 4, 1), "MEDIA", "Dia", "Vapor", "sur", 45.0, 25.0, None)]),
}


@pytest.mark.parametrize("semantics,expected", [("literal", LITERAL), ("corrected", CORRECTED)])
@pytest.mark.parametrize("mart", ["barsl", "censl", "barcen"])
def test_golden_marts(spark, semantics, expected, mart):
    tables = build_block_study(raw_study(spark), PROV, semantics)
    columns, rows = expected[mart]
    got = rows_of_spark(tables[mart].select(*columns))
    assert_same_rows(got, rows, columns)


def test_marts_carry_provenance(spark):
    tables = build_block_study(raw_study(spark), PROV, "literal")
    for mart in ("barsl", "censl", "barcen"):
        prov = {tuple(r) for r in tables[mart].select("User", "DateStudy", "NameStudy").collect()}
        assert prov == {("analyst", dt.date(2024, 1, 1), "golden")}


def test_literal_plant_price_overcounts_and_corrected_conserves(spark):
    lit = build_block_study(raw_study(spark), PROV, "literal")
    cor = build_block_study(raw_study(spark), PROV, "corrected")
    hid = "CenNom = 'HID.Alto' AND Fecha = DATE '2019-04-01'"
    assert lit["barcen"].where(hid).groupBy().sum("Produccion").first()[0] == 600.0
    assert cor["barcen"].where(hid).groupBy().sum("Produccion").first()[0] == 300.0


def test_owner_join_is_exact_in_literal_and_trimmed_in_corrected(spark):
    lit = build_block_study(raw_study(spark), PROV, "literal")["cen"]
    cor = build_block_study(raw_study(spark), PROV, "corrected")["cen"]
    owner = {r.CenNom: r.Empresa for r in lit.select("CenNom", "Empresa").distinct().collect()}
    assert owner == {"HID.Alto": "Andes", "Vapor": None, "EOL.Faro": None}
    owner = {r.CenNom: r.Empresa for r in cor.select("CenNom", "Empresa").distinct().collect()}
    assert owner == {"HID.Alto": "Andes", "Vapor": "Costa", "EOL.Faro": None}


@pytest.mark.parametrize("ansi,zone", [("false", "America/Santiago"), ("true", "Asia/Kolkata")])
def test_golden_marts_ignore_ansi_mode_and_zone(spark, ansi, zone):
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for semantics, expected in (("literal", LITERAL), ("corrected", CORRECTED)):
            tables = build_block_study(raw_study(spark), PROV, semantics)
            for mart in ("barsl", "censl", "barcen"):
                columns, rows = expected[mart]
                assert_same_rows(rows_of_spark(tables[mart].select(*columns)), rows, columns)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
