"""Reports over a few made-up rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dispatchlake.operators import reports

APRIL = dt.date(2019, 4, 1)


@pytest.fixture(scope="module")
def etapas(spark):
    return spark.createDataFrame(
        [(1, 10.0, "01/04/2019", "Alta"), (2, 30.0, " 1/4/2019", "Baja")],
        "Bloque long, Duracion double, Fecha string, Categoria string")


def test_energy_is_split_by_share_and_unowned_plants_keep_theirs(spark, etapas):
    plants = spark.createDataFrame(
        [("Sim 1", 1, "Alto ", 100.0), ("Sim 1", 2, "Alto", 60.0), ("Sim 1", 1, "Faro", 7.0),
         ("Sim 1", 9, "Faro", 1000.0)],
        "Hidro string, Bloque long, CenNom string, CenEgen double")
    owners = spark.createDataFrame(
        [("Alto", "Andes", 75.0), ("Alto ", "Costa", 25.0)],
        "Central string, Empresa string, Participacion double")
    rows = reports.owner_production(plants, owners, etapas).collect()
    assert {(r.Empresa, r.Fecha, r.Sim): r.Produccion for r in rows} == {
        ("Andes", APRIL, 1): 120.0, ("Costa", APRIL, 1): 40.0, (None, APRIL, 1): 7.0}


def test_prices_are_ranked_by_hours_and_ties_by_name(spark, etapas):
    # North: (10 * 80 + 30 * 40) / 40 = 50; the plain mean of 60 would put it first.
    bus = spark.createDataFrame(
        [("Sim 1", 1, "norte ", 80.0), ("Sim 1", 2, "NORTE", 40.0), ("Sim 1", 1, "sur", 55.0),
         ("Sim 1", 2, "este", 55.0), ("Sim 1", 2, "oeste", None), ("Sim 1", 1, "valle", 1.0)],
        "Hidro string, Bloque long, BarNom string, CMgBar double")
    rows = reports.top_price_buses(bus, etapas).orderBy("rank").collect()
    assert [(r["rank"], r.BarNom, r.CMg) for r in rows] == [
        (1, "este", 55.0), (2, "sur", 55.0), (3, "norte", 50.0)]


def test_only_jumps_between_neighbouring_blocks_are_reported(spark):
    reservoirs = spark.createDataFrame(
        [("Sim 1", 1, 5, 10.0, 12.0), ("Sim 1", 2, 5, 12.0, 15.0), ("Sim 1", 3, 5, 14.0, 9.0),
         ("Sim 1", 3, 5, 14.0, 9.0), ("Sim 1", 5, 5, 1.0, 1.0), ("Sim 2", 2, 5, 99.0, None)],
        "Hidro string, Bloque long, EmbNum long, EmbVini double, EmbVfin double")
    rows = reports.reservoir_volume_continuity(reservoirs).collect()
    assert [tuple(r) for r in rows] == [(1, 5, 3, 15.0, 14.0, -1.0)]


def test_prices_are_averaged_by_the_rank_of_their_hydrology(spark):
    may = dt.date(2019, 5, 1)
    mart = spark.createDataFrame(
        [(APRIL, "Sim 1", 10.0), (APRIL, "Sim 1", 30.0), (APRIL, "Sim 2", 70.0), (may, "Sim 1", 5.0)],
        "Fecha date, Hidro string, CMg double")
    ranks = spark.createDataFrame([(APRIL, 1, 2), (APRIL, 2, 1)], "Fecha date, Sim long, Index long")
    rows = reports.price_by_hydrology_rank(mart, ranks).collect()
    assert {tuple(r) for r in rows} == {(APRIL, 2, 20.0, 2), (APRIL, 1, 70.0, 1)}
