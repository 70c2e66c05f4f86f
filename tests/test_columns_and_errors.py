"""Column rules on dirty values, error cases and write modes.

The dirty values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dispatchlake.functions import columns as C
from dispatchlake.operators.conform import (MissingColumnError, clean_header, coerce_types,
                                            normalize_headers, project_contract)
from dispatchlake.plans import jobs, over_tables
from dispatchlake.session import Provenance
from dispatchlake.sinks import warehouse as wh
from dispatchlake.sources.csv import read_padded_csv
from dispatchlake.sources.study import read_study


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_number_text(spark):
    df = one_column(spark, [" 3 ", "3.0", "3.7", "1.5E+01", "****", "", None, "-2.5", "NaN"])
    got = [tuple(r) for r in df.select(C.parse_number("v"), C.truncate_to_long(C.parse_number("v"))).collect()]
    assert got == [(3.0, 3), (3.0, 3), (3.7, 3), (15.0, 15), (None, None), (None, None),
                   (None, None), (-2.5, -2), (None, None)]


def test_shift_timestamp_is_zone_free(spark):
    df = one_column(spark, ["2019-01-01 02:00:00", "2019-01-01 02:00:00.5", " 2019-03-10 02:30:00 ",
                            "****", None, "2019-02-30 01:00:00", "2019-01-01"])
    for zone in ("UTC", "America/Santiago", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(C.shift_timestamp("v")).collect()]
        assert got == [dt.datetime(2018, 12, 31, 22), dt.datetime(2018, 12, 31, 22),
                       dt.datetime(2019, 3, 9, 22, 30), None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_first_dates(spark):
    df = one_column(spark, ["01/04/2019", "1/4/2019", " 01/04/2019 ", "31/02/2019", "x", None])
    got = [r[0] for r in df.select(C.parse_day_first_date("v")).collect()]
    assert got == [dt.date(2019, 4, 1)] * 3 + [None, None, None]


def test_labels_and_names(spark):
    df = one_column(spark, ["Sim 10", "Sim  1", "Sim100", "MEDIA", "Sim 10  "])
    got = [tuple(r) for r in df.select(C.scenario_number_literal("v"), C.scenario_number_trailing("v")).collect()]
    assert got == [(10, 10), (None, 1), (None, 100), (None, None), (10, 10)]
    names = one_column(spark, ["A.B.C", "NoDot", ".lead", "\tTab ", " ÑANDÚ 66 "])
    got = [tuple(r) for r in names.select(C.plant_type("v"), C.trim_spaces("v"), C.bus_key("v")).collect()]
    assert got == [("A", "A.B.C", "a.b.c"), ("NoDot", "NoDot", "nodot"), ("", ".lead", ".lead"),
                   ("\tTab ", "\tTab", "\ttab"), (" ÑANDÚ 66 ", "ÑANDÚ 66", "ñandú 66")]


def test_headers_normalise_idempotently(spark):
    assert [clean_header(c) for c in ["#Bloque", " Nombre", "Categoria ", " # Fecha "]] == [
        "Bloque", "Nombre", "Categoria", "Fecha"]
    df = spark.createDataFrame([(1, "a")], "`#Bloque` long, ` Nombre ` string")
    once = normalize_headers(df)
    assert once.columns == ["Bloque", "Nombre"] and normalize_headers(once).columns == once.columns


def test_coerce_and_project(spark):
    df = spark.createDataFrame([(" 3 ", "1.5E+01", "x")], "a string, b string, c string")
    row = coerce_types(df, {"a": "bigint", "b": "double"}).first()
    assert tuple(row) == (3, 15.0, "x")
    with pytest.raises(MissingColumnError, match="missing"):
        project_contract(df, ["a", ("zz", "Z")], source="t")


def test_allowed_columns_and_scenarios(spark, sf0001):
    emb = over_tables.load_ts_reservoir(spark, sf0001)
    allowed = ("Simul", "EmbVfin", "EmbNum")
    with pytest.raises(ValueError, match="allowed columns"):
        wh.select_allowed_columns(emb, ["embvfin"], allowed)
    with pytest.raises(ValueError, match="allowed columns"):
        wh.select_allowed_columns(emb, [], allowed)
    n1 = emb.where("Simul = 1").count()
    assert wh.filter_scenarios(emb, [1, 1]).count() == n1
    assert wh.filter_scenarios(emb, []).count() == 0
    assert wh.filter_scenarios(emb, [999]).count() == 0


def _study_raw(spark, d):
    from dispatchlake.plans.warehouse_jobs import block_study_tables
    return block_study_tables(spark, d)


def test_modes(spark, sf0001):
    db = f"modes_{uuid.uuid4().hex[:8]}"
    raw = _study_raw(spark, sf0001)
    with pytest.raises(ValueError):
        jobs.ingest_block_study(spark, raw, db, "base", "u", dt.date(2024, 1, 1), mode="replace")
    names = jobs.ingest_block_study(spark, raw, db, "base", "u", dt.date(2024, 1, 1), "new")
    counts = {r.table: r.rows for r in jobs.study_row_counts(spark, names).collect()}
    with pytest.raises(wh.TargetExistsError):
        jobs.ingest_block_study(spark, raw, db, "again", "u", dt.date(2024, 1, 1), "new")
    after = {r.table: r.rows for r in jobs.study_row_counts(spark, names).collect()}
    assert after == counts
    jobs.ingest_block_study(spark, raw, db, "base", "u", dt.date(2024, 1, 1), "append")
    doubled = {r.table: r.rows for r in jobs.study_row_counts(spark, names).collect()}
    assert doubled == {k: 2 * v for k, v in counts.items()}


def test_null_rank_round_trip(spark, sf0001):
    db = f"rank_{uuid.uuid4().hex[:8]}"
    wh.create_warehouse(spark, db)
    mart = over_tables.plant_price_mart(spark, sf0001)
    wh.write_table(mart, f"{db}.plpbarcen", "ordhid", "new")
    back = spark.table(f"{db}.plpbarcen")
    assert back.where(F.col("ordhid").isNull()).count() == mart.where(F.col("ordhid").isNull()).count()
    assert back.count() == mart.count()


def test_partition_labels_keep_their_text(spark, scratch):
    df = spark.createDataFrame([("01", 1), ("Sim 1  ", 2), ("Sim  1", 3)], "Hidro string, v long")
    path = os.path.join(scratch, f"labels-{uuid.uuid4().hex[:6]}")
    df.write.partitionBy("Hidro").parquet(path)
    back = spark.read.schema("v long, Hidro string").parquet(path)
    assert sorted(tuple(r) for r in back.select("Hidro", "v").collect()) == sorted(
        [("01", 1), ("Sim 1  ", 2), ("Sim  1", 3)])


def test_csv_missing_file_and_column(spark, scratch, sf0001):
    folder = os.path.join(scratch, f"study-{uuid.uuid4().hex[:6]}")
    bar = over_tables._t(spark, sf0001, "blk_bar").drop("CMgBar")
    bar.write.option("header", True).csv(os.path.join(folder, "plpbar.csv"))
    from dispatchlake import schemas
    with pytest.raises(MissingColumnError, match="plpbar.csv.*CMgBar"):
        read_padded_csv(spark, os.path.join(folder, "plpbar.csv"), schemas.BLOCK_BUS.input_schema)
    with pytest.raises(FileNotFoundError, match="plpcen.csv"):
        read_study(spark, folder, "block", tables=("cen",))


def test_load_day_defaults_to_today(spark):
    prov = Provenance.resolve(spark, "s")
    assert prov.day == dt.datetime.now(dt.timezone.utc).date() or abs(
        (prov.day - dt.date.today()).days) <= 1
    assert prov.user


def test_headers_bind_whatever_their_case_and_dots(spark):
    from dispatchlake.operators.loaders import scenario_rank_scan
    old = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        raw = spark.createDataFrame([(" 1/4/2019", 2, 5)], "FECHA string, sim long, `index` long")
        assert [tuple(r) for r in scenario_rank_scan(raw).collect()] == [(dt.date(2019, 4, 1), 2, 5)]
    finally:
        spark.conf.set("spark.sql.caseSensitive", old)
    dotted = spark.createDataFrame([(" 2.5 ", "x")], "`a.b` string, `c d` string")
    assert tuple(coerce_types(dotted, {"a.b": "double"}).first()) == (2.5, "x")


def test_named_writers_check_their_targets(spark, sf0001):
    db = f"writers_{uuid.uuid4().hex[:8]}"
    mart = over_tables.bus_price_mart(spark, sf0001)
    name = wh.write_single_mart(spark, mart, db)
    assert spark.table(name).count() == mart.count()
    with pytest.raises(wh.TargetExistsError):
        wh.write_single_mart(spark, mart, db)
    with pytest.raises(ValueError, match="hydrology label"):
        wh.write_by_scenario(spark, {"eta": over_tables.calendar(spark, sf0001)}, db)
    with pytest.raises(ValueError, match="timestamp-family"):
        wh.write_by_simulation(spark, {"barsl": mart}, db)
    calendar = over_tables.calendar(spark, sf0001)
    cal = wh.write_calendar(spark, calendar, db)
    assert spark.table(cal).count() == calendar.count()
