"""Padded CSV result files read back through the study reader.

The files are written by the test with made-up values: headers in shuffled
order with a leading '#' and trailing blanks, fields padded with blanks,
empty fields for nulls and bad numeric text.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from dispatchlake.plans import jobs
from dispatchlake.session import Provenance
from dispatchlake.sources.study import read_study

BAR = """ CMgBar,#Hidro , Bloque,BarNom ,TipoEtapa, BarNum, DemBarP, DemBarE, PerBarP, PerBarE, BarRetP,BarRetE 
 40, Sim 1, 1, NORTE  , Mensual, 1, 1, 100, 0, 0, 0, 0
 ****, Sim 1, 2, Norte , Mensual, 1.0, 1, 120, 0, 0, 0, 0
 1.5E+01, Sim 2, 3.7, Sur, Mensual, 2, , 50, 0, 0, 0, 0
"""

PCP_BAR = """Simul, Eta, Blo, Date, BarNum, BarNom, CMgBar, DemBar, PerBar, Extra
 1, 1, 1, 2019-01-01 02:00:00 , 1, Norte  , 10, 5, 0.1, x
 2, 1, 2, 2019-01-01 03:00:00.5, 2, Sur, ****, 6, 0.2, y
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_block_csv_binds_by_name(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:6]}")
    _write(folder, "plpbar.csv", BAR)
    raw = read_study(spark, folder, "block", tables=("bar",))["bar"]
    rows = sorted(tuple(r) for r in raw.collect())
    assert rows == sorted([
        ("Sim 1", 1, "Mensual", 1, "NORTE  ", 40.0, 1.0, 100.0, 0.0, 0.0, 0.0, 0.0),
        ("Sim 1", 2, "Mensual", 1, "Norte ", None, 1.0, 120.0, 0.0, 0.0, 0.0, 0.0),
        ("Sim 2", 3, "Mensual", 2, "Sur", 15.0, None, 50.0, 0.0, 0.0, 0.0, 0.0),
    ])


def test_line_breaks_within_quotes_stay_in_their_field(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:6]}")
    _write(folder, "plpbar.csv", BAR.replace(" NORTE  ", '" x\ny\r\n\\"z"').replace(" Sur", '"a, b"'))
    raw = read_study(spark, folder, "block", tables=("bar",))["bar"]
    assert sorted(r.BarNom for r in raw.collect()) == ["Norte ", "a, b", 'x\ny\r\n"z']


def test_timestamp_csv_keeps_extra_columns_and_loads(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:6]}")
    _write(folder, "pcpbar.csv", PCP_BAR)
    raw = read_study(spark, folder, "timestamp", tables=("bar",))
    assert raw["bar"].columns[-1] == "Extra"
    db = f"csvts_{uuid.uuid4().hex[:6]}"
    names = jobs.ingest_ts_study(spark, raw, db, "new")
    got = sorted(tuple(r) for r in spark.table(names["bar"]).select(
        "Simul", "Date", "BarNom", "CMgBar", "Extra").collect())
    assert got == [(1, dt.datetime(2018, 12, 31, 22), "Norte", 10.0, "x"),
                   (2, dt.datetime(2018, 12, 31, 23), "Sur", None, "y")]


def test_block_study_from_csv_matches_parquet_load(spark, scratch, sf0001):
    from pyspark.sql import functions as F

    from dispatchlake.plans.warehouse_jobs import block_study_tables
    folder = os.path.join(scratch, f"csvstudy-{uuid.uuid4().hex[:6]}")
    files = {"bar": "plpbar.csv", "cen": "plpcen.csv", "lin": "plplin.csv", "ser": "plpser.csv",
             "emb": "plpemb.csv", "etapas": "etapas.csv", "barras": "barras.csv",
             "empresas": "Empresas.csv", "ordhid": "ordhid.csv"}
    parquet = block_study_tables(spark, sf0001)
    for key, name in files.items():
        df = parquet[key]
        cols = list(reversed(df.columns))
        padded = df.select(*[F.when(F.col(c).isNull(), None).otherwise(
            F.concat(F.lit(" "), F.col(c).cast("string"))).alias(c) for c in cols])
        (padded.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, name)))
    prov = Provenance("analyst", dt.date(2024, 1, 1), "csv")
    from_csv = jobs.build_block_study(read_study(spark, folder, "block"), prov)
    from_parquet = jobs.build_block_study(parquet, prov)
    for key in ("bar", "cen", "lin", "ser", "emb", "eta", "barsl", "censl", "barcen"):
        assert from_csv[key].count() == from_parquet[key].count(), key
