"""Restartable study replacement, and the physical plans of key queries."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from dispatchlake.plans import jobs, over_tables
from dispatchlake.plans.warehouse_jobs import block_study_tables, by_hydrology
from dispatchlake.sinks import warehouse as wh

DAY = dt.date(2024, 1, 1)


def _state(spark, names):
    return sorted(tuple(r) for r in jobs.rows_by_study(spark, names).collect())


def _interrupt(monkeypatch, method, after):
    calls = {"n": 0}
    original = getattr(DataFrameWriter, method)

    def failing(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] > after:
            raise RuntimeError("stopped")
        return original(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, method, failing)


def _rows(spark, names, study):
    """Every row of a study, by table, counted."""
    return {k: Counter(spark.table(n).where(F.col("NameStudy") == study).toPandas().astype(str).agg("|".join, axis=1))
            for k, n in names.items()}


@pytest.fixture()
def two_studies(spark, sf0001):
    db = f"repl_{uuid.uuid4().hex[:8]}"
    raw = block_study_tables(spark, sf0001)
    # Rows of a second hydrology, made up from those of the first.
    for k in ("bar", "cen", "lin", "ser", "emb"):
        raw[k] = raw[k].unionByName(raw[k].withColumn("Hidro", F.lit("Sim  2 ")))
    names = jobs.ingest_block_study(spark, raw, db, "base", "u", DAY, "new")
    jobs.ingest_block_study(spark, raw, db, "it's", "u", DAY, "append")
    return db, names, raw


def _changed(raw, keep):
    """The facts of some hydrologies only, with other prices."""
    some = {k: v.where(keep) if "Hidro" in v.columns else v for k, v in raw.items()}
    return some | {"bar": some["bar"].withColumn("CMgBar", F.col("CMgBar") + 1)}


@pytest.mark.parametrize("method,after", [("parquet", 5), ("saveAsTable", 0)])
def test_replace_leaves_other_studies_alone(spark, two_studies, monkeypatch, method, after):
    """Stopped, then run again with corrected input after a third study arrived."""
    db, names, raw = two_studies
    some = _changed(raw, "trim(Hidro) <> 'Sim  2'")
    other = dt.date(2024, 2, 2)
    want = _rows(spark, jobs.ingest_block_study(spark, some, f"{db}_want", "it's", "v", other, "new"), "it's")
    base = _rows(spark, names, "base")
    _interrupt(monkeypatch, method, after)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.replace_study(spark, raw, db, "it's", "u", DAY)
    monkeypatch.undo()
    jobs.ingest_block_study(spark, raw, db, "third", "u", DAY, "append")
    third = _rows(spark, names, "third")
    jobs.replace_study(spark, some, db, "it's", "v", other)
    assert _rows(spark, names, "base") == base and _rows(spark, names, "third") == third
    assert _rows(spark, names, "it's") == want


def test_a_stopped_swap_of_the_calendar_is_finished(spark, two_studies):
    db, names, raw = two_studies
    before = _state(spark, names)
    spark.sql(f"ALTER TABLE {names['eta']} RENAME TO {names['eta']}_before")
    jobs.replace_study(spark, raw, db, "base", "u", DAY)
    assert _state(spark, names) == before
    assert not [t for t in spark.catalog.listTables(db) if t.name not in {n.split(".")[1] for n in names.values()}]


def test_rerun_replaces_single_hydrologies(spark, two_studies, monkeypatch):
    db, names, raw = two_studies
    rerun = {k: v.withColumn("Hidro", F.lit("Sim2")) if "Hidro" in v.columns else v
             for k, v in _changed(raw, "trim(Hidro) = 'Sim  2' AND Bloque > 1").items()}
    rest = {k: v.where("trim(Hidro) <> 'Sim  2'") if "Hidro" in v.columns else v for k, v in raw.items()}
    both = {k: v.unionByName(rerun[k]) if "Hidro" in v.columns else v for k, v in rest.items()}
    want = _rows(spark, jobs.ingest_block_study(spark, both, f"{db}_want", "base", "u", DAY, "new"), "base")
    other = _rows(spark, names, "it's")
    _interrupt(monkeypatch, "parquet", 3)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.rerun_hydrologies(spark, rerun, db, "base", "u", DAY)
    monkeypatch.undo()
    for _ in range(2):
        jobs.rerun_hydrologies(spark, rerun, db, "base", "u", DAY)
        assert _rows(spark, names, "base") == want and _rows(spark, names, "it's") == other


def test_partitions_are_registered_many_at_a_time(spark, monkeypatch):
    """Replacing a study changes its partitions with few statements, however many it has."""
    db = f"many_{uuid.uuid4().hex[:8]}"
    wh.create_warehouse(spark, db)
    rows = spark.range(40).select(F.lit(1.5).alias("x"), F.concat(F.lit("it's "), "id").alias("Hidro"),
                                  F.lit("s").alias("NameStudy"))
    wh.write_table(rows.where("x > 1 AND Hidro < 'it''s 3'"), f"{db}.t", "Hidro", "new")
    said, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: said.append(text) or sql(self, text, *a, **k))
    wh.replace_rows(rows.where("Hidro > 'it''s 2'"), f"{db}.t", "Hidro", "s")
    assert sum(text.startswith("ALTER TABLE") for text in said) == 2
    assert {r.Hidro for r in spark.table(f"{db}.t").collect()} == {
        f"it's {i}" for i in range(40) if f"it's {i}" > "it's 2"}


def test_rows_that_lie_together_are_stored_in_place(spark, sf001):
    """Loading from tables brought together once shuffles no fact again."""
    with by_hydrology(block_study_tables(spark, sf001)) as raw:
        tables = jobs.build_block_study(raw, over_tables.TABLE_PROVENANCE)
        assert all(wh.lies_together(tables[k], "Hidro") for k in wh.BLOCK_BY_LABEL)
        assert _plan(tables["censl"]).split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 0
    spread = spark.range(0, 400, 1, 8).select((F.col("id") % 40).alias("Hidro"))
    assert not wh.lies_together(spread, "Hidro")


def test_folders_are_not_listed_in_a_task_each(spark):
    """Storing, replacing and reading a study takes few tasks, however many partitions it has."""
    db = f"listed_{uuid.uuid4().hex[:8]}"
    wh.create_warehouse(spark, db)
    rows = spark.range(60).select("id", F.concat(F.lit("Sim "), "id").alias("Hidro"), F.lit("s").alias("NameStudy"))
    spark.sparkContext.setJobGroup(db, "stored study")
    try:
        wh.write_table(rows, f"{db}.t", "Hidro", "new")
        wh.replace_rows(rows.where("id > 9"), f"{db}.t", "Hidro", "s")
        assert [r["rows"] for r in jobs.rows_by_study(spark, {"t": f"{db}.t"}).collect()] == [50]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(i) for job in status.getJobIdsForGroup(db) for i in status.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 40


def test_a_table_that_could_not_be_written_is_not_left_behind(spark):
    db = f"failed_{uuid.uuid4().hex[:8]}"
    wh.create_warehouse(spark, db)
    bad = spark.range(3).select(F.raise_error(F.lit("unreadable")).cast("string").alias("x"), F.lit("a").alias("Hidro"))
    with pytest.raises(Exception, match="unreadable"):
        wh.write_table(bad, f"{db}.t", "Hidro", "new")
    wh.write_table(spark.range(3).select("id", F.lit("a").alias("Hidro")), f"{db}.t", "Hidro", "new")
    assert spark.table(f"{db}.t").count() == 3


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scenario_query_reads_only_listed_partitions(spark, sf0001):
    db = f"prune_{uuid.uuid4().hex[:8]}"
    jobs.ingest_ts_study(spark, {"bar": over_tables._t(spark, sf0001, "ts_bar")}, db, "new")
    df = wh.query_bus(spark, db, [1, 2, 2], ["BarNom", "Simul"])
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    line = next(x for x in text.splitlines() if x.startswith("PartitionFilters:"))
    assert "Simul" in line and "IN (1,2)" in line


def test_marts_stay_in_the_jvm_and_broadcast_dimensions(spark, sf0001):
    df = over_tables.plant_price_mart_corrected(spark, sf0001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = over_tables.bus_price_mart(spark, sf0001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<Hidro:string,Bloque:bigint,BarNom:string,CMgBar:double,DemBarE:double>" in text


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line
               or "Exchange rangepartitioning" in line or "Exchange RoundRobin" in line)


@pytest.mark.parametrize("name,most", [
    ("bus_price_mart", 1), ("bus_price_mart_corrected", 1), ("plant_dispatch_mart", 1),
    ("plant_dispatch_mart_corrected", 1), ("load_block_plant", 0), ("load_ts_bus", 0),
    ("system_cost_by_scenario", 1), ("plant_price_mart", 4), ("plant_price_mart_corrected", 4),
])
def test_shuffle_budget(spark, sf0001, name, most):
    """Facts meet dimensions by broadcast; each mart shuffles once; the price
    join adds one shuffle per mart side at most."""
    assert _shuffles(getattr(over_tables, name)(spark, sf0001)) <= most


def test_rebuild_pairs_each_study_with_its_own_calendar(spark, sf0001):
    db = f"rebuild_{uuid.uuid4().hex[:8]}"
    raw = block_study_tables(spark, sf0001)
    names = jobs.ingest_block_study(spark, raw, db, "base", "u", DAY, "new")
    longer = dict(raw)
    longer["etapas"] = raw["etapas"].withColumn("Duracion", F.col("Duracion") * 2)
    jobs.ingest_block_study(spark, longer, db, "alt", "u", DAY, "append")
    target = f"{db}_out.plpbarsl"
    wh.create_warehouse(spark, f"{db}_out")
    rebuilt = jobs.rebuild_bus_mart(spark, wh.table_location(spark, names["bar"]),
                                    wh.table_location(spark, names["eta"]), target)
    per_study = {r.NameStudy: (r.n, r.h) for r in rebuilt.groupBy("NameStudy").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Duracion").alias("h")).collect()}
    stored = {r.NameStudy: r.n for r in spark.table(names["barsl"]).groupBy("NameStudy").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert per_study["base"][0] == stored["base"] and per_study["alt"][0] == stored["alt"]
    assert abs(per_study["alt"][1] - 2 * per_study["base"][1]) < 1e-6
