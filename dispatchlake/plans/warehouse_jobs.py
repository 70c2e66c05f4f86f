"""Warehouse jobs over a folder of result tables stored as Parquet.

Each function loads the folder's tables as one study, writes a fresh
warehouse database under the cluster's shared ``spark.checkpoint.dir`` and
returns a DataFrame read back from what was stored, so the result reflects
the stored tables rather than the in-memory plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.operators.quality import ALL_TABLES, check_counts, failing_rows
from dispatchlake.plans import jobs
from dispatchlake.plans import over_tables as ot
from dispatchlake.session import shared_dir
from dispatchlake.sinks import warehouse as wh
from dispatchlake.sources import warehouse as stored

PROV = ot.TABLE_PROVENANCE


def block_study_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The nine raw block-study tables of a table folder."""
    names = {"bar": "blk_bar", "cen": "blk_cen", "lin": "blk_lin", "ser": "blk_ser",
             "emb": "blk_emb", "etapas": "etapas", "barras": "barras", "empresas": "empresas",
             "ordhid": "ordhid"}
    return {k: ot._t(spark, tables_dir, v) for k, v in names.items()}


@contextmanager
def by_hydrology(raw: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The same tables, the rows of each hydrology brought together once for all the
    studies that are loaded from them, and kept until then."""
    kept = {k: df.repartition("Hidro").persist() for k, df in raw.items() if "Hidro" in df.columns}
    try:
        yield raw | kept
    finally:
        for df in kept.values():
            df.unpersist()


def ts_study_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"bar": ot._t(spark, tables_dir, "ts_bar"), "cen": ot._t(spark, tables_dir, "ts_cen"),
            "emb": ot._t(spark, tables_dir, "ts_emb")}


def fresh_warehouse(spark: SparkSession) -> str:
    """A new database stored in a new folder under the shared checkpoint folder."""
    db = f"dispatch_{uuid.uuid4().hex[:10]}"
    wh.create_warehouse(spark, db, shared_dir(spark, "warehouse"))
    return db


def ingest_block_study(spark: SparkSession, tables_dir: str,
                       semantics: str = "literal") -> DataFrame:
    """Rows held per table after loading the folder as study ``base``."""
    db = fresh_warehouse(spark)
    names = jobs.ingest_block_study(spark, block_study_tables(spark, tables_dir), db, PROV.study,
                                    PROV.user, PROV.day, "new", semantics)
    return jobs.study_row_counts(spark, names, PROV.study)


def ingest_ts_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held per table after loading the folder's timestamp facts."""
    db = fresh_warehouse(spark)
    names = jobs.ingest_ts_study(spark, ts_study_tables(spark, tables_dir), db, "new")
    return jobs.study_row_counts(spark, names)


def two_studies(spark: SparkSession, raw: dict[str, DataFrame]) -> tuple[str, dict[str, str]]:
    """A warehouse into which the tables were loaded as ``base`` and then as ``alt``."""
    db = fresh_warehouse(spark)
    names = jobs.ingest_block_study(spark, raw, db, "base", PROV.user, PROV.day, "new")
    jobs.ingest_block_study(spark, raw, db, "alt", PROV.user, PROV.day, "append")
    return db, names


def append_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and study after loading ``base`` and appending ``alt``."""
    with by_hydrology(block_study_tables(spark, tables_dir)) as raw:
        _, names = two_studies(spark, raw)
    return jobs.rows_by_study(spark, names)


def replace_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and study after reloading ``alt`` over ``base`` + ``alt``."""
    with by_hydrology(block_study_tables(spark, tables_dir)) as raw:
        db, names = two_studies(spark, raw)
        jobs.replace_study(spark, raw, db, "alt", PROV.user, PROV.day)
    return jobs.rows_by_study(spark, names)


def load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct load days per written table when the day is left unset."""
    db = fresh_warehouse(spark)
    names = jobs.ingest_block_study(spark, block_study_tables(spark, tables_dir), db, PROV.study,
                                    PROV.user, None, "new")
    parts = [spark.table(wh.quote(n)).agg(F.countDistinct("DateStudy").alias("days"),
                                          F.max("DateStudy").alias("DateStudy"))
             .select(F.lit(k).alias("table"), "days", "DateStudy") for k, n in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_bus_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bus mart recomputed from the stored bus and calendar folders of a
    warehouse holding two studies, stored in a new table."""
    with by_hydrology(block_study_tables(spark, tables_dir)) as raw:
        _, names = two_studies(spark, raw)
    target_db = fresh_warehouse(spark)
    return jobs.rebuild_bus_mart(spark, wh.table_location(spark, names["bar"]),
                                 wh.table_location(spark, names["eta"]),
                                 wh.table_name(target_db, "block", "barsl"))


def _loaded_block(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    raw = block_study_tables(spark, tables_dir)
    return jobs.build_block_study(raw, PROV, "literal")


def write_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and hydrology partitions read back from the seven tables stored by label."""
    db = fresh_warehouse(spark)
    tables = _loaded_block(spark, tables_dir)
    names = wh.write_by_scenario(spark, {k: tables[k] for k in wh.BLOCK_BY_LABEL}, db)
    parts = [spark.table(wh.quote(names[k])).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("Hidro").alias("partitions"))
        .select(F.lit(k).alias("table"), "rows", "partitions") for k in wh.BLOCK_BY_LABEL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant price mart stored by hydrology rank and read back."""
    name = wh.write_by_rank(spark, ot.plant_price_mart(spark, tables_dir), fresh_warehouse(spark))
    return spark.table(wh.quote(name)).select(*schemas.PLANT_PRICE_COLUMNS)


def bus_price_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bus price mart stored by hydrology label and read back."""
    return write_single_mart(spark, tables_dir)


def plant_dispatch_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant dispatch mart stored by hydrology label and read back."""
    mart = ot.plant_dispatch_mart(spark, tables_dir)
    name = wh.write_by_scenario(spark, {"censl": mart}, fresh_warehouse(spark))["censl"]
    return spark.table(wh.quote(name)).select(*schemas.PLANT_MART_COLUMNS)


def plant_price_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant price mart stored by hydrology rank and read back."""
    return write_by_rank(spark, tables_dir)


def write_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar stored unpartitioned and read back."""
    name = wh.write_calendar(spark, ot.calendar(spark, tables_dir), fresh_warehouse(spark))
    return spark.table(wh.quote(name)).select(*schemas.CALENDAR_COLUMNS)


def write_single_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the bus mart stored by hydrology label and read back."""
    name = wh.write_single_mart(spark, ot.bus_price_mart(spark, tables_dir),
                                fresh_warehouse(spark))
    return spark.table(wh.quote(name)).select(*schemas.BUS_MART_COLUMNS)


def write_by_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and simulation partitions of the five stored timestamp facts, read back
    after they are stored in mode ``new`` and again after the same are appended."""
    db = fresh_warehouse(spark)
    load = {"bar": ot.load_ts_bus, "cen": ot.load_ts_plant, "lin": ot.load_ts_line,
            "ser": ot.load_ts_cascade, "emb": ot.load_ts_reservoir}
    frames = {k: f(spark, tables_dir) for k, f in load.items()}
    states = []
    for mode in wh.MODES:
        names = wh.write_by_simulation(spark, frames, db, mode)
        held = [spark.table(wh.quote(n)).agg(
            F.lit(k).alias("table"), F.lit(mode).alias("mode"), F.count("*").alias("rows"),
            F.countDistinct("Simul").alias("partitions")) for k, n in names.items()]
        # Counted now: the tables change with the next write.
        states += reduce(DataFrame.unionByName, held).collect()
    return spark.createDataFrame(states, "table string, mode string, rows bigint, partitions bigint")


def parquet_path_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded bus results written by hydrology label, read back by folder."""
    path = shared_dir(spark, "bus-by-label")
    bus = ot.block_bus(spark, tables_dir)
    bus.hint("rebalance", "Hidro").write.partitionBy("Hidro").parquet(path)
    return stored.stored_block_bus(spark, path)


def catalog_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded timestamp bus results stored in a catalog table, read by name."""
    db = fresh_warehouse(spark)
    wh.write_table(ot.load_ts_bus(spark, tables_dir), wh.table_name(db, "timestamp", "bar"),
                   "Simul", "new")
    return stored.catalog_table_scan(spark, db, "pcpbar").select(
        *[f.name for f in schemas.STORED_TS_BUS.fields])


def _ts_warehouse(spark: SparkSession, tables_dir: str, table: str) -> str:
    """A fresh warehouse holding one loaded timestamp-family table."""
    db = fresh_warehouse(spark)
    jobs.ingest_ts_study(spark, {table: ot._t(spark, tables_dir, f"ts_{table}")}, db, "new")
    return db


def query_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus name, simulation, hour and price of simulations 1 and 2."""
    return wh.query_bus(spark, _ts_warehouse(spark, tables_dir, "bar"), [1, 2, 2],
                        ["BarNom", "Simul", "Blo", "CMgBar"])


def query_plant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant name, simulation, day, power and capacity of simulations 1 and 2."""
    return wh.query_plant(spark, _ts_warehouse(spark, tables_dir, "cen"), [1, 2, 2],
                          ["CenNom", "Simul", "Eta", "CenPgen", "PotMax"])


def query_reservoir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservoir name, simulation and volumes of simulations 1 and 2."""
    return wh.query_reservoir(spark, _ts_warehouse(spark, tables_dir, "emb"), [1, 2, 2],
                              ["EmbNom", "Simul", "EmbVini", "EmbVfin"])


def query_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line name, simulation, hour and flow of simulations 1 and 2."""
    return wh.query_line(spark, _ts_warehouse(spark, tables_dir, "lin"), [1, 2, 2],
                         ["LinNom", "Simul", "Blo", "LinFlu"])


def query_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cascade element, simulation, hour and turbined flow of simulations 1 and 2."""
    return wh.query_cascade(spark, _ts_warehouse(spark, tables_dir, "ser"), [1, 2, 2],
                            ["SerNom", "Simul", "Blo", "SerQGen"])


def filter_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded timestamp plant rows of simulations 1 and 2."""
    return wh.filter_scenarios(ot.load_ts_plant(spark, tables_dir), [1, 1, 2])


def select_allowed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End volume, reservoir and simulation of every loaded reservoir row."""
    return wh.select_allowed_columns(ot.load_ts_reservoir(spark, tables_dir),
                                     ["EmbVfin", "EmbNum", "Simul"], schemas.ALLOWED_COLUMNS["emb"])


def validate_block_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows per table and check; the failing rows are stored in a
    quarantine table partitioned by table."""
    tables = {t: ot._t(spark, tables_dir, t) for t in ALL_TABLES}
    db = fresh_warehouse(spark)
    name = f"{db}.quarantine"
    wh.write_table(failing_rows(tables), name, "table", "new")
    return check_counts(spark.table(wh.quote(name)))
