"""End-to-end study jobs: ingest, append, replace and rebuild.

A *block study* is nine raw tables: the five facts ``bar``, ``cen``,
``lin``, ``ser``, ``emb`` and the dimensions ``etapas``, ``barras``,
``empresas``, ``ordhid``.  A *timestamp study* is up to five raw facts.
Raw tables may come from padded CSV files
(:func:`dispatchlake.sources.study.read_study`) or from Parquet.

Writes are checked before they start: mode ``new`` fails, writing nothing,
when any target exists.  Nine Parquet writes are still not one transaction;
:func:`replace_study` is the restartable way to reload a study.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions.columns import scenario_number_trailing
from dispatchlake.operators import loaders, marts
from dispatchlake.operators.audit import stored_studies
from dispatchlake.session import Provenance, ensure_checkpoint_dir, listing_session
from dispatchlake.sinks import warehouse as wh
from dispatchlake.sources.warehouse import stored_block_bus, stored_calendar

BLOCK_INPUTS = ("bar", "cen", "lin", "ser", "emb", "etapas", "barras", "empresas", "ordhid")
BLOCK_TABLES = ("bar", "cen", "lin", "ser", "emb", "eta", "barsl", "censl", "barcen")
TS_TABLES = ("bar", "cen", "lin", "ser", "emb")
# Table writes of one load run as this many concurrent Spark jobs.
MAX_CONCURRENT_WRITES = 4


def block_targets(db: str) -> dict[str, str]:
    return {t: wh.table_name(db, "block", t) for t in BLOCK_TABLES}


def ts_targets(db: str, tables=TS_TABLES) -> dict[str, str]:
    return {t: wh.table_name(db, "timestamp", t) for t in tables}


def build_block_study(raw: Mapping[str, DataFrame], prov: Provenance,
                      semantics: str = "literal") -> dict[str, DataFrame]:
    """The nine cleaned tables of a block study, lazily.

    Literal marts are built from the enriched facts (buses with coordinates,
    plants with owners); corrected marts from the facts alone, so every bus
    row counts and owner rows never repeat a plant.
    """
    loaders.check_semantics(semantics)
    missing = [k for k in BLOCK_INPUTS if k not in raw]
    if missing:
        raise ValueError(f"block study lacks inputs: {', '.join(missing)}")
    locations = loaders.bus_location_scan(raw["barras"])
    owners = loaders.plant_owner_scan(raw["empresas"])
    ranks = loaders.scenario_rank_scan(raw["ordhid"])
    cal = loaders.calendar_scan(raw["etapas"], prov, semantics)
    bar = loaders.load_block_bus(raw["bar"], locations, prov, semantics)
    cen = loaders.load_block_plant(raw["cen"], owners, prov, semantics)
    if semantics == "literal":
        bus_in, plant_in = bar, cen
    else:
        bus_in = loaders.clean_block_fact(raw["bar"], schemas.BLOCK_BUS, prov, semantics)
        plant_in = loaders.clean_block_fact(raw["cen"], schemas.BLOCK_PLANT, prov, semantics)
    barsl = marts.bus_price_mart(bus_in, cal, semantics, prov)
    censl = marts.plant_dispatch_mart(plant_in, cal, semantics, prov)
    return {
        "bar": bar,
        "cen": cen,
        "lin": loaders.load_block_line(raw["lin"], prov, semantics),
        "ser": loaders.load_block_cascade(raw["ser"], prov, semantics),
        "emb": loaders.load_block_reservoir(raw["emb"], prov, semantics),
        "eta": cal,
        "barsl": barsl,
        "censl": censl,
        "barcen": marts.plant_price_mart(censl, barsl, ranks, semantics),
    }


def ingest_block_study(spark: SparkSession, raw: Mapping[str, DataFrame], db: str, study: str,
                       user: str | None = None, day: _dt.date | None = None, mode: str = "new",
                       semantics: str = "literal") -> dict[str, str]:
    """Load one block study into warehouse ``db``; returns the written table names.

    The database is created if missing; all nine targets are checked before
    the first write.  Provenance is resolved once, so the user and load day
    are identical in all nine tables.  The facts, the calendar and the two
    marts are written as concurrent jobs; the two marts are persisted while
    the plant price mart is derived from them, then released.
    """
    wh.check_mode(mode)
    prov = Provenance.resolve(spark, study, user, day)
    names = block_targets(db)
    wh.create_warehouse(spark, db)
    wh.check_targets(spark, names.values(), mode)
    _store_block_study(raw, prov, semantics, lambda df, key, rebalance: wh.write_table(
        df, names[key], schemas.BLOCK_TABLE_PARTITIONS[key], mode, rebalance))
    return names


def _store_block_study(raw: Mapping[str, DataFrame], prov: Provenance, semantics: str,
                       store: Callable[[DataFrame, str, bool], None]) -> None:
    """Hand the nine tables of a study to ``store``, as concurrent jobs, each with its key
    and whether its rows must be brought together by partition first."""
    tables = build_block_study(raw, prov, semantics)
    barsl = tables["barsl"].persist(StorageLevel.MEMORY_AND_DISK)
    censl = tables["censl"].persist(StorageLevel.MEMORY_AND_DISK)
    ranks = loaders.scenario_rank_scan(raw["ordhid"])
    tables["barcen"] = marts.plant_price_mart(censl, barsl, ranks, semantics, prov)
    tables["barsl"], tables["censl"] = barsl, censl
    # The marts start first; the plant price mart follows as soon as both are
    # written (and cached), while the facts and calendar are still being written.
    order = ["barsl", "censl", "bar", "cen", "lin", "ser", "emb", "eta"]

    def put(key: str) -> None:
        by = schemas.BLOCK_TABLE_PARTITIONS[key]
        # Facts lie as their raw rows do: cleaning them moves no row.
        rows = raw[key] if key in schemas.BLOCK_FACTS else tables[key]
        store(tables[key], key, by != "Hidro" or not wh.lies_together(rows, by))

    try:
        with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
            futures = {k: pool.submit(put, k) for k in order}
            if futures["barsl"].exception() is None and futures["censl"].exception() is None:
                futures["barcen"] = pool.submit(put, "barcen")
            errors = [f.exception() for f in futures.values()]
        for err in errors:
            if err is not None:
                raise err
    finally:
        barsl.unpersist()
        censl.unpersist()


def ingest_ts_study(spark: SparkSession, raw: Mapping[str, DataFrame], db: str,
                    mode: str = "new") -> dict[str, str]:
    """Load a timestamp study's facts into ``db``, partitioned by simulation."""
    wh.check_mode(mode)
    loaders_by_table = {"bar": loaders.load_ts_bus, "cen": loaders.load_ts_plant,
                        "lin": loaders.load_ts_line, "ser": loaders.load_ts_cascade,
                        "emb": loaders.load_ts_reservoir}
    present = [t for t in TS_TABLES if t in raw]
    names = wh.write_by_simulation(spark, {t: loaders_by_table[t](raw[t]) for t in present}, db,
                                   mode)
    return names


def study_row_counts(spark: SparkSession, names: Mapping[str, str],
                     study: str | None = None) -> DataFrame:
    """Rows held per table (for one study when ``study`` is given)."""
    parts, reader = [], listing_session(spark)
    for key, name in names.items():
        df = reader.table(wh.quote(name))
        if study is not None:
            df = df.where(F.col("NameStudy") == study)
        parts.append(df.groupBy().count().select(F.lit(key).alias("table"),
                                                 F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_by_study(spark: SparkSession, names: Mapping[str, str]) -> DataFrame:
    """Rows held per table and study."""
    reader = listing_session(spark)
    parts = [reader.table(wh.quote(name)).groupBy("NameStudy").count().select(
        F.lit(key).alias("table"), "NameStudy", F.col("count").alias("rows"))
        for key, name in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_bus_mart(spark: SparkSession, bar_path: str, eta_path: str, target: str,
                     semantics: str = "literal") -> DataFrame:
    """Recompute the bus mart from stored ``bar`` and ``eta`` folders and store
    it as ``target`` partitioned by hydrology, failing if it exists.

    Each study's bus rows meet only its own calendar: the calendar join uses
    the block and the provenance columns.
    """
    reader = listing_session(spark)
    bar = stored_block_bus(reader, bar_path)
    eta = stored_calendar(reader, eta_path)
    mart = marts.bus_price_mart(bar, eta, semantics)
    wh.check_targets(spark, [target], "new")
    wh.write_table(mart, target, "Hidro", "new")
    return reader.table(wh.quote(target)).select(*schemas.BUS_MART_COLUMNS)


def audit_stored_studies(spark: SparkSession, db: str) -> DataFrame:
    """Rows and number of loads of every study in the nine tables of ``db``; tables that
    are missing hold no rows."""
    ensure_checkpoint_dir(spark)
    none = spark.createDataFrame([], "NameStudy string")
    return stored_studies({k: spark.table(wh.quote(n)) if spark.catalog.tableExists(n) else none
                           for k, n in block_targets(db).items()})


def _stored_study_targets(spark: SparkSession, db: str) -> dict[str, str]:
    names = block_targets(db)
    wh.finish_swap(spark, names["eta"])
    missing = [n for n in names.values() if not spark.catalog.tableExists(n)]
    if missing:
        raise ValueError(f"cannot replace a study in missing tables: {', '.join(missing)}")
    return names


def replace_study(spark: SparkSession, raw: Mapping[str, DataFrame], db: str, study: str,
                  user: str | None = None, day: _dt.date | None = None,
                  semantics: str = "literal") -> None:
    """Reload ``study`` into the nine tables of ``db``, replacing its rows.

    Only the study's own folders are written, and those without new rows dropped;
    the calendar, which has none, is written anew and swapped.  Nothing is carried
    over from an earlier attempt: after a stop, the same call or one with corrected
    input leaves the rows of one uninterrupted run, whatever was appended meanwhile.
    """
    prov = Provenance.resolve(spark, study, user, day)
    names = _stored_study_targets(spark, db)

    def store(df: DataFrame, key: str, rebalance: bool) -> None:
        if part := schemas.BLOCK_TABLE_PARTITIONS[key]:
            wh.replace_rows(df, names[key], part, study, rebalance=rebalance)
        else:
            wh.replace_rows_unpartitioned(df, names[key], study)

    _store_block_study(raw, prov, semantics, store)


def rerun_hydrologies(spark: SparkSession, raw: Mapping[str, DataFrame], db: str, study: str,
                      user: str | None = None, day: _dt.date | None = None,
                      semantics: str = "literal") -> None:
    """Put the results of single hydrologies in place of what ``study`` holds of them.

    ``raw`` has the nine inputs with only those hydrologies in its facts.  They are known
    by their number, however their labels are spaced, so rows under another spelling are
    replaced too.  The five facts and the bus and plant marts change folder by folder;
    the plant price mart, stored by rank, is then derived again from the stored marts.
    Other hydrologies and studies stay as they are, and after a stop the same call
    leads to the same rows.
    """
    prov = Provenance.resolve(spark, study, user, day)
    names = _stored_study_targets(spark, db)
    fresh = build_block_study(raw, prov, semantics)
    labels = reduce(DataFrame.unionByName, (raw[k].select("Hidro").distinct() for k in schemas.BLOCK_FACTS))
    number = scenario_number_trailing("Hidro")
    numbers = [r[0] for r in labels.select(number).distinct().collect() if r[0] is not None]
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_WRITES) as pool:
        done = [pool.submit(wh.replace_rows, fresh[k], names[k], "Hidro", study, number.isin(numbers))
                for k in wh.BLOCK_BY_LABEL]
    for one in done:
        one.result()
    reader = listing_session(spark)
    censl, barsl = (reader.table(wh.quote(names[k])).where(F.col("NameStudy") == study)
                    for k in ("censl", "barsl"))
    ranks = loaders.scenario_rank_scan(raw["ordhid"])
    wh.replace_rows(marts.plant_price_mart(censl, barsl, ranks, semantics), names["barcen"], "ordhid", study)
    # Written by the reading session; the caller's may still know the old files.
    spark.catalog.refreshTable(names["barcen"])
