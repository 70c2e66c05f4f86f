"""Streaming jobs over the timestamp tables of a table folder.

The folder's ``ts_bar`` / ``ts_cen`` Parquet files are streamed as they
stand; targets and checkpoints go to new folders under the cluster's shared
``spark.checkpoint.dir``.  Each function drains the stream and returns what
the target holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlake import schemas
from dispatchlake.session import shared_dir
from dispatchlake.streaming import plant_income, ts_stream


def _source(spark: SparkSession, tables_dir: str, table, decl):
    # As a pattern, the path stands for a single file and for a folder of part files alike.
    return ts_stream.read_arriving(spark, f"{tables_dir}/{table}.parque[t]",
                                   ts_stream.raw_ts_schema(decl))


def stream_ts_bus_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-ts-bus")
    ts_stream.stream_ts_bus_load(spark, _source(spark, tables_dir, "ts_bar", schemas.TS_BUS),
                                 f"{root}/target", f"{root}/checkpoint")
    return ts_stream.read_ts_bus_target(spark, f"{root}/target")


def stream_dedupe_ts_plant(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-ts-plant")
    ts_stream.stream_dedupe_ts_plant(spark, _source(spark, tables_dir, "ts_cen", schemas.TS_PLANT),
                                     f"{root}/target", f"{root}/checkpoint")
    return ts_stream.read_ts_plant_target(spark, f"{root}/target")


def stream_hourly_system_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-hourly-load")
    ts_stream.stream_hourly_system_load(spark, _source(spark, tables_dir, "ts_bar", schemas.TS_BUS),
                                        f"{root}/partials", f"{root}/checkpoint")
    return ts_stream.hourly_system_load(spark, f"{root}/partials")


def stream_plant_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = shared_dir(spark, "stream-plant-income")
    plant_income.stream_plant_income(_source(spark, tables_dir, "ts_cen", schemas.TS_PLANT),
                                     _source(spark, tables_dir, "ts_bar", schemas.TS_BUS),
                                     f"{root}/target", f"{root}/checkpoint")
    return plant_income.read_plant_income(spark, f"{root}/target")
