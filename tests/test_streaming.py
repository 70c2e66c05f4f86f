"""Streaming jobs: rows arrive in several files and the job is restarted."""

from __future__ import annotations

import os
import uuid

from dispatchlake import schemas
from dispatchlake.plans import over_tables, streaming_jobs
from dispatchlake.streaming import ts_stream
from tests.helpers import assert_same_rows, rows_of_spark


def _arrive(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_bus_stream_restart_loses_and_repeats_nothing(spark, scratch, sf0001):
    root = os.path.join(scratch, f"bus-stream-{uuid.uuid4().hex[:6]}")
    inbox, target, ck = f"{root}/inbox", f"{root}/target", f"{root}/ck"
    raw = over_tables._t(spark, sf0001, "ts_bar")
    first, second = raw.where("Simul = 1 AND Eta <= 3"), raw.where("NOT (Simul = 1 AND Eta <= 3)")
    _arrive(first, inbox, "a")
    schema = ts_stream.raw_ts_schema(schemas.TS_BUS)
    ts_stream.stream_ts_bus_load(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    ts_stream.stream_ts_bus_load(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    _arrive(second, inbox, "b")
    ts_stream.stream_ts_bus_load(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    got = rows_of_spark(ts_stream.read_ts_bus_target(spark, target))
    want = rows_of_spark(over_tables.load_ts_bus(spark, sf0001))
    assert_same_rows(got, want)


def test_dedupe_stream_drops_late_repeats_across_restarts(spark, scratch, sf0001):
    root = os.path.join(scratch, f"plant-stream-{uuid.uuid4().hex[:6]}")
    inbox, target, ck = f"{root}/inbox", f"{root}/target", f"{root}/ck"
    raw = over_tables._t(spark, sf0001, "ts_cen")
    _arrive(raw, inbox, "a")
    schema = ts_stream.raw_ts_schema(schemas.TS_PLANT)
    ts_stream.stream_dedupe_ts_plant(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    _arrive(raw.limit(50), inbox, "b")
    ts_stream.stream_dedupe_ts_plant(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    got = rows_of_spark(ts_stream.read_ts_plant_target(spark, target))
    want = rows_of_spark(over_tables.load_ts_plant(spark, sf0001).distinct())
    assert_same_rows(got, want)


def test_hourly_load_counts_late_rows_once(spark, scratch, sf0001):
    root = os.path.join(scratch, f"hourly-{uuid.uuid4().hex[:6]}")
    inbox, target, ck = f"{root}/inbox", f"{root}/partials", f"{root}/ck"
    raw = over_tables._t(spark, sf0001, "ts_bar")
    _arrive(raw.where("Blo % 2 = 0"), inbox, "a")
    schema = ts_stream.raw_ts_schema(schemas.TS_BUS)
    ts_stream.stream_hourly_system_load(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    _arrive(raw.where("NOT (Blo % 2 = 0) OR Blo IS NULL"), inbox, "b")
    ts_stream.stream_hourly_system_load(spark, ts_stream.read_arriving(spark, inbox + "/*", schema), target, ck)
    got = rows_of_spark(ts_stream.hourly_system_load(spark, target))
    from pyspark.sql import functions as F
    bus = over_tables.load_ts_bus(spark, sf0001).where(F.col("Date").isNotNull())
    want = rows_of_spark(bus.groupBy("Simul", "Date").agg(
        F.sum("DemBar"), F.avg("CMgBar"), F.count(F.lit(1))))
    assert_same_rows(got, want)


def test_streams_read_tables_stored_as_folders(spark, scratch, sf0001):
    folder = os.path.join(scratch, f"parts-{uuid.uuid4().hex[:6]}")
    for name in ("ts_bar", "ts_cen"):
        over_tables._t(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streaming_jobs.stream_ts_bus_load, streaming_jobs.stream_dedupe_ts_plant,
                streaming_jobs.stream_hourly_system_load):
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_spark(job(spark, sf0001)))
