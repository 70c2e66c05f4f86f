"""Structured Streaming jobs over arriving timestamp-family result files.

Each job reads Parquet (or any file format Spark streams) from a folder as
files arrive, cleans rows exactly as the batch loaders do, and writes with a
checkpoint folder, so a stopped job resumes where it left off: the file
source's offsets and the file sink's commit log guarantee every row is
written once, however often the job is restarted.

``run`` drains what has arrived (``availableNow``) and returns; a service
would start the same query with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlake import schemas
from dispatchlake.operators import loaders
from dispatchlake.sinks.warehouse import read_stored_path


def read_arriving(spark: SparkSession, folder: str, schema: T.StructType,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files arriving in ``folder`` (which may be a pattern),
    read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def raw_ts_schema(decl: schemas.FactDecl) -> T.StructType:
    """Schema of a raw timestamp-family file as stored in Parquet."""
    return decl.input_schema


def drain(query) -> None:
    """Wait until a query has taken in what has arrived; its failure is raised."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def stream_ts_bus_load(spark: SparkSession, source: DataFrame, target: str,
                       checkpoint: str) -> None:
    """Append cleaned bus rows to Parquet folder ``target``, partitioned by
    simulation.  Repeats and late rows are kept."""
    cleaned = loaders.load_ts_bus(source)
    query = (cleaned.writeStream.format("parquet").partitionBy("Simul")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(target))
    drain(query)


def read_ts_bus_target(spark: SparkSession, target: str) -> DataFrame:
    """The rows a bus stream has committed to ``target``, in declared order."""
    return read_stored_path(spark, target, schemas.STORED_TS_BUS, schemas.TS_BUS.order)


def stream_dedupe_ts_plant(spark: SparkSession, source: DataFrame, target: str,
                           checkpoint: str) -> None:
    """Append cleaned plant rows to ``target``, dropping rows identical in
    every column to an earlier row, however late they arrive.

    The de-duplication state holds one 256-bit digest per distinct row (not
    the row), keyed so that null and value never collide; it lives in the
    checkpoint and survives restarts.  It grows with the number of distinct
    rows: a bound on lateness would drop new rows that arrive late.
    """
    cleaned = loaders.load_ts_plant(source)
    # Adding 0.0 folds -0.0 into 0.0, as equality of doubles does.
    fields = [(F.col(f.name) + F.lit(0.0)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
              else F.col(f.name) for f in cleaned.schema.fields]
    digest = F.sha2(F.to_json(F.struct(*fields),
                              {"ignoreNullFields": "false"}), 256)
    unique = cleaned.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")
    query = (unique.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(target))
    drain(query)


def read_ts_plant_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*schemas.TS_PLANT.order)


def stream_hourly_system_load(spark: SparkSession, source: DataFrame, target: str,
                              checkpoint: str) -> None:
    """Hourly partial sums per simulation, one set per micro-batch.

    Each micro-batch aggregates its own rows (demand sum, price sum, price
    count, row count per simulation and hour) and writes them under its batch
    id, replacing any earlier attempt of the same batch, so a retried batch
    never counts twice.  Late rows simply add partials for their hour; no
    stream state grows with the number of hours.  :func:`hourly_system_load`
    combines the partials.
    """
    cleaned = loaders.load_ts_bus(source).where(F.col("Date").isNotNull())

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("Simul", "Date").agg(
            F.sum("DemBar").alias("dem"), F.sum("CMgBar").alias("price_sum"),
            F.count("CMgBar").alias("price_n"), F.count(F.lit(1)).alias("rows"))
        part.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = (cleaned.writeStream.foreachBatch(write_partials)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)


PARTIALS_SCHEMA = ("Simul bigint, Date timestamp_ntz, dem double, price_sum double, "
                   "price_n bigint, rows bigint")


def hourly_system_load(spark: SparkSession, target: str) -> DataFrame:
    """System demand, mean price and row count per simulation and hour
    (no rows before the first micro-batch has been written)."""
    try:
        parts = spark.read.parquet(target)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        parts = spark.createDataFrame([], PARTIALS_SCHEMA)
    out = parts.groupBy("Simul", "Date").agg(
        F.sum("dem").alias("Demanda"), F.sum("price_sum").alias("_ps"),
        F.sum("price_n").alias("_pn"), F.sum("rows").alias("barras"))
    return out.select("Simul", "Date", "Demanda",
                      F.try_divide("_ps", "_pn").alias("CMgMedio"), "barras")
