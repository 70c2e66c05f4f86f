"""Warehouse tables: naming, target checks, partitioned writes and scenario queries.

Tables are named ``<database>.<prefix><suffix>`` with prefix ``plp`` for the
block family and ``pcp`` for the timestamp family.  Facts and the bus and
plant marts are partitioned by the hydrology label, the plant price mart by
the (nullable) hydrology rank, timestamp-family facts by simulation number,
and the calendar is unpartitioned.  Tables that carry the study's name have a
folder for each study within each partition, so a study can be replaced without
touching the rows of others.

Before a partitioned write the rows are rebalanced on the partition column,
so each task writes few, large files per partition and adaptive execution
splits a partition that holds a large share of the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.session import listing_session

MODES = ("new", "append")
#: Stored tables hold mostly measures, which this codec packs a fifth smaller than the usual one.
COMPRESSION = "zstd"
#: Partitions that one statement adds to or drops from a table.
PARTITIONS_A_STATEMENT = 500


class TargetExistsError(RuntimeError):
    """Mode ``new`` found a target table that already exists."""


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_name(db: str, family: str, suffix: str) -> str:
    return f"{db}.{schemas.FAMILY_PREFIX[family]}{suffix}"


def create_warehouse(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the warehouse database if it is missing, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}{where}")


def check_targets(spark: SparkSession, names: Iterable[str], mode: str) -> None:
    """Fail before any write when mode ``new`` meets an existing table."""
    check_mode(mode)
    if mode == "new":
        existing = [n for n in names if spark.catalog.tableExists(n)]
        if existing:
            raise TargetExistsError(f"tables already exist: {', '.join(existing)}")


def partition_columns(df: DataFrame, partition_by: str | None) -> list[str]:
    """The folders of a stored table: the partition column, then the study if there is one."""
    return [c for c in (partition_by, "NameStudy") if c in df.columns] if partition_by else []


def lies_together(df: DataFrame, partition_by: str) -> bool:
    """Whether the rows of each partition to be written already lie in so few tasks that
    writing them in place gives hardly more files than folders.  Reads that column alone."""
    places = df.select(F.col(partition_by).alias("_value"), F.spark_partition_id().alias("_task")).distinct()
    files, folders, tasks = places.agg(
        F.count("*"), F.count_distinct("_value"), F.count_distinct("_task")).first()
    return files <= folders + tasks


def write_table(df: DataFrame, name: str, partition_by: str | None, mode: str,
                rebalance: bool = True) -> None:
    """Store ``df`` as Parquet table ``name``.

    ``new`` creates the table and fails if it exists; ``append`` adds rows
    without de-duplication, matching columns by name, and creates the table
    when it is missing.  The table's partitioning is repeated on append.
    ``rebalance=False`` skips the shuffle on the partition column, for inputs
    already clustered by it (otherwise every task writes a file for every
    partition value it holds).
    """
    check_mode(mode)
    folders = partition_columns(df, partition_by)

    def save(rows: DataFrame, how: str) -> None:
        rows.write.format("parquet").option("compression", COMPRESSION).mode(how).partitionBy(*folders).saveAsTable(name)

    if not folders:
        return save(df, "errorifexists" if mode == "new" else "append")
    # Creating a table from its rows lists every folder afterwards, in a task each;
    # appending them to an empty table registers the folders as they are written.
    made = mode == "new" or not df.sparkSession.catalog.tableExists(name)
    if made:
        save(df.where(F.lit(False)), "errorifexists")
    try:
        save(df.hint("rebalance", partition_by) if rebalance else df, "append")
    except Exception:
        if made:
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {quote(name)}")
        raise


def write_concurrently(writes: Sequence[tuple[DataFrame, str, str | None]], mode: str,
                       max_parallel: int = 4) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each write is its own job; submitting several at once lets the scheduler
    fill executors that one write's last tasks would leave idle.  Every write
    is waited for, and the first failure is raised afterwards.
    """
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        futures = [pool.submit(write_table, df, name, part, mode) for df, name, part in writes]
        errors = [f.exception() for f in futures]
    for err in errors:
        if err is not None:
            raise err


def write_tables(spark: SparkSession, frames: Mapping[str, DataFrame], names: Mapping[str, str],
                 partitions: Mapping[str, str | None], mode: str) -> None:
    """Check every target first, then write the frames as concurrent jobs."""
    check_targets(spark, names.values(), mode)
    write_concurrently([(df, names[k], partitions.get(k)) for k, df in frames.items()], mode)


def _partition(column: str, value, study: str) -> str:
    text = lambda v: "null" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION (`{column}` = {text(value)}, NameStudy = {text(study)})"


def _in_parts(values: Iterable) -> Iterable[list]:
    values = list(values)
    return (values[i:i + PARTITIONS_A_STATEMENT] for i in range(0, len(values), PARTITIONS_A_STATEMENT))


def replace_rows(df: DataFrame, name: str, partition_by: str, study: str,
                 among: Column | None = None, rebalance: bool = True) -> None:
    """Put ``df`` in place of the rows that partitioned table ``name`` holds of ``study``.

    ``among``, a condition on the partition column, leaves the study's other partitions
    as they are.  Only folders of the study are written or dropped, each as a whole, so
    rows of other studies are never read or moved, and after a stop the same call leads
    to the same rows.  ``rebalance`` is that of :func:`write_table`.
    """
    spark = df.sparkSession
    live = listing_session(spark).table(quote(name))
    held = live.where((F.col("NameStudy") == study) & (F.lit(True) if among is None else among))
    before = {r[0] for r in held.select(partition_by).distinct().collect()}
    written = Observation()
    # The labels are noted while the rows are written; there are as many as folders.
    noted = df.select(*live.columns).observe(written, F.collect_set(F.struct(partition_by)).alias("labels"))
    # A write to the folder honours the option; an insert into the table would replace it whole.
    placed = noted.hint("rebalance", partition_by) if rebalance else noted
    placed.write.mode("overwrite").option("compression", COMPRESSION).option(
        "partitionOverwriteMode", "dynamic").partitionBy(*partition_columns(df, partition_by)).parquet(
        table_location(spark, name))
    after = {r[0] for r in written.get["labels"]}
    for labels in _in_parts(before - after):
        gone = ", ".join(_partition(partition_by, label, study) for label in labels)
        spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS {gone}")
    for labels in _in_parts(after - before):
        new = " ".join(_partition(partition_by, label, study) for label in labels)
        spark.sql(f"ALTER TABLE {quote(name)} ADD IF NOT EXISTS {new}")
    spark.catalog.refreshTable(name)


def replace_rows_unpartitioned(df: DataFrame, name: str, study: str) -> None:
    """The same for a table without partitions, such as the calendar.

    The table is written anew and takes the old one's name when it is complete.
    :func:`finish_swap` puts right what a stop between the renames leaves.
    """
    spark = df.sparkSession
    live = spark.table(quote(name))
    others = live.where(~F.col("NameStudy").eqNullSafe(study))
    fresh = f"{name}_{uuid.uuid4().hex[:10]}"
    write_table(others.unionByName(df), fresh, None, "new")
    spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(f'{name}_before')}")
    spark.sql(f"ALTER TABLE {quote(fresh)} RENAME TO {quote(name)}")
    spark.sql(f"DROP TABLE {quote(f'{name}_before')}")


def finish_swap(spark: SparkSession, name: str) -> None:
    """Give a table its name back, or drop its former self, after a stopped swap."""
    if spark.catalog.tableExists(f"{name}_before"):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {quote(f'{name}_before')}")
        else:
            spark.sql(f"ALTER TABLE {quote(f'{name}_before')} RENAME TO {quote(name)}")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").where(
        F.col("col_name") == "Location").select("data_type").collect()
    if not rows:
        raise ValueError(f"table {name} has no storage location")
    return rows[0][0]


def read_stored(spark: SparkSession, db: str, table: str) -> DataFrame:
    """A stored warehouse table by database and table name (never hard-coded)."""
    return spark.table(f"{quote(db)}.{quote(table)}")


def read_stored_path(spark: SparkSession, path: str, schema,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """A stored, partitioned table read by folder with its declared schema.

    The declared schema keeps partition values as declared (a label ``01``
    stays text, padding kept); columns are selected by name in declared
    order, whatever their position in storage.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


# --- scenario queries ---------------------------------------------------------------

def select_allowed_columns(df: DataFrame, columns: Sequence[str],
                           allowed: Sequence[str]) -> DataFrame:
    """The requested columns in the caller's order, after a case-sensitive
    check against ``allowed``; an unknown name or an empty request raises
    ``ValueError`` listing the allowed columns."""
    cols = list(columns)
    bad = [c for c in cols if c not in allowed]
    if not cols or bad:
        what = f"unknown columns {bad}" if bad else "no columns requested"
        raise ValueError(f"{what}; allowed columns: {', '.join(allowed)}")
    return df.select(*cols)


def filter_scenarios(df: DataFrame, scenarios: Iterable[int], column: str = "Simul") -> DataFrame:
    """Rows whose scenario number is listed; a repeated number adds nothing,
    a null number never matches and an empty list gives no rows.  On a table
    partitioned by ``column`` only the listed partitions are read."""
    values = sorted({int(s) for s in scenarios})
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def select_scenarios(spark: SparkSession, db: str, suffix: str, scenarios: Iterable[int],
                     columns: Sequence[str]) -> DataFrame:
    """Chosen columns of a stored timestamp-family table for chosen simulations."""
    allowed = schemas.ALLOWED_COLUMNS[suffix]
    table = read_stored(spark, db, f"{schemas.FAMILY_PREFIX['timestamp']}{suffix}")
    select_allowed_columns(table, columns, allowed)
    return select_allowed_columns(filter_scenarios(table, scenarios), columns, allowed)


def query_bus(spark, db, scenarios, columns) -> DataFrame:
    return select_scenarios(spark, db, "bar", scenarios, columns)


def query_plant(spark, db, scenarios, columns) -> DataFrame:
    return select_scenarios(spark, db, "cen", scenarios, columns)


def query_line(spark, db, scenarios, columns) -> DataFrame:
    return select_scenarios(spark, db, "lin", scenarios, columns)


def query_cascade(spark, db, scenarios, columns) -> DataFrame:
    return select_scenarios(spark, db, "ser", scenarios, columns)


def query_reservoir(spark, db, scenarios, columns) -> DataFrame:
    return select_scenarios(spark, db, "emb", scenarios, columns)


# --- named writers of the warehouse layout ---------------------------------------------

BLOCK_BY_LABEL = ("bar", "cen", "lin", "ser", "emb", "barsl", "censl")


def write_by_scenario(spark: SparkSession, frames: Mapping[str, DataFrame], db: str,
                      mode: str = "new") -> dict[str, str]:
    """Store block-family facts and the bus and plant marts (keys among
    ``bar, cen, lin, ser, emb, barsl, censl``) partitioned by hydrology label.
    Every target is checked before the first write."""
    unknown = [k for k in frames if k not in BLOCK_BY_LABEL]
    if unknown:
        raise ValueError(f"not stored by hydrology label: {', '.join(unknown)}")
    names = {k: table_name(db, "block", k) for k in frames}
    create_warehouse(spark, db)
    write_tables(spark, frames, names, {k: "Hidro" for k in frames}, mode)
    return names


def write_by_rank(spark: SparkSession, plant_price: DataFrame, db: str, mode: str = "new") -> str:
    """Store the plant price mart partitioned by the nullable hydrology rank."""
    name = table_name(db, "block", "barcen")
    create_warehouse(spark, db)
    check_targets(spark, [name], mode)
    write_table(plant_price, name, "ordhid", mode)
    return name


def write_calendar(spark: SparkSession, calendar: DataFrame, db: str, mode: str = "new") -> str:
    """Store the loaded calendar unpartitioned."""
    name = table_name(db, "block", "eta")
    create_warehouse(spark, db)
    check_targets(spark, [name], mode)
    write_table(calendar, name, None, mode)
    return name


def write_single_mart(spark: SparkSession, bus_mart: DataFrame, db: str) -> str:
    """Store only the bus mart, partitioned by hydrology label; fails if it exists."""
    return write_by_scenario(spark, {"barsl": bus_mart}, db, "new")["barsl"]


def write_by_simulation(spark: SparkSession, frames: Mapping[str, DataFrame], db: str,
                        mode: str = "new") -> dict[str, str]:
    """Store loaded timestamp-family facts (keys among ``bar, cen, lin, ser,
    emb``) partitioned by simulation number."""
    unknown = [k for k in frames if k not in schemas.TS_TABLE_PARTITIONS]
    if unknown:
        raise ValueError(f"not a timestamp-family table: {', '.join(unknown)}")
    names = {k: table_name(db, "timestamp", k) for k in frames}
    create_warehouse(spark, db)
    write_tables(spark, frames, names, {k: "Simul" for k in frames}, mode)
    return names
