"""Basic checks of a block study's raw tables, with failing rows set aside.

Checks, each counted per table (zero counts included):

* ``bad_number`` — raw numeric text (``LinITP``, ``LinITE``, ``EmbFac``)
  that is present yet not a number;
* ``block_not_in_calendar`` — a fact block absent from the calendar;
* ``bus_without_location`` — a bus name with no coordinates;
* ``plant_without_owner`` — a plant name matching no owner (both trimmed);
* ``label_without_number`` — a hydrology label not ending in digits;
* ``repeated_row`` — copies beyond the first of identical rows;
* ``bad_date`` — calendar or rank dates that are not ``d/M/yyyy``.

Membership checks are anti-joins against broadcast dimensions.  Repeated
rows are found by grouping whole rows, aggregated partially before the
shuffle, so a much-repeated row never gathers in one task.  Failing rows are
kept as JSON text beside their table and check, so one quarantine table holds
rows of every shape; a repeated row is kept once with the number of its
surplus copies (``copies``) rather than copied out again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.columns import (NUMBER_TEXT_PATTERN, bus_key, parse_day_first_date,
                                            scenario_number_trailing, trim_spaces)
from dispatchlake.session import sized_broadcast

FACTS = ("blk_bar", "blk_cen", "blk_lin", "blk_ser", "blk_emb")
RAW_NUMBERS = {"blk_lin": ("LinITP", "LinITE"), "blk_emb": ("EmbFac",)}
ALL_TABLES = FACTS + ("etapas", "barras", "empresas", "ordhid")


def check_list() -> list[tuple[str, str]]:
    """Every (table, check) pair that is counted."""
    out = []
    for t in ALL_TABLES:
        if t in RAW_NUMBERS:
            out.append((t, "bad_number"))
        if t in FACTS:
            out += [(t, "block_not_in_calendar"), (t, "label_without_number")]
        if t == "blk_bar":
            out.append((t, "bus_without_location"))
        if t == "blk_cen":
            out.append((t, "plant_without_owner"))
        if t in ("etapas", "ordhid"):
            out.append((t, "bad_date"))
        out.append((t, "repeated_row"))
    return out


def _tagged(df: DataFrame, table: str, check: str, copies=None) -> DataFrame:
    cols = [c for c in df.columns if c != "_copies"]
    return df.select(F.lit(table).alias("table"), F.lit(check).alias("check"),
                     F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"),
                     (copies if copies is not None else F.lit(1)).cast("bigint").alias("copies"))


def _repeated(df: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with its number of surplus copies."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return counted.select(*df.columns, (F.col("_n") - 1).alias("_copies"))


def failing_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table``, ``check``, the failing row as JSON and how many rows it stands for."""
    blocks = sized_broadcast(tables["etapas"].select("Bloque").distinct())
    places = sized_broadcast(tables["barras"].select(bus_key("Nombre").alias("_key")).distinct())
    owners = sized_broadcast(
        tables["empresas"].select(trim_spaces("Central").alias("_key")).distinct())
    parts = []
    for t in FACTS:
        df = tables[t]
        if t in RAW_NUMBERS:
            bad = F.lit(False)
            for c in RAW_NUMBERS[t]:
                text = F.trim(F.col(c).cast("string"))
                readable = F.coalesce(text.rlike(NUMBER_TEXT_PATTERN), F.lit(False))
                bad = bad | (F.col(c).isNotNull() & ~readable)
            parts.append(_tagged(df.where(bad), t, "bad_number"))
        parts.append(_tagged(df.join(blocks, "Bloque", "left_anti"), t, "block_not_in_calendar"))
        parts.append(_tagged(df.where(scenario_number_trailing("Hidro").isNull()), t,
                             "label_without_number"))
        if t == "blk_bar":
            keyed = df.withColumn("_key", bus_key("BarNom"))
            parts.append(_tagged(keyed.join(places, "_key", "left_anti").drop("_key"), t,
                                 "bus_without_location"))
        if t == "blk_cen":
            keyed = df.withColumn("_key", trim_spaces("CenNom"))
            parts.append(_tagged(keyed.join(owners, "_key", "left_anti").drop("_key"), t,
                                 "plant_without_owner"))
    for t in ("etapas", "ordhid"):
        df = tables[t]
        parts.append(_tagged(df.where(parse_day_first_date("Fecha").isNull()), t, "bad_date"))
    for t in ALL_TABLES:
        parts.append(_tagged(_repeated(tables[t]), t, "repeated_row", F.col("_copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_counts(quarantine: DataFrame) -> DataFrame:
    """Failing rows per table and check, zero for checks without failures."""
    spark = quarantine.sparkSession
    checks = spark.createDataFrame(check_list(), "table string, check string")
    counts = quarantine.groupBy("table", "check").agg(F.sum("copies").alias("rows"))
    return checks.join(counts, ["table", "check"], "left").select(
        "table", "check", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
