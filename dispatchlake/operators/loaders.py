"""Clean raw result tables into typed, declared facts and dimensions.

One loader serves every fact file: the table declaration says which columns
are ids, text, bus keys, raw numeric text and measures.  Inputs may come from
Parquet (already typed) or from padded CSV text; the same rules apply.

Two semantics are supported throughout the library:

* ``"literal"`` cleans as the result files were first loaded: hydrology labels and categories
  keep their padding, the cascade's bus name keeps its case, owner keys are
  matched untrimmed, and buses without coordinates are dropped.
* ``"corrected"`` trims all text, lower-cases every block-family bus name,
  keeps buses without coordinates and matches owners on trimmed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake import schemas
from dispatchlake.functions.columns import (bus_key, parse_day_first_date, plant_type,
                                            shift_timestamp, trim_spaces)
from dispatchlake.operators.conform import as_double, as_long, as_text, column, require_columns
from dispatchlake.session import Provenance, sized_broadcast, stamp

SEMANTICS = ("literal", "corrected")


def check_semantics(semantics: str) -> str:
    if semantics not in SEMANTICS:
        raise ValueError(f"semantics must be one of {SEMANTICS}, got {semantics!r}")
    return semantics


def _typed_fact_columns(raw: DataFrame, decl: schemas.FactDecl, order, trim_all: bool,
                        lower_bus: bool):
    cols = []
    for c in order:
        if c in decl.ids:
            cols.append(as_long(raw, c).alias(c))
        elif c in decl.measures or c in decl.raw_numbers:
            cols.append(as_double(raw, c).alias(c))
        elif c == "Date":
            cols.append(shift_timestamp(as_text(raw, c)).alias(c))
        elif c in decl.bus_keys or (lower_bus and c == "BarNom"):
            cols.append(bus_key(as_text(raw, c)).alias(c))
        elif c in decl.texts or trim_all:
            cols.append(trim_spaces(as_text(raw, c)).alias(c))
        else:
            cols.append(as_text(raw, c).alias(c))
    return cols


def clean_block_fact(raw: DataFrame, decl: schemas.FactDecl, prov: Provenance,
                     semantics: str = "literal", source: str | None = None) -> DataFrame:
    """Typed block-family fact with provenance; undeclared columns are dropped.

    The bus table lists its bus name before its bus number, as stored.
    """
    check_semantics(semantics)
    require_columns(raw, decl.order, source or f"{schemas.FAMILY_PREFIX['block']}{decl.name}")
    order = list(decl.order)
    if decl is schemas.BLOCK_BUS:
        i = order.index("BarNum")
        order[i], order[i + 1] = order[i + 1], order[i]
    corrected = semantics == "corrected"
    cols = _typed_fact_columns(raw, decl, order, trim_all=corrected, lower_bus=corrected)
    return stamp(raw.select(*cols), prov)


def clean_ts_fact(raw: DataFrame, decl: schemas.FactDecl, source: str | None = None) -> DataFrame:
    """Typed timestamp-family fact: integer ids, shifted timestamps, trimmed text.

    Undeclared columns pass through after the declared ones.
    """
    require_columns(raw, decl.order, source or f"{schemas.FAMILY_PREFIX['timestamp']}{decl.name}")
    cols = _typed_fact_columns(raw, decl, decl.order, trim_all=False, lower_bus=False)
    known = {c.lower() for c in decl.order}
    extra = [column(raw, c) for c in raw.columns if c.lower() not in known]
    return raw.select(*cols, *extra)


# --- dimensions -------------------------------------------------------------

def calendar_scan(raw: DataFrame, prov: Provenance, semantics: str = "literal") -> DataFrame:
    """Block calendar: ``Bloque`` as ``BloqueE``, trimmed ``Nombre``, day-first
    ``Fecha`` parsed to a date, provenance.  Categories keep their padding
    unless ``semantics="corrected"``.  Undeclared columns pass through."""
    check_semantics(semantics)
    require_columns(raw, [f.name for f in schemas.CALENDAR_INPUT.fields], "etapas")
    corrected = semantics == "corrected"

    def text(name):
        value = as_text(raw, name)
        return (trim_spaces(value) if corrected else value).alias(name)

    cols = [
        as_long(raw, "Bloque").alias("BloqueE"),
        trim_spaces(as_text(raw, "Nombre")).alias("Nombre"),
        text("TipoEta"),
        text("TipoBlo"),
        as_long(raw, "Anno").alias("Anno"),
        as_long(raw, "Mes").alias("Mes"),
        as_double(raw, "Duracion").alias("Duracion"),
        as_double(raw, "FactEner").alias("FactEner"),
        as_double(raw, "PctjMes").alias("PctjMes"),
        parse_day_first_date(as_text(raw, "Fecha")).alias("Fecha"),
        text("Categoria"),
    ]
    known = {f.name.lower() for f in schemas.CALENDAR_INPUT.fields}
    extra = [column(raw, c) for c in raw.columns if c.lower() not in known]
    return stamp(raw.select(*cols, *extra), prov)


def bus_location_scan(raw: DataFrame) -> DataFrame:
    """Bus coordinates with ``Nombre`` trimmed and lower-cased for joining."""
    require_columns(raw, [f.name for f in schemas.BUS_LOCATION_INPUT.fields], "barras")
    return raw.select(
        as_long(raw, "Numero").alias("Numero"),
        bus_key(as_text(raw, "Nombre")).alias("Nombre"),
        as_double(raw, "Longitud").alias("Longitud"),
        as_double(raw, "Latitud").alias("Latitud"),
    )


def plant_owner_scan(raw: DataFrame) -> DataFrame:
    """Plant owners exactly as given: every column kept, keys not cleaned."""
    require_columns(raw, ["Central", "Tipo"], "Empresas")
    return raw


def scenario_rank_scan(raw: DataFrame) -> DataFrame:
    """Hydrology ranks with the day-first ``Fecha`` parsed to a date."""
    require_columns(raw, [f.name for f in schemas.SCENARIO_RANK_INPUT.fields], "ordhid")
    return raw.select(
        parse_day_first_date(as_text(raw, "Fecha")).alias("Fecha"),
        as_long(raw, "Sim").alias("Sim"),
        as_long(raw, "Index").alias("Index"),
    )


# --- block-family loaders with their dimension joins -------------------------

def load_block_bus(raw_bus: DataFrame, locations: DataFrame, prov: Provenance,
                   semantics: str = "literal") -> DataFrame:
    """Bus results with coordinates attached by cleaned bus name.

    ``locations`` is a :func:`bus_location_scan` result.  Literal semantics
    drop buses without coordinates (inner join); corrected keeps them.
    """
    bus = clean_block_fact(raw_bus, schemas.BLOCK_BUS, prov, semantics)
    how = "inner" if semantics == "literal" else "left"
    coords = sized_broadcast(
        locations.select(F.col("Nombre").alias("BarNom"), "Longitud", "Latitud"), bounded_by=locations)
    out = bus.join(coords, "BarNom", how)
    order = [c for c in bus.columns if c not in schemas.PROVENANCE]
    return out.select(*order, "Longitud", "Latitud", *schemas.PROVENANCE)


def load_block_plant(raw_plant: DataFrame, owners: DataFrame, prov: Provenance,
                     semantics: str = "literal") -> DataFrame:
    """Plant results with owner columns and plant ``Type``.

    Owners join left on the trimmed plant name.  Literal semantics compare it
    with ``Central`` exactly as given (a padded ``Central`` never matches);
    corrected trims ``Central`` too.  Co-owned plants give one row per owner.
    """
    plant = clean_block_fact(raw_plant, schemas.BLOCK_PLANT, prov, semantics)
    owner_cols = [c for c in owners.columns if c not in ("Central", "Tipo")]
    key = F.col("Central") if semantics == "literal" else trim_spaces("Central")
    own = sized_broadcast(owners.select(key.alias("CenNom"), *owner_cols), bounded_by=owners)
    out = plant.join(own, "CenNom", "left")
    order = plant.columns
    return out.select(*order, *owner_cols, plant_type("CenNom").alias("Type"))


def load_block_line(raw_line: DataFrame, prov: Provenance, semantics: str = "literal") -> DataFrame:
    """Line results; tariff income text parsed to numbers."""
    return clean_block_fact(raw_line, schemas.BLOCK_LINE, prov, semantics)


def load_block_cascade(raw_cascade: DataFrame, prov: Provenance,
                       semantics: str = "literal") -> DataFrame:
    """Cascade results; the bus name is trimmed and, in literal mode, keeps its case."""
    return clean_block_fact(raw_cascade, schemas.BLOCK_CASCADE, prov, semantics)


def load_block_reservoir(raw_reservoir: DataFrame, prov: Provenance,
                         semantics: str = "literal") -> DataFrame:
    """Reservoir results; the raw factor text parsed to a number."""
    return clean_block_fact(raw_reservoir, schemas.BLOCK_RESERVOIR, prov, semantics)


def load_ts_bus(raw: DataFrame) -> DataFrame:
    return clean_ts_fact(raw, schemas.TS_BUS)


def load_ts_plant(raw: DataFrame) -> DataFrame:
    return clean_ts_fact(raw, schemas.TS_PLANT)


def load_ts_line(raw: DataFrame) -> DataFrame:
    return clean_ts_fact(raw, schemas.TS_LINE)


def load_ts_cascade(raw: DataFrame) -> DataFrame:
    return clean_ts_fact(raw, schemas.TS_CASCADE)


def load_ts_reservoir(raw: DataFrame) -> DataFrame:
    return clean_ts_fact(raw, schemas.TS_RESERVOIR)
