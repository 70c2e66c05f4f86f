"""Find a study folder's result files and read each with its declaration.

Fact files are named by the family prefix (``plp`` for blocks, ``pcp`` for
timestamps) followed by ``bar``, ``cen``, ``lin``, ``ser`` or ``emb`` and
``.csv``.  A block study also has ``etapas.csv`` (calendar), ``barras.csv``
(bus coordinates), ``Empresas.csv`` (plant owners) and ``ordhid.csv``
(hydrology ranks).  Each file is read on its own, because files read in one
call share one header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlake import schemas
from dispatchlake.sources.csv import read_padded_csv

BLOCK_DIMENSION_FILES = {
    "etapas": ("etapas.csv", schemas.CALENDAR_INPUT, True),
    "barras": ("barras.csv", schemas.BUS_LOCATION_INPUT, False),
    "empresas": ("Empresas.csv", schemas.PLANT_OWNER_INPUT, True),
    "ordhid": ("ordhid.csv", schemas.SCENARIO_RANK_INPUT, False),
}


def study_files(directory: str, family: str) -> dict[str, str]:
    """Expected file path of every raw table of a study folder."""
    prefix = schemas.FAMILY_PREFIX[family]
    base = directory.rstrip("/")
    facts = schemas.BLOCK_FACTS if family == "block" else schemas.TS_FACTS
    files = {name: f"{base}/{prefix}{name}.csv" for name in facts}
    if family == "block":
        files.update({k: f"{base}/{v[0]}" for k, v in BLOCK_DIMENSION_FILES.items()})
    return files


def read_study(spark: SparkSession, directory: str, family: str = "block",
               tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Raw tables of a study folder, each bound to its declared schema.

    Timestamp-family files keep undeclared columns; block-family fact files
    drop them.  A missing file or declared column raises an error naming it.
    """
    if family not in schemas.FAMILY_PREFIX:
        raise ValueError(f"family must be one of {tuple(schemas.FAMILY_PREFIX)}, got {family!r}")
    facts = schemas.BLOCK_FACTS if family == "block" else schemas.TS_FACTS
    out = {}
    for key, path in study_files(directory, family).items():
        if tables is not None and key not in tables:
            continue
        if key in facts:
            decl = facts[key]
            out[key] = read_padded_csv(spark, path, decl.input_schema,
                                       keep_extra=(family == "timestamp"))
        else:
            _, schema, keep = BLOCK_DIMENSION_FILES[key]
            out[key] = read_padded_csv(spark, path, schema, keep_extra=keep)
    return out
