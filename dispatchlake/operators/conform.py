"""Make raw result tables fit their declarations.

Headers are normalised, text is cast to the declared types with null on bad
values, study provenance is stamped, and outputs are projected to a declared
column list.  Each function is one ``select`` so Catalyst sees a single
projection per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlake.functions.columns import parse_number, truncate_to_long
from dispatchlake.session import Provenance, stamp


class MissingColumnError(ValueError):
    """A declared column is absent from an input table or file."""


def clean_header(name: str) -> str:
    """Column name without surrounding blanks and without a leading ``#``."""
    out = name.strip()
    while out.startswith("#"):
        out = out[1:].strip()
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`clean_header`; values are untouched."""
    return df.toDF(*[clean_header(c) for c in df.columns])


def require_columns(df: DataFrame, wanted: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnError` naming ``source`` and the first absent column."""
    have = {c.lower() for c in df.columns}
    for name in wanted:
        if name.lower() not in have:
            raise MissingColumnError(f"{source}: declared column {name!r} is missing")


def as_long(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a 64-bit integer; text goes through double and truncates."""
    field = _field(df, name)
    c = column(df, field.name)
    if isinstance(field.dataType, T.StringType):
        return truncate_to_long(parse_number(c))
    return c.try_cast("bigint")


def as_double(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a double; text must be a decimal number or becomes null."""
    field = _field(df, name)
    c = column(df, field.name)
    if isinstance(field.dataType, T.StringType):
        return parse_number(c)
    return c.try_cast("double")


def as_text(df: DataFrame, name: str) -> Column:
    """Column ``name`` as text."""
    field = _field(df, name)
    c = column(df, field.name)
    return c if isinstance(field.dataType, T.StringType) else c.cast("string")


def column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` taken literally (dots and blanks in the name
    are part of it, not field access)."""
    return df["`" + name.replace("`", "``") + "`"]


def _field(df: DataFrame, name: str) -> T.StructField:
    """The column of ``df`` named ``name``, whatever the case of its header."""
    for f in df.schema.fields:
        if f.name == name:
            return f
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    raise MissingColumnError(f"declared column {name!r} is missing")


def coerce_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to ``"double"`` or ``"bigint"``; bad values become
    null and the row stays.  Other columns pass through in place."""
    out = []
    for c in df.columns:
        kind = types.get(c)
        if kind == "double":
            out.append(as_double(df, c).alias(c))
        elif kind in ("bigint", "int", "long"):
            out.append(as_long(df, c).alias(c))
        else:
            out.append(column(df, c))
    return df.select(*out)


def stamp_provenance(df: DataFrame, prov: Provenance) -> DataFrame:
    """Every row unchanged plus ``User``, ``DateStudy`` and ``NameStudy``."""
    return stamp(df, prov)


def project_contract(df: DataFrame, columns: Sequence[str | tuple[str, str]],
                     source: str = "input") -> DataFrame:
    """Select, order and rename columns to a declared list.

    Each entry is a column name or a ``(source, alias)`` pair.  A declared
    source column that is missing raises :class:`MissingColumnError`.
    """
    pairs = [(c, c) if isinstance(c, str) else c for c in columns]
    require_columns(df, [s for s, _ in pairs], source)
    return df.select(*[column(df, _field(df, s).name).alias(a) for s, a in pairs])
