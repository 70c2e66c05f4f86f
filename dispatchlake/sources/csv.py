"""Read headed, space-padded CSV result files bound to declared schemas by name.

The files are read as text with their header, so columns bind by header
name whatever their order (a CSV schema would bind by position).  Headers
lose a leading ``#`` and surrounding blanks; text fields lose leading blanks;
numbers are trimmed and parsed as declared, with null for unreadable text.
No schema inference pass is made over the data.

A quoted field may hold line breaks.  Spark reads such files whole, one task each,
so this is done only where a line ends within quotes; all others are split.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlake.operators.conform import (as_double, as_long, as_text, column, normalize_headers,
                                            require_columns)


class MissingFileError(FileNotFoundError):
    """A declared result file is absent from a study folder."""


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a line of the CSV text at ``path`` ends within a quoted field."""
    quotes = F.regexp_count("value", F.lit(r'(?<!\\)"'))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV file as text, headers normalised."""
    try:
        raw = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False)
               .option("multiLine", has_line_breaks(spark, path)).csv(path))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingFileError(f"{path}: file not found") from exc
        raise
    return normalize_headers(raw)


def bind_schema(raw: DataFrame, schema: T.StructType, source: str,
                keep_extra: bool = False) -> DataFrame:
    """Select the declared columns by name with their declared types."""
    require_columns(raw, [f.name for f in schema.fields], source)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.LongType | T.IntegerType):
            cols.append(as_long(raw, f.name).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(as_double(raw, f.name).alias(f.name))
        else:
            cols.append(F.ltrim(as_text(raw, f.name)).cast(f.dataType).alias(f.name))
    if keep_extra:
        known = {f.name.lower() for f in schema.fields}
        cols += [F.ltrim(column(raw, c)).alias(c) for c in raw.columns if c.lower() not in known]
    return raw.select(*cols)


def read_padded_csv(spark: SparkSession, path: str, schema: T.StructType,
                    keep_extra: bool = False) -> DataFrame:
    """A padded CSV result file bound by header name to ``schema``.

    A declared column missing from the file raises an error naming the file
    and the column.
    """
    return bind_schema(read_text_table(spark, path), schema, path, keep_extra)
