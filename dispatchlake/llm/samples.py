"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 1 << 20


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept back from learning: the CRC-32 of its id, written
    as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold,
                      F.lit(False))


def bounded_sample(rows: DataFrame, max_rows: int, text_col: str = "text", class_col: str | None = None,
                   least: int = 0) -> DataFrame:
    """Rows of about ``max_rows`` distinct texts at most, with ``_text_id``, a hash
    of the text.  The hash chooses, so a rerun chooses the same texts, and copies
    of a text stand or fall together; ``one_of_each`` leaves one row of each.

    With ``class_col``, about ``least`` texts of every class are among them, or all if
    a class has fewer; the classes must be few."""
    rows = rows.withColumn("_text_id", F.xxhash64(F.lit("sample"), text_col))
    if class_col:
        counts = rows.groupBy(class_col).agg(F.count_distinct("_text_id")).collect()
        texts = sum(n for _, n in counts)
        share = F.lit(0)
        for label, n in counts:
            wanted = max(least, max_rows * n // texts)
            share = F.when(F.col(class_col) == label, min(SHARES, SHARES * wanted // n)).otherwise(share)
    else:
        texts = rows.select("_text_id").distinct().count()
        share = min(SHARES, SHARES * max_rows // max(1, texts))
    return rows.where(F.pmod("_text_id", F.lit(SHARES)) < share)


def one_of_each(sample: DataFrame) -> DataFrame:
    """One row for each text of a sample, the most frequent; best after the text itself is dropped."""
    rest = [c for c in sample.columns if c != "_text_id"]
    counted = sample.groupBy("_text_id", *rest).agg(F.count("*").alias("_n"))
    most = F.min(F.struct((-F.col("_n")).alias("_n"), *rest)).alias("_row")
    return counted.groupBy("_text_id").agg(most).select(*(f"_row.{c}" for c in rest))
