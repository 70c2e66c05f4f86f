"""Whitening of vectors: their principal components, scaled to variance 1.

The covariance is exact.  Components become whole numbers, ``floor(1024 * x)``,
less the smallest of their dimension, and every dimension is cut into bit planes:
one bit of 64 rows fills a word.  The sum of products of two dimensions then is the
number of rows that share a bit in both, for every pair of bits, weighted by their
place value: an AND and a count of bits for 64 rows at a time.  These sums are
centred as whole numbers of any length, and only the covariance that comes out is
rounded, for the eigenvectors.

A task returns one number for each pair of dimensions, whatever the rows it read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.topk import _matrix
from dispatchlake.session import ensure_checkpoint_dir

SCALE = 1024
#: Components returned for each vector.
COMPONENTS = 8
#: Share of the variance below which a component is rounding, not direction.
FLAT = 1e-12
#: A number is squared in halves, the lower of this many bits, so that no sum overflows.
HALF = 24
EXACT = pa.decimal128(38, 0)


def whole_numbers(vector: Column) -> Column:
    """``floor(1024 * x)`` of every component; null for a vector with a null or
    non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("double")))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words that hold one bit of 64 rows, by dimension, bit and word."""
    padded = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    padded[:, :len(values)] = values.T
    planes = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1) for b in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def cross_products(values: np.ndarray, bits: int) -> np.ndarray:
    """Sums over the rows of the products of any two dimensions, from the second on
    or after the first; exact for whole numbers of ``bits`` bits, none below 0."""
    planes = bit_planes(values, bits)
    number = np.int64 if bits <= 15 else object  # beyond that a sum may pass 64 bits
    weights = np.array([1 << b for b in range(bits)], number)
    out = np.zeros((len(planes), len(planes)), number)
    for j, dimension in enumerate(planes):
        for weight, plane in zip(weights, dimension, strict=True):
            shared = np.bitwise_count(planes[j:] & plane).sum(axis=2, dtype=np.int64)
            out[j, j:] += weight * (shared.astype(number) @ weights)
    return out


def _sums(rows: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray, int]:
    """Number of rows, and every dimension's sum and smallest value, and the bits
    that the values above it take."""
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, object)
        low, high = np.full(width, np.inf), np.full(width, -np.inf)
        for batch in batches:
            if batch.num_rows:
                part = _matrix(batch.column(0), width)
                n += batch.num_rows
                total += part.astype(np.int64).sum(axis=0).astype(object)
                low, high = np.minimum(low, part.min(axis=0)), np.maximum(high, part.max(axis=0))
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width)), pa.array([n] * width), pa.array(total.tolist(), EXACT),
                 pa.array(low), pa.array(high)], ["at", "n", "total", "low", "high"])

    found = rows.select("vector").mapInArrow(
        bounds, "at long, n long, total decimal(38,0), low double, high double").groupBy("at").agg(
        F.sum("n"), F.sum("total"), F.min("low"), F.max("high")).orderBy("at").collect()
    _, n, total, low, high = zip(*found, strict=True)
    low = np.array(low).astype(np.int64)
    return n[0], np.array([int(t) for t in total], object), low, int(max(np.array(high) - low)).bit_length()


def covariance(rows: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums by dimension and the covariance of the column ``vector``,
    each of its entries rounded once."""
    n, totals, low, bits = _sums(rows, width)
    first, second = np.triu_indices(width)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros(len(first), object)
        for batch in batches:
            if batch.num_rows and bits:
                above = _matrix(batch.column(0), width).astype(np.int64) - low
                products += cross_products(above, bits)[first, second].astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(first))), pa.array(products.tolist(), EXACT)],
                                         ["at", "products"])

    sums = rows.select("vector").mapInArrow(scatter, "at long, products decimal(38,0)").groupBy("at").agg(
        F.sum("products")).orderBy("at").collect()
    above = totals - n * low.astype(object)
    out = np.zeros((width, width))
    for j, k, (_, products) in zip(first, second, sums, strict=True):
        out[j, k] = out[k, j] = (n * int(products) - above[j] * above[k]) / (n * n)
    return n, totals, out


def _squared(values: np.ndarray) -> np.ndarray:
    """Sum of the squares in every row, as whole numbers of any length."""
    high, low = values >> HALF, values & (1 << HALF) - 1
    parts = ((a * b).sum(axis=1).astype(object) for a, b in ((high, high), (high, low), (low, low)))
    return sum(part << shift for part, shift in zip(parts, (2 * HALF, HALF + 1, 0), strict=True))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every vector, a row for each.

    Returns the id column, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (squared distance from the mean times ``n`` squared, exact, as a
    decimal), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of what is returned is from the
    identity, at most).

    Null vectors and those that hold null or non-finite components are left out;
    shorter vectors count as ending in zeros.  Rows that repeat count as often as they
    occur.  Directions without variance have no component, so a single vector, or an
    empty table, gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          whole_numbers(F.col(vector_col)).alias("vector")).where("vector IS NOT NULL")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    n, totals, spread = covariance(rows, width) if width else (0, np.zeros(0, object), np.zeros((0, 0)))
    variance, turn = np.linalg.eigh(spread)
    order = [i for i in np.argsort(-variance, kind="stable")[:components] if variance[i] > FLAT * spread.trace()]
    variance, turn = variance[order], turn[:, order]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                off = n * _matrix(batch.column(1), width).astype(np.int64) - totals.astype(np.int64)
                whitened = off / n @ turn / np.sqrt(variance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(_squared(off).tolist(), EXACT), pa.array([*whitened])],
                    ["id", "deviation", "whitened"])

    schema = "id long, deviation decimal(38,0), whitened array<double>"
    if not order:
        done, error = vectors.sparkSession.createDataFrame([], schema), 0.0
    else:
        done = rows.mapInArrow(project, schema).checkpoint()
        at = [F.col("whitened")[i] for i in range(len(order))]
        means = done.agg(*(F.avg(a) for a in at)).first()
        centred = [a - F.lit(m) for a, m in zip(at, means, strict=True)]
        found = done.agg(*(F.avg(a * b) for a in centred for b in centred)).first()
        error = float(np.abs(np.reshape(found, (len(order), -1)) - np.eye(len(order))).max())
    share = F.array(*(F.lit(float(v)) for v in variance / (spread.trace() or 1.0))).cast("array<double>")
    return done.select(F.col("id").alias(id_col), F.posexplode("whitened").alias("_at", "whitened"), "deviation").select(
        id_col, (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))
