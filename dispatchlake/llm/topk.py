"""Exact search for the vectors with the highest inner products.

Vectors are turned by an orthogonal matrix (from the singular value
decomposition of the whole table) that gathers length in the first
components, and processed by descending length.  For a query, the product over
the first components plus the lengths of both remainders is an upper bound, by
Cauchy-Schwarz; only vectors whose bound reaches the query's current k-th best
score are multiplied in full, and once the product of whole lengths falls
below it the rest is skipped.  Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.session import ensure_checkpoint_dir

#: Queries and vectors that one task compares; both are dealt out in such blocks.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
STEP = 1024


def whole_components(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null for a vector with a null or
    non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(256 * x.cast("double")).cast("double")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    sizes = np.diff(vectors.offsets.to_numpy())
    out[np.repeat(np.arange(len(sizes)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten()
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table of vectors, from all rows: tasks add
    up products of components, and ``width`` squared sums come back."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = _matrix(batch.column(0), width)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width * width)), pa.array(total.ravel())], ["at", "value"])

    rows = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).collect()
    gram = np.zeros(width * width)
    for row in rows:
        gram[row["at"]] = row["value"]
    return np.linalg.svd(gram.reshape(width, width))[0]


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of the ``k`` best vectors for each query."""
    head = max(1, len(turn) // 2)
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    rest = lambda x: np.sqrt(np.maximum(0, (x**2).sum(axis=1)))
    q_turned, v_turned = queries @ turn, vectors @ turn
    q_rest, v_rest = rest(q_turned[:, head:]), rest(v_turned[:, head:])
    q_length, v_length = rest(queries), rest(vectors)
    least = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for at in range(0, len(ids), STEP):
        on = np.flatnonzero(q_length * v_length[at] * (1 + 1e-9) + 1e-6 >= least)
        if not len(on):
            break
        part = slice(at, at + STEP)
        bound = q_turned[on, :head] @ v_turned[part, :head].T + np.outer(q_rest[on], v_rest[part])
        hopeful = bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 >= least[on, None]
        hopeful &= query_ids[on, None] != ids[part]
        some = np.flatnonzero(hopeful.any(axis=0))
        scores = queries[on] @ vectors[part][some].T
        row, column = np.nonzero(hopeful[:, some] & (scores >= least[on, None]))
        found = (on[row], ids[part][some][column], scores[row, column])
        row, match, score = (np.concatenate(x) for x in zip(best, found, strict=True))
        order = np.lexsort((match, -score, row))
        row, match, score = row[order], match[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = row[rank < k], match[rank < k], score[rank < k]
        full = rank == k - 1
        least[row[full]] = score[full]
    return best


def top_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``queries`` is a condition on the rows.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; of equal scores the smaller id comes
    first, and a query with fewer partners has fewer rows.  Null vectors and
    vectors that hold null or non-finite components take no part, nor do rows
    with a null id; shorter vectors count as ending in zeros.  Rows that repeat
    an id are partners of other ids only.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), queries.alias("asks"),
                          whole_components(F.col(vector_col)).alias("vector"))
    rows = rows.where("id is not null and vector is not null").checkpoint()
    width, n, asked = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*"),
                               F.count_if("asks")).first()
    turn = rotation(rows, width) if width else np.zeros((0, 0))
    blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    # Blocks take every so-manieth row by length, so each holds long vectors to start from.
    deal = lambda of: F.pmod(F.xxhash64("id", "vector"), F.lit(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    left = rows.where("asks").select(deal(query_blocks).alias("q"), every(blocks).alias("v"), "id", "vector")
    right = rows.select(every(query_blocks).alias("q"), deal(blocks).alias("v"), "id", "vector")

    def compare(asking: pa.Table, others: pa.Table) -> pa.Table:
        if not asking.num_rows or not others.num_rows:
            return schema.empty_table()
        (query_ids, q), (ids, v) = ((t["id"].to_numpy(), _matrix(t["vector"].combine_chunks(), width))
                                    for t in (asking, others))
        row, match, score = best_matches(query_ids, q, ids, v, turn, k)
        return pa.table([query_ids[row], match, score.astype(np.int64)], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
