"""Short codes for vectors: each part of a vector becomes the number of the nearest
entry of a codebook (product quantisation), learnt by Lloyd's method.

Vectors are whole numbers here, ``floor(256 * x)``, so sums and distances are exact
and a run repeats to the last bit.

Every batch of rows gets a cover tree for each part.  A tree's node is one of the
points, and all points below it lie within its radius; nodes below the same node
lie farther apart than half of that node's reach.  Points are kept in the order of the tree
with running sums, so what lies below a node is one stretch and its sum one
difference.  If the entry nearest to a node is nearer than the next by more than
twice the radius, it is nearest for every point below, by the triangle inequality,
and the whole stretch is assigned at once.  Only the other nodes are opened, and
only points that the lowest nodes leave open are compared one by one.

The trees are built once, stored with the vectors, and serve every round.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.group_totals import with_group_totals
from dispatchlake.llm.topk import _matrix, whole_components
from dispatchlake.session import ensure_checkpoint_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Levels of a tree; the radius halves with each.
LEVELS = 5
#: Nodes or points compared with the codebook at a time.
STEP = 16_384


class CoverTrees:
    """Cover trees over the parts of a batch of vectors, one tree for each part.

    ``points`` are all parts of all vectors in the order of the trees and ``origin``
    their places before (vector, then part).  Node ``i`` of a level covers the points
    from ``starts[i]`` to ``starts[i + 1]``, has its centre at ``points[centres[i]]`` and
    the radius ``radii[i]``.
    """

    def __init__(self, points: np.ndarray, origin: np.ndarray, levels: list[tuple]):
        self.points, self.origin, self.levels = points, origin, levels
        self.sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points.cumsum(axis=0)])

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTrees:
        """Trees over ``vectors``, whole numbers by row."""
        points = vectors.reshape(len(vectors) * PARTS, -1)
        # Every part's first point is its root; nodes of a level are numbered in tree order.
        node = np.tile(np.arange(PARTS), len(vectors))
        centre = node.copy()
        away = _distances(points, points[centre])
        reach = float(away.max(initial=0.0))
        found = [(node, centre, away)]
        for _ in range(LEVELS - 1):
            reach /= 2
            # A point stays with its node's centre, or joins the first new one near enough.
            child, centre, away = np.zeros(len(points), np.int64), centre.copy(), away.copy()
            left, turn = np.flatnonzero(away > reach), 0
            leader = np.empty(node.max(initial=0) + 1, np.int64)
            while len(left):
                turn += 1
                leader[node[left[::-1]]] = left[::-1]  # each node's first point left
                new = leader[node[left]]
                distance = _distances(points[left], points[new])
                near = distance <= reach
                joined = left[near]
                child[joined], centre[joined], away[joined] = turn, new[near], distance[near]
                left = left[~near]
            node = np.unique(node * (turn + 1) + child, return_inverse=True)[1]
            found.append((node, centre, away))
        origin = np.argsort(node, kind="stable")
        place = np.empty_like(origin)
        place[origin] = np.arange(len(origin))
        levels = []
        for node, centre, away in found:
            node = node[origin]
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            radii = np.maximum.reduceat(away[origin], starts)
            levels.append((np.append(starts, len(points)), place[centre[origin[starts]]], radii))
        return cls(points[origin], origin, levels)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        arrays = [self.points, self.origin, *(a for level in self.levels for a in level)]
        np.savez(out, *arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTrees:
        arrays = [*np.load(io.BytesIO(data)).values()]
        return cls(arrays[0], arrays[1], [*zip(*(arrays[i::3] for i in (2, 3, 4)), strict=True)])

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Nearest entry of every point, and the stretches that were assigned whole
        (start, end, entry)."""
        part = self.origin % PARTS
        codes = np.full(len(self.points), -1)
        whole = []
        open_ = np.arange(len(self.levels[0][1]))
        for level, (starts, centres, radii) in enumerate(self.levels):
            if level:
                # Nodes whose stretch begins in one that was left open.
                open_ = np.flatnonzero(codes[starts[:-1]] < 0)
            entry, margin = _nearest(self.points[centres[open_]], part[centres[open_]], books)
            sure = margin > 2 * radii[open_] * (1 + 1e-9)
            begin, end, entry = starts[open_[sure]], starts[open_[sure] + 1], entry[sure]
            codes[_stretches(begin, end)] = np.repeat(entry, end - begin)
            whole.append((begin, end, entry))
        rest = np.flatnonzero(codes < 0)
        codes[rest] = _nearest(self.points[rest], part[rest], books)[0]
        whole.append((rest, rest + 1, codes[rest]))
        return codes, whole

    def totals(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry, by part and entry."""
        counts = np.zeros(books.shape[:2], np.int64)
        sums = np.zeros(books.shape, np.int64)
        for begin, end, entry in self.assign(books)[1]:
            at = self.origin[begin] % PARTS, entry
            np.add.at(counts, at, end - begin)
            np.add.at(sums, at, self.sums[end] - self.sums[begin])
        return counts, sums


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b).astype(float) ** 2).sum(axis=-1))


def _stretches(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places from each begin up to its end."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


def _nearest(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry nearest to each point in its part's codebook, the first of equals, and
    how much nearer it is than the next."""
    entry, margin = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    for at in range(0, len(points), STEP):
        some = slice(at, at + STEP)
        squares = ((points[some, None] - books[part[some]]) ** 2).sum(axis=2)
        entry[some] = squares.argmin(axis=1)
        if books.shape[1] > 1:
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(float))
            margin[some] = two[:, 1] - two[:, 0]
    return entry, margin


def _encoded(trees: CoverTrees, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes by vector and part, and each vector's squared distance to its entries."""
    codes = np.empty(len(trees.points), np.int64)
    codes[trees.origin] = trees.assign(books)[0]
    points = np.empty_like(trees.points)
    points[trees.origin] = trees.points
    error = ((points - books[np.arange(len(points)) % PARTS, codes]) ** 2).sum(axis=1)
    return codes.reshape(-1, PARTS), error.reshape(-1, PARTS).sum(axis=1)


def train_codebooks(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round of Lloyd's method: every entry moves to the mean of its points,
    rounded down; an entry without points stays."""
    width = books.shape[2]
    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for data in batch.column(0):
                n, s = CoverTrees.from_bytes(data.as_py()).totals(books)
                counts += n
                sums += s
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    moved = books.copy()
    rows = trees.select("trees").mapInArrow(add_up, ", ".join(f"{c} long" for c in names))
    # As many rows as the codebooks have entries.
    for part, entry, n, *sums in rows.groupBy("part", "entry").agg(*(F.sum(c) for c in names[2:])).collect():
        moved[part, entry] = [s // n for s in sums]
    return moved


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label") -> DataFrame:
    """Codes of all vectors and the error they leave.

    Vectors are cut into sixteen equal parts.  The codebook of a part starts with that
    part of the 64 vectors with the smallest ids and moves in two rounds.  Returns the
    id column, ``code`` (two hex digits for each part), ``error`` (squared distances
    between the vector and its entries, summed), ``label_error`` (errors summed over
    equal labels, null being one) and ``codebooks_sha256``, a digest of the codebooks'
    numbers by part, entry and place.

    Null vectors and those that hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros, as do all if the length does not divide
    by sixteen.  Rows that repeat are coded alike.  With fewer than 64 vectors the
    codebooks are smaller; an empty table gives an empty result.  Sums are exact while
    components stay below a million.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          whole_components(F.col(vector_col)).alias("vector")).where("vector IS NOT NULL")
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS) * PARTS
    label_type = rows.schema["label"].dataType

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                trees = CoverTrees.build(_matrix(batch.column(2), width).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), c)
                     for c in batch.columns[:2]]
                    + [pa.array([trees.to_bytes()], pa.binary())], ["ids", "labels", "trees"])

    planted = rows.mapInArrow(plant, f"ids array<long>, labels array<{label_type.simpleString()}>, trees binary")
    planted = planted.checkpoint()
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    books = np.zeros((len(first), width), np.int64)
    for row, (vector,) in zip(books, first, strict=True):
        row[:len(vector)] = vector
    books = books.reshape(len(first), PARTS, width // PARTS).swapaxes(0, 1)
    for _ in range(ROUNDS if len(first) else 0):
        books = train_codebooks(planted, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, data in zip(*batch.columns, strict=True):
                codes, error = _encoded(CoverTrees.from_bytes(data.as_py()), books)
                text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(text), pa.array(error)],
                                                 ["id", "label", "code", "error"])

    coded = planted.mapInArrow(
        encode, f"id long, label {label_type.simpleString()}, code string, error long").checkpoint()
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_n"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_totals(coded, "label", by_label, "_n").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
