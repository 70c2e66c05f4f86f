"""Lines whose loss splits the transmission grid.

The results name every line once for each hour and scenario; grouping leaves one
row per line.  Tasks then thin out their lines: of all lines between the same
parts of the grid, two that share no line are enough to tell that no single loss
splits them, so each task passes on at most two spanning forests, fewer than two
lines a bus.  What remains is bounded by the number of buses, however many lines
or results there are, and the last task finds the critical ones among it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Line = tuple[int, int, int]
LINE_SCHEMA = "LinNum long, BarA long, BarB long"


class _Parts:
    """Buses joined so far, each part known by one of its buses."""

    def __init__(self):
        self.up: dict[int, int] = {}

    def of(self, bus: int) -> int:
        up = self.up
        while up.setdefault(bus, bus) != bus:
            up[bus] = bus = up[up[bus]]
        return bus

    def join(self, a: int, b: int) -> bool:
        """Join two buses' parts; whether they were apart."""
        a, b = self.of(a), self.of(b)
        self.up[a] = b
        return a != b


def spanning_lines(lines: Iterable[Line]) -> tuple[list[Line], list[Line]]:
    """A spanning forest of the lines, and one of those that it leaves."""
    first, second = _Parts(), _Parts()
    tree, spare = [], []
    for line in lines:
        if first.join(*line[1:]):
            tree.append(line)
        elif second.join(*line[1:]):
            spare.append(line)
    return tree, spare


def splits(lines: Iterable[Line]) -> Iterator[tuple[int, int, int, int, int]]:
    """Every critical line with the number of buses left at either end.

    Each line outside the forest gets a random number, which both its ends carry.
    Below a line of the forest these numbers cancel out unless a line outside it
    leaves that part of the grid, which is then another way round.
    """
    tree, spare = spanning_lines(lines)
    crossing, random = defaultdict(int), Random(1)
    for _, a, b in spare:
        mark = random.getrandbits(128)
        crossing[a] ^= mark
        crossing[b] ^= mark
    around = defaultdict(list)
    for line, a, b in tree:
        around[a].append((line, b))
        around[b].append((line, a))
    size, island, above, order = {}, {}, {}, []
    for root in around:
        if root in size:
            continue
        size[root], island[root] = 1, root
        waiting = [root]
        while waiting:
            order.append(bus := waiting.pop())
            for line, other in around[bus]:
                if other not in size:
                    size[other], island[other], above[other] = 1, root, (line, bus)
                    waiting.append(other)
    for bus in reversed(order):
        if bus in above:
            size[above[bus][1]] += size[bus]
            crossing[above[bus][1]] ^= crossing[bus]
    for bus, (line, up) in above.items():
        if not crossing[bus]:
            ends = {bus: size[bus], up: size[island[bus]] - size[bus]}
            a, b = sorted(ends)
            yield line, a, b, ends[a], ends[b]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Line]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batch(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def critical_lines(lines: DataFrame) -> DataFrame:
    """Lines whose loss leaves no path between their ends: ``LinNum``, its end buses
    ``BarA`` (the smaller number) and ``BarB``, and ``BarrasA`` and ``BarrasB``, the
    number of buses still joined to each, itself included.

    A line is its number with its two ends, in either order; another number between
    the same buses is a parallel line.  Rows that lack an end or name one bus twice
    are no lines.
    """
    named = lines.where("BarA <> BarB").select(
        "LinNum", F.least("BarA", "BarB").alias("BarA"), F.greatest("BarA", "BarB").alias("BarB")).distinct()

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, spare = spanning_lines(_lines(batches))
        yield from _batch(tree + spare, ["LinNum", "BarA", "BarB"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batch(splits(_lines(batches)), ["LinNum", "BarA", "BarB", "BarrasA", "BarrasB"])

    return named.mapInArrow(thin_out, LINE_SCHEMA).repartition(1).mapInArrow(
        find, f"{LINE_SCHEMA}, BarrasA long, BarrasB long")
