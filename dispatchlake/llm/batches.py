"""Working through Arrow batches in slices that hold a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text a worker handles at a time; a single longer text is handled alone.
SLICE_BYTES = 2_000_000


def row_slices(batches: Iterator[pa.RecordBatch], column: int = 1,
               slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in slices with about ``slice_bytes`` in one column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths, dtype=np.int64) // slice_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, stop - start)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """First column and the texts of the second, a slice at a time."""
    for part in row_slices(batches):
        yield part.column(0), part.column(1).to_pylist()
