"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: the state is the number of open sequences for each
gap left at their end.  A document goes where the sum of the squares of these
numbers becomes smallest, which keeps a variety of gaps at hand, so later
documents find one that they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.batches import text_slices
from dispatchlake.llm.bpe import text_encoder
from dispatchlake.session import ensure_checkpoint_dir

CAPACITY = 2048
END = 0  # id that closes every document
#: Pieces that one task packs together.
GROUP = 2500


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, longest pieces first.

    A new sequence is begun only for a piece that fits nowhere.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    begun = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:]) + size
        if len(gaps):
            left = gaps - size
            change = np.where(left > 0, 2 * (count[left] - count[gaps]) + 2, 1 - 2 * count[gaps])
            gap = int(gaps[change.argmin()])
            count[gap] -= 1
            sequence[i] = open_at[gap].pop()
        else:
            gap, sequence[i] = capacity, begun
            begun += 1
        offset[i] = capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_at[gap - size].append(int(sequence[i]))
    return sequence, offset


def pieces(docs: DataFrame, spec_json: str, capacity: int = CAPACITY, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Tokenise every text, close it with ``END`` and cut it into pieces of at
    most ``capacity`` tokens; of several pieces only the first may be shorter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(spec_json, by_library=True), np.array([END], "<u4").tobytes()
        for key, texts in text_slices(batches):
            rows = []
            for row, ids in enumerate(encoder.encode(texts)):
                ids += end
                total = len(ids) // 4
                stops = range(total - (total - 1) // capacity * capacity, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            row, *numbers = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [key.take(row), numbers[0].cast(pa.int32()), *numbers[1:]],
                [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, spec_json: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns per piece ``id_col``, ``piece`` (from 0), ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``
    (place in the sequence, without gaps).  Null and empty texts take one token,
    the closing one.  Repeated rows are packed each on their own; an empty
    table gives an empty result.  Pieces are packed in groups of about
    ``GROUP``, so the tasks stay the same size as the input grows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, spec_json, capacity, id_col, text_col).checkpoint()
    cut = cut.withColumn("sequence_id", F.monotonically_increasing_id())
    part = F.col("length") < capacity
    groups = max(1, round(cut.where(part).count() / GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("sequence_id")
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        number = -1 - (group.pop("_group").to_numpy() * (1 << 32) + sequence)
        return group.assign(sequence_id=number, offset=offset)

    full = cut.where(~part).withColumn("offset", F.lit(0).cast("long"))
    packed = cut.where(part).withColumn("_group", F.pmod("sequence_id", F.lit(groups)))
    return packed.groupBy("_group").applyInPandas(place, full.schema).unionByName(full)
