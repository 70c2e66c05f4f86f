"""Remove long passages that occur more than once in a collection of texts.

A passage is a string of ``LENGTH`` bytes.  Whether two places begin the same
passage is settled as in prefix doubling: places are ranked by the string that
starts there, unique ranks drop out, and the rest are ranked again by a string
twice as long.  Ranks are 64-bit fingerprints, so equal strings get equal ranks
in every task, and Spark brings equal ranks together.

1. The first pass ranks half passages, and only at anchors.  The anchor of a
   passage is the half passage inside it with the least fingerprint, so equal
   passages have equal anchors; neighbouring passages mostly share one, which
   leaves about one place in fifty.
2. Passages of an anchor are neighbours and make up a span.  If a whole span
   occurs twice, so do all its passages.
3. Only anchors found in differing spans have their passages ranked at full
   length, once for every distinct span: first in blocks, by what the passages
   of a block have in common, then one by one where a block is not unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.batches import row_slices
from dispatchlake.llm.hashing import Fingerprints, mixed
from dispatchlake.session import ensure_checkpoint_dir, sized_broadcast, within_rows

LENGTH = 200
HALF = LENGTH // 2
#: Neighbouring passages that are ranked together before they are ranked one by one.
BLOCK = 8
#: Stretches up to which their list, some 40 bytes each, is broadcast to the texts.
MAX_BROADCAST = 1_500_000
#: Fingerprints up to which their list, some 24 bytes each, is broadcast to the spans.
MAX_PRINTS = 4_000_000
#: Bytes of one text that are looked at together.
SEGMENT = 1 << 22


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def spans(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans of a text: place of the first passage, number of passages,
    fingerprint of the anchor and fingerprint of the span around it."""
    found = [np.zeros((4, 0), np.int64)]
    for start in range(0, max(0, len(data) - LENGTH + 1), SEGMENT):
        part = data[start:start + SEGMENT + LENGTH - 1]
        prints = Fingerprints(part)
        ranks = prints.of_length(HALF)
        low = np.uint64(2 * SEGMENT - 1)
        anchor = _least((ranks & ~low) | np.arange(len(ranks), dtype=np.uint64), LENGTH - HALF + 1) & low
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, len(anchor)))
        anchor = anchor[first].astype(np.int64)
        whole = prints.of(first, first + count + LENGTH - 1)
        whole = mixed(whole + (anchor - first).astype(np.uint64))
        found.append(np.stack([first + start, count, ranks[anchor].view(np.int64), whole.view(np.int64)]))
    return tuple(np.concatenate(found, axis=1))


def _bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in row_slices(batches):
        texts = part.column(1).cast(pa.binary()).to_pylist()
        yield part, [np.frombuffer(t or b"", np.uint8) for t in texts]


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in _bytes(batches):
        found = [spans(t) for t in texts]
        node = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(node), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
            ["node", "start", "passages", "anchor", "span"])


def _ranks(of_blocks: bool):
    """Rank the passages of the listed stretches, or blocks of ``BLOCK`` passages by
    what these have in common, aligned with the anchor as equal passages are."""
    def places(text: np.ndarray, prints: Fingerprints, start: int, passages: int, anchor: int):
        if not of_blocks:
            at = np.arange(start, start + passages)
            return at, np.ones(passages, np.int64), at, at + LENGTH
        last = start + passages - 1
        reach = np.arange(last, min(start + LENGTH - HALF, len(text) - HALF) + 1)
        at = reach[np.argmax(prints.of(reach, reach + HALF).view(np.int64) == anchor)]
        blocks = np.arange((at - last) // BLOCK, (at - start) // BLOCK + 1)
        end = np.minimum(last, at - BLOCK * blocks)
        first = np.maximum(start, at - BLOCK * blocks - (BLOCK - 1))
        core = at - BLOCK * blocks
        return first, end - first + 1, core, core + LENGTH - (BLOCK - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _bytes(batches):
            for node, text, listed in zip(part.column(0), texts, part.column(2).to_pylist(), strict=True):
                prints = Fingerprints(text)
                found = [places(text, prints, x["start"], x["passages"], x["anchor"]) for x in listed]
                start, passages, a, b = (np.concatenate(c) for c in zip(*found, strict=True))
                once = np.repeat([not x["twice"] for x in listed], [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a), node.as_py())), pa.array(start), pa.array(passages),
                     pa.array(prints.of(a, b).view(np.int64)), pa.array(~once)],
                    ["node", "start", "passages", "rank", "twice"])
    return run


def merged(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that stretches in any order make up together."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate((start + length)[order])
    opens = np.concatenate([[True], start[1:] > reach[:-1]])
    return start[opens], reach[np.append(opens[1:], True)]


def _merge_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [merged(*(f.to_numpy() for f in listed.values.flatten())) for listed in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([r[k] for r in runs], pa.list_(pa.int64())) for k in (0, 1))],
            ["node", "starts", "ends"])


def _runs(stretches: DataFrame) -> DataFrame:
    """The runs that stretches (``node``, ``start``, ``length``) make up in each text."""
    return stretches.groupBy("node").agg(F.collect_set(F.struct("start", "length")).alias("stretches")).mapInArrow(
        _merge_stretches, "node long, starts array<long>, ends array<long>")


def _ranked_again(texts: DataFrame, stretches: DataFrame, of_blocks: bool) -> DataFrame:
    """Of the stretches (``node``, ``start``, ``passages``, ``anchor``, ``twice``),
    the passages or blocks whose rank is not unique."""
    if of_blocks:
        listed = stretches.groupBy("node").agg(
            F.collect_set(F.struct("start", "passages", "anchor", "twice")).alias("listed"))
    else:  # neighbouring blocks become one stretch again
        listed = _runs(stretches.select("node", "start", F.col("passages").alias("length"))).select(
            "node", F.expr("""transform(arrays_zip(starts, ends), x -> named_struct(
                'start', x.starts, 'passages', x.ends - x.starts, 'anchor', 0L, 'twice', false))""").alias("listed"))
    listed = listed.checkpoint()
    if (listed.agg(F.sum(F.size("listed"))).first()[0] or 0) <= MAX_BROADCAST:
        listed = F.broadcast(listed)
    ranked = texts.join(listed, "node").select("node", "text", "listed").mapInArrow(
        _ranks(of_blocks), "node long, start long, passages long, rank long, twice boolean").checkpoint()
    place = F.xxhash64("node", "start")  # the same in every copy of a text
    again = ranked.groupBy("rank").agg(F.min(place).alias("a"), F.max(place).alias("b")).where(
        "a <> b").select("rank")
    return ranked.join(again, "rank").withColumn("anchor", F.lit(0).cast("long"))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """Runs to remove from texts (``node``, ``text``) that share a node if they
    are equal: ``node`` and the arrays ``starts`` and ``ends``."""
    found = texts.mapInArrow(
        _find_spans, "node long, start long, passages long, anchor long, span long")
    repeated = found.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    found = found.join(sized_broadcast(repeated, MAX_PRINTS), "anchor").checkpoint()

    kinds = found.groupBy("span").agg(
        (F.count("*") > 1).alias("twice"),
        F.min(F.struct("node", "start", "passages", "anchor")).alias("one")).select(
        "span", "twice", "one.*").checkpoint()
    mixed_anchors = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    unsure = kinds.join(mixed_anchors, "anchor").select(
        "node", "start", "passages", "anchor", "twice").checkpoint()
    blocks = _ranked_again(texts, unsure, of_blocks=True).checkpoint()
    single = _ranked_again(texts, blocks, of_blocks=False).select(
        "node", "start", F.lit(LENGTH).cast("long").alias("length"))

    sure = found.join(sized_broadcast(kinds.where("twice").select("span"), MAX_PRINTS), "span").select(
        "node", "start", (F.col("passages") + (LENGTH - 1)).alias("length"))
    return _runs(sure.unionByName(single)).checkpoint()


def remove_repeats(docs: DataFrame, text_col: str = "text", digests: bool = False) -> DataFrame:
    """Remove from every text each byte that lies in a 200-byte string which
    also starts anywhere else, in another row or in the same one.

    Strings are judged on the texts as given, in UTF-8.  Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the remaining bytes);
    with ``digests`` the text column goes and ``kept_sha256`` stands for
    ``kept``; columns of these names are replaced.  Null counts as empty, and texts under 200 bytes stay whole.  Of
    rows that repeat none is kept back: each holds strings of the other.
    Other columns stay as they are; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    gone = repeated_stretches(docs.select(F.xxhash64(text).alias("node"), text.alias("text")))
    gone = gone.select(F.col("node").alias("_node"), F.struct("starts", "ends").alias("_gone"))
    joined = docs.withColumn("_node", F.xxhash64(text))
    if within_rows(gone):  # texts that stay whole need not be shuffled
        touched = F.broadcast(gone.select("_node"))
        whole = joined.join(touched, "_node", "left_anti")
        joined = joined.join(touched, "_node", "left_semi").join(gone, "_node").unionByName(
            whole, allowMissingColumns=True)
    else:
        joined = joined.join(gone, "_node", "left")
    result, kind = ("kept_sha256", "string") if digests else ("kept", "binary")
    made = {"n_bytes", "n_removed", "n_spans", result} | ({text_col} if digests else set())
    others = [c for c in docs.columns if c not in made]
    joined = joined.select("_gone", text.alias("_text"), *others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _bytes(batches):
            rows = []
            for data, listed in zip(texts, part.column(0), strict=True):
                runs = listed.as_py() or {"starts": [], "ends": []}
                # What stays lies between the end of one run and the start of the next.
                kept = b"".join(data[a:b].tobytes() for a, b in
                                zip([0, *runs["ends"]], [*runs["starts"], len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(runs["starts"]),
                             hashlib.sha256(kept).hexdigest() if digests else kept))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[2:], *(pa.array(c) for c in zip(*rows, strict=True))],
                [*part.schema.names[2:], "n_bytes", "n_removed", "n_spans", result])

    schema = joined.drop("_gone", "_text").schema
    for name, of in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), (result, kind)):
        schema = schema.add(name, of)
    return joined.mapInArrow(run, schema)
