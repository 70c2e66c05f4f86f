"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

1. Equal texts are one class from the start.
2. A MinHash LSH forest finds candidates.  Each tree orders the documents by a
   signature of ``DEPTH`` hash values, and documents that share a prefix lie
   together.  Prefixes start at full depth and are shortened until documents
   at the threshold meet in some tree with the target probability.
3. Documents that meet are linked to the first of their prefix group only, so
   a group of any size gives as many links as it has members.  Connected
   candidates form a cluster.
4. Within a cluster, every pair is verified exactly on its sets of n-grams.
   Large clusters are dealt out as pairs of blocks, and each block pair
   returns one row per document, never one per pair.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.batches import text_slices
from dispatchlake.llm.hashing import Fingerprints, mixed
from dispatchlake.operators.network import connected_components

NGRAM = 5
TREES = 32
DEPTH = 12
#: Documents of a cluster that are compared with each other in one go.
BLOCK = 256

#: What a character is to words: it stands between them, is part of one, is one by itself, or
#: belongs to the character before it.
BETWEEN, PART, ALONE, MARK = range(4)
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and ideographs.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF),
            (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
            (0x20000, 0x3FFFF))
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, (TREES * DEPTH, 1), dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 2**32, (TREES * DEPTH, 1), dtype=np.uint32)


def prefix_depth(threshold: float, recall: float) -> int:
    """Longest prefix at which two documents of similarity ``threshold`` share
    one in at least one tree with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


@cache
def _kinds() -> np.ndarray:
    """What every Unicode character is to words, by code point."""
    by_category = {"L": PART, "N": PART, "Mn": MARK, "Mc": MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    kinds = np.array([by_category.get(c) or by_category.get(c[0], BETWEEN) for c in categories], np.uint8)
    for first, last in UNSPACED:
        script = kinds[first:last + 1]
        script[script == PART] = ALONE
    for first, last in ((0xFE00, 0xFE0F), (0xE0100, 0xE01EF)):  # these only choose a glyph
        kinds[first:last + 1] = BETWEEN
    return kinds


def word_edges(text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word of a text, and the byte after its last; ``data`` is the text in UTF-8."""
    codes = data if text.isascii() else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = np.zeros(len(codes) + 2, np.uint8)
    kinds[1:-1] = _kinds()[codes]
    before, at = kinds[:-1], kinds[1:]
    edge = (before == BETWEEN) != (at == BETWEEN)
    if codes is data:
        edges = np.flatnonzero(edge)
        return edges[::2], edges[1::2]
    edge |= (at == ALONE) | ((at == PART) & (before == ALONE))
    places = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return places[edge & (at != BETWEEN)], places[edge & (before != BETWEEN)]


def ngrams(text: str | None) -> np.ndarray:
    """Distinct hashes of the runs of five words, letters and digits in lower
    case; a shorter text is one run.  In scripts without spaces every character
    counts as a word.  No words, no hashes."""
    text = (text or "").lower()
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = word_edges(text, data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = Fingerprints(data).of(starts, ends)
    size = min(NGRAM, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mixed(runs + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def prefix_keys(grams: np.ndarray, depth: int) -> np.ndarray:
    """One key per tree: a hash of the tree and the first ``depth`` values of its signature."""
    rows = (np.arange(TREES)[:, None] * DEPTH + np.arange(depth)).ravel()
    factors, terms = _FACTORS[rows], _TERMS[rows]
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(rows), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        values = low[at:at + 1024] * factors
        values += terms
        np.minimum(least, values.min(axis=1), out=least)
    keys = np.arange(TREES, dtype=np.uint64)
    for value in least.reshape(TREES, depth).T:
        keys = mixed(keys + value)
    return keys.view(np.int64)


def _signatures(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, texts in text_slices(batches):
            grams = [ngrams(t) for t in texts]
            keys = [prefix_keys(g, depth) if len(g) else np.zeros(0, np.int64) for g in grams]
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [node, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                ["node", "keys"])
    return run


def verify(grams: list[np.ndarray], first: int, threshold: float) -> np.ndarray:
    """Pairs that reach the threshold, as a symmetric matrix.

    ``first`` documents make up the first block; if there is a second, only
    pairs between the two blocks count.
    """
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    values, column, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = seen > 1
    place = np.cumsum(shared) - 1
    on = shared[column]
    owner, column = owner[on], place[column[on]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(grams), len(grams)), np.float32)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(grams), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    sizes = np.array([len(g) for g in grams], np.float64)
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(linked, False)
    if first < len(grams):
        linked[:first, :first] = linked[first:, first:] = False
    return linked


def _links(threshold: float):
    """Verify block pairs that arrive sorted, each as a run of rows."""
    def answer(nodes: list[int], sides: list[int], texts: list[str]):
        order = np.argsort(sides, kind="stable")
        nodes = np.array(nodes, np.int64)[order]
        linked = verify([ngrams(texts[i]) for i in order], int(np.sum(np.array(sides) == 0)), threshold)
        counts = linked.sum(axis=1)
        near = np.where(linked, nodes[None, :], np.iinfo(np.int64).max).min(axis=1)
        root = np.minimum(near, nodes)
        for _ in range(len(nodes)):  # least label within the block pair
            label = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (label == root).all():
                break
            root = label
        on = counts > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[on]), pa.array(root[on]), pa.array(counts[on].astype(np.int64))],
            ["src", "dst", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, ([], [], [])
        for batch in batches:
            for *key, side, node, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != now:
                    if held[0]:
                        yield answer(*held)
                    now, held = key, ([], [], [])
                for values, value in zip(held, (node, side, text), strict=True):
                    values.append(value)
        if held[0]:
            yield answer(*held)
    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and links of every document.

    Returns per row ``id_col``, ``class_id`` (least id among the documents
    connected by links or equal texts), ``n_links`` (other distinct texts with
    a similarity of at least ``threshold``) and ``n_copies`` (other rows with
    the same text).  Texts without words are linked to nothing and equal only
    to themselves character by character; null counts as empty.  Rows that
    repeat are copies.  Null ids stay and never name a class unless all its
    ids are null.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))
    depth = prefix_depth(threshold, recall)
    signed = rows.select("node", "text").mapInArrow(_signatures(depth), "node long, keys array<long>")
    keys = signed.groupBy("node").agg(F.first("keys").alias("keys")).select(
        "node", F.explode("keys").alias("key"))
    keys = keys.checkpoint()
    heads = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).where(
        "head < last").select("key", "head")
    pairs = keys.join(heads, "key").where("node <> head").select(
        F.col("node").alias("src"), F.col("head").alias("dst"))
    clusters = connected_components(pairs)

    sizes = clusters.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "label").withColumn(
        "block", F.pmod(F.hash("node"), F.col("blocks")))
    texts = rows.join(placed, "node").groupBy("node").agg(
        F.first("label").alias("label"), F.first("block").alias("block"),
        F.first("blocks").alias("blocks"), F.first("text").alias("text"))
    dealt = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "text")
    order = ["label", "a", "b"]
    found = dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        _links(threshold), "src long, dst long, n long").checkpoint()

    links = found.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(found).join(links, "node")
    texts = rows.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).join(
        classes, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = texts.groupBy("label").agg(F.min("first_id").alias("class_id"))
    rated = texts.join(first, "label").select("node", "class_id", "n_links", "copies")
    return rows.select("id", "node").join(rated, "node").select(
        F.col("id").alias(id_col), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"))
