"""Exact copies of texts, found by a minimal perfect hash over digests.

A corpus grows by deliveries, and each has to be held against everything that
came before.  The history is kept as an index: its distinct digests are dealt
into shards, and in each shard a minimal perfect hash gives every digest a slot
of its own, without gaps.  A slot holds the full digest, the document that stays
and the number of copies.  A digest that arrives is looked up in its slot: if the
32 bytes there are the same it repeats the history, if not it is new, and new
digests are grouped among themselves.

Texts never move.  They are read once and leave a digest; what is shuffled are
digests, one for each text and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.group_totals import with_group_totals
from dispatchlake.llm.hashing import mixed
from dispatchlake.session import ensure_checkpoint_dir

#: Digests in a shard, about, those of the index and those looked up in it; a slot takes 48 bytes.
SHARD_DIGESTS = 250_000
INDEX_SCHEMA = "shard long, levels array<binary>, digests binary, keep array<long>, copies array<long>"


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest in a level of the hash, from all of its 256 bits."""
    step = np.uint64(2 * level + 1)
    place = np.full(len(words), step)
    for word in words.T:
        place = mixed((place ^ word) * step)
    return (place % np.uint64(size)).astype(np.int64)


def _words(digests: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def build_levels(words: np.ndarray) -> list[np.ndarray]:
    """Bit sets of a minimal perfect hash over distinct digests.

    Each level has two places for every digest still without one.  Digests alone
    at their place stay there; the others go on to the next level.
    """
    levels = []
    while len(words):
        size = 2 * len(words) + 6 & -8
        place = _places(words, len(levels), size)
        taken = np.bincount(place, minlength=size) == 1
        levels.append(np.packbits(taken))
        words = words[~taken[place]]
    return levels


def slots(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest, from 0.  Digests the hash was not built over get any
    slot, or -1."""
    found, before = np.full(len(words), -1), 0
    for level, packed in enumerate(levels):
        taken = np.unpackbits(packed)
        open_ = np.flatnonzero(found < 0)
        place = _places(words[open_], level, len(taken))
        here = taken[place] == 1
        found[open_[here]] = before + np.cumsum(taken)[place[here]] - 1
        before += int(taken.sum())
    return found


def _index_shard(key: tuple, groups: pa.Table) -> pa.Table:
    words = _words(b"".join(groups["digest"].to_pylist()))
    levels = build_levels(words)
    order = np.argsort(slots(words, levels))
    by_slot = groups.take(order)
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int64()),
        "levels": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary())),
        "digests": pa.array([words[order].tobytes()], pa.binary()),
        "keep": pa.array([by_slot["keep_id"].to_pylist()], pa.list_(pa.int64())),
        "copies": pa.array([by_slot["copies"].to_pylist()], pa.list_(pa.int64()))})


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """The index over distinct digests, one row for each shard.

    ``groups`` has ``digest``, ``keep_id`` and ``copies``.  The result can be stored
    as a table and used for later deliveries.
    """
    return groups.groupBy(_shard(shards).alias("shard")).applyInArrow(_index_shard, INDEX_SCHEMA)


def look_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``groups`` of an arriving delivery with ``known_id`` and ``known_copies`` of
    the same text in the history, null for texts that are new."""
    def match(key: tuple, arriving: pa.Table, shard: pa.Table) -> pa.Table:
        known = copies = pa.nulls(arriving.num_rows, pa.int64())
        if arriving.num_rows and shard.num_rows:
            levels, digests = (shard[c][0].as_py() for c in ("levels", "digests"))
            words = _words(b"".join(arriving["digest"].to_pylist()))
            slot = slots(words, [np.frombuffer(level, np.uint8) for level in levels])
            found = (slot >= 0) & (_words(digests)[slot] == words).all(axis=1)
            slot = pa.array(slot, pa.int64(), mask=~found)
            known, copies = (shard[c][0].values.take(slot) for c in ("keep", "copies"))
        return arriving.select(["digest", "keep_id", "copies"]).append_column("known_id", known).append_column(
            "known_copies", copies)

    keyed = groups.withColumn("shard", _shard(shards))
    return keyed.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        match, "digest binary, keep_id long, copies long, known_id long, known_copies long")


def exact_copies(docs: DataFrame, historical: Column, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """For every row the document that stays of all with the same text.

    ``historical`` is a condition on the rows: those for which it holds make up the
    index, all others are looked up in it.  The condition decides which way a copy
    is found, never the result.

    Returns the id column, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal if identical byte
    for byte; a null text counts as empty.  Rows that repeat an id with its text are
    copies of each other and stay or go together; rows without an id stay only if
    no row of their group has one.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest"),
                       F.coalesce(historical, F.lit(False)).alias("old")).checkpoint()
    grouped = rows.groupBy("old", "digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("copies")).checkpoint()
    history, arriving = (grouped.where(c).drop("old") for c in ("old", "not old"))
    shards = -(-grouped.count() // SHARD_DIGESTS) or 1
    matched = look_up(arriving, build_index(history, shards), shards)
    # Texts of the history that did not come again stand as they are.
    again = matched.where("known_copies IS NOT NULL").select(
        "digest", F.greatest("keep_id", "known_id").alias("keep_id"),
        (F.col("copies") + F.col("known_copies")).alias("copies"))
    new = matched.where("known_copies IS NULL").select("digest", "keep_id", "copies")
    groups = new.unionByName(again).unionByName(history).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max("copies").alias("copies"))
    return with_group_totals(rows.drop("old"), "digest", groups, "copies").select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
