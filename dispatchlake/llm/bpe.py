"""Byte pair encoding by speculation and verification.

A word is first cut greedily into the longest tokens of the vocabulary.  That
proposal is the true encoding exactly when no pair of neighbouring tokens
would have been joined across their border by an earlier merge, and whether
two tokens can stand side by side depends on those two tokens alone.  So all
neighbouring pairs of a batch of words are tested at once with array
operations, and only words with a failing pair are merged step by step.

Encodings equal those of the ``tokenizers`` library for the same file, with
special tokens recognised in the text and none added.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tiktoken import Encoding

from dispatchlake.llm.batches import text_slices

NEVER = 1 << 40
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Letters by which the longest possible token at a place is looked up.
BEGINNING = 4
#: Letters up to which failing words are merged together in one array.
SHORT_WORD = 32
#: White space as Unicode defines it; Python's own ``\s`` has four control characters more.
SPACE = "\t-\r \x85\xa0  -     　"

ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Words of byte-level vocabularies in a chunk, which has white space at its start only.
BYTE_WORDS = rf"{ENDINGS}| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+"


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [hidden.get(b, chr(b)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges of one tokenizer file, with the three steps:
    :meth:`propose`, :meth:`compatible` and exact merging."""

    def __init__(self, spec: dict):
        model, self.letters = spec["model"], byte_letters()
        vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *special.values()]) + 1
        self.pieces = [""] * size
        for text, i in [*vocab.items(), *special.items()]:
            self.pieces[i] = text
        self.vocab = vocab
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.joined: dict[tuple[int, int], tuple[int, int]] = {}
        twice = set()
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            if max(self.rank[a], self.rank[b]) >= rank:
                raise ValueError("merges must follow the merges that make their parts")
            self.joined.setdefault((a, b), (rank, whole))
            if self.rank[whole] >= 0:
                twice.add(whole)
            else:
                self.left[whole], self.right[whole], self.rank[whole] = a, b, rank
        codes = np.array([a * size + b for a, b in self.joined], np.int64)
        order = np.argsort(codes)
        self.codes = codes[order]
        self.ranks, self.wholes = np.array(list(self.joined.values()), np.int64)[order].T
        self.size = size
        self._keep_reachable(twice)

    def _keep_reachable(self, twice: set[int]) -> None:
        """Propose only tokens that their own text is merged into."""
        made = np.flatnonzero(self.rank >= 0)
        fine = np.ones(self.size, bool)
        fine[made] = self.compatible(self.left[made], self.right[made], 2 * self.rank[made])
        fine[list(twice)] = False
        for t in made[np.argsort(self.rank[made])].tolist():
            fine[t] &= fine[self.left[t]] and fine[self.right[t]]
        self.proposed = {text: i for text, i in self.vocab.items() if fine[i]}
        self.longest: dict[str, int] = {}  # of the tokens that begin with given letters
        for text in self.proposed:
            text = text.removesuffix(self.suffix)
            if len(text) >= BEGINNING:
                start = text[:BEGINNING]
                self.longest[start] = max(len(text), self.longest.get(start, 0))

    def symbols(self, word: str) -> str:
        return "".join(map(self.letters.__getitem__, word.encode()))

    def propose(self, word: str) -> list[int]:
        """Greedy longest match over a word in byte letters."""
        found, at, end, known, longest = [], 0, len(word), self.proposed.get, self.longest.get
        while at < end:
            stop = min(end, at + longest(word[at:at + BEGINNING], BEGINNING - 1))
            token = known(word[at:] + self.suffix) if stop == end else known(word[at:stop])
            while token is None:
                stop -= 1
                token = known(word[at:stop])
            found.append(token)
            at = stop
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray,
                   until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between tokens ``a`` and ``b``.

        The pair is taken apart in reverse order of merging.  At every step
        the two parts that touch must not have had a merge of their own
        before the next merge inside either token; of equal merges the one
        further left goes first.
        """
        fine = np.ones(len(a), bool)
        live = np.arange(len(a))
        until = np.full(len(a), NEVER) if until is None else until
        while live.size:
            bad = 2 * self.merge_of(a, b)[0] < until
            fine[live[bad]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~bad & (np.maximum(rank_a, rank_b) >= 0)
            live, a, b, rank_a, rank_b = live[on], a[on], b[on], rank_a[on], rank_b[on]
            undo_a = rank_a > rank_b
            until = np.where(undo_a, 2 * rank_a, 2 * rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def merge_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (``NEVER`` if it has none) and the token it
        makes; a negative id stands for no token."""
        code = a * self.size + b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        found = (self.codes[at] == code) & (b >= 0)
        return np.where(found, self.ranks[at], NEVER), self.wholes[at]

    def letter_ids(self, word: str) -> list[int]:
        ids = [self.vocab[c] for c in word[:-1]]
        return [*ids, self.vocab[word[-1] + self.suffix]]

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """Apply merges in order of rank, then place, to many short words at once."""
        sizes = np.array([len(w) for w in words])
        width = sizes.max() + 1  # the last column stays empty
        ids = np.full((len(words), width), -1, np.int64)
        ids[np.arange(width) < sizes[:, None]] = np.fromiter(
            chain.from_iterable(map(self.letter_ids, words)), np.int64)
        rank, whole = self.merge_of(ids, np.roll(ids, -1, axis=1))
        after = np.tile(np.arange(1, width + 1), (len(words), 1))
        before = after - 2
        live = np.arange(len(words))
        while live.size:
            at = rank[live].argmin(axis=1)
            on = rank[live, at] < NEVER
            live, at = live[on], at[on]
            gone = after[live, at]
            ids[live, at] = whole[live, at]
            ids[live, gone], rank[live, gone] = -1, NEVER
            right = after[live, gone]
            after[live, at], before[live, right] = right, at
            for a, b in ((at, right), (before[live, at], at)):
                rank[live, a], whole[live, a] = self.merge_of(ids[live, a], ids[live, b])
        return [row[row >= 0].tolist() for row in ids]

    def merge_long(self, word: str) -> list[int]:
        """The same for one word of any length, with a heap of the merges that wait."""
        last = len(word) - 1
        ids = self.letter_ids(word)
        after, before = list(range(1, last + 2)), list(range(-1, last))
        joined = self.joined
        heap = [(*joined[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in joined]
        heap = [(rank, i, whole) for rank, whole, i in heap]
        heapq.heapify(heap)
        while heap:
            rank, i, whole = heapq.heappop(heap)
            j = after[i]
            if j > last or ids[i] < 0 or joined.get((ids[i], ids[j])) != (rank, whole):
                continue
            ids[i], ids[j], after[i] = whole, -1, after[j]
            if after[i] <= last:
                before[after[i]] = i
                if found := joined.get((whole, ids[after[i]])):
                    heapq.heappush(heap, (found[0], i, found[1]))
            if before[i] >= 0 and (found := joined.get((ids[before[i]], whole))):
                heapq.heappush(heap, (found[0], before[i], found[1]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words as little-endian unsigned 32-bit integers."""
        texts = [self.symbols(w) for w in words]
        found = [self.propose(t) for t in texts]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        owner = np.repeat(np.arange(len(found)), [len(ids) for ids in found])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        bad = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]).tolist()
        short = [w for w in bad if len(texts[w]) <= SHORT_WORD]
        if short:
            for w, ids in zip(short, self.merge_short([texts[w] for w in short]), strict=True):
                found[w] = ids
        for w in bad:
            if len(texts[w]) > SHORT_WORD:
                found[w] = self.merge_long(texts[w])
        data = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = list(accumulate((4 * len(ids) for ids in found), initial=0))
        return [data[i:j] for i, j in pairwise(ends)]


def byte_encoding(model: dict) -> Encoding:
    """The ``tiktoken`` encoding of a byte-level model, whose ids must follow its merges."""
    vocab, value = model["vocab"], {c: b for b, c in enumerate(byte_letters())}
    made = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if made != sorted(set(made)):
        raise ValueError("ids must follow the order of the merges")
    reachable = {*made, *(vocab[c] for c in value)}
    ranks = {bytes(map(value.__getitem__, text)): i for text, i in vocab.items() if i in reachable}
    return Encoding("byte-level", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Encodes whole texts; keeps the ids of the words it has met.

    A text is cut at white space into chunks that never share a token, so a
    chunk's ids can be reused wherever it comes up again.  New chunks are
    encoded with a :class:`MergeTable`, or by the ``tiktoken`` library if
    ``by_library`` is set, which takes byte-level vocabularies.
    """

    def __init__(self, spec_json: str, by_library: bool = False):
        spec = json.loads(spec_json)
        self.library = byte_encoding(spec["model"]) if by_library else None
        self.table = None if by_library else MergeTable(spec)
        self.special_ids = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.lowercase = spec.get("normalizer") is not None
        self.seen: dict[str, bytes] = {}
        special = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        if self.lowercase:
            self.words = regex.compile(rf"{ENDINGS}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
            self.chunks = re.compile(f"[^{SPACE}]+").findall
        else:
            self.words = regex.compile(BYTE_WORDS)
            self.chunks = re.compile(
                f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall

    def _learn(self, chunks: set[str]) -> None:
        """Encode chunks not met before."""
        fresh = list(chunks)
        if self.library:
            found = map(self.library.encode_ordinary, fresh)
            self.seen.update((c, struct.pack(f"<{len(ids)}I", *ids))
                             for c, ids in zip(fresh, found, strict=True))
            return
        if self.lowercase:  # character by character, so a capital sigma has one small form
            texts = [unicodedata.normalize("NFC", c).replace("Σ", "σ").lower() for c in fresh]
        else:
            texts = fresh
        parts = [self.words.findall(t) for t in texts]
        distinct = list({w for p in parts for w in p})
        ids = dict(zip(distinct, self.table.encode_words(distinct), strict=True))
        self.seen.update((c, b"".join([ids[w] for w in p]))
                         for c, p in zip(fresh, parts, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is an empty text."""
        cut = []
        for text in texts:
            text = text or ""
            if self.special and "<" in text and self.special.search(text):
                parts = self.special.split(text)
                cut.append([c for i, p in enumerate(parts) for c in ([p] if i % 2 else self.chunks(p))])
            else:
                cut.append(self.chunks(text))
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        if not self.seen:
            self.seen.update((t, np.array([i], "<u4").tobytes())
                             for t, i in self.special_ids.items())
        fresh = set().union(*cut).difference(self.seen)
        if fresh:
            self._learn(fresh)
        return [b"".join(map(self.seen.__getitem__, chunks)) for chunks in cut]

    def decode(self, ids: bytes) -> str:
        """Text of ids: the tokens as the vocabulary writes them with a space
        between for word vocabularies, else the bytes they stand for."""
        pieces = map(self.table.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if self.lowercase:
            return " ".join(pieces)
        value = {c: b for b, c in enumerate(self.table.letters)}
        return bytes(value[c] for c in "".join(pieces)).decode(errors="replace")


@lru_cache(maxsize=1)
def text_encoder(spec_json: str, by_library: bool = False) -> TextEncoder:
    """The worker's encoder, which keeps the words it has met from task to task."""
    return TextEncoder(spec_json, by_library)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (the folder that
    ``TOKENIZER_DIR`` names, if not given), read where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_and_decode(docs: DataFrame, spec_json: str, id_col: str = "doc_id",
                      text_col: str = "text", digests: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``id_col``, ``n_tokens`` and, by default, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``; with ``digests`` their SHA-256
    digests ``ids_sha256`` and ``decoded_sha256`` instead, so nothing as long
    as the text leaves the worker.  One row comes out for each that went in:
    null and empty texts have no ids, repeated rows and null ids stay, other
    columns are ignored, an empty table gives an empty result.
    """
    names = ("ids_sha256 string, decoded_sha256 string" if digests
             else "ids binary, decoded string")
    hexed: Callable[[bytes], str] = lambda data: hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec_json)
        for key, texts in text_slices(batches):
            ids = encoder.encode(texts)
            decoded = [encoder.decode(i) for i in ids]
            if digests:
                both = [[hexed(i) for i in ids], [hexed(t.encode()) for t in decoded]]
            else:
                both = [ids, decoded]
            yield pa.RecordBatch.from_arrays(
                [key, pa.array([len(i) // 4 for i in ids], pa.int64()), *map(pa.array, both)],
                [id_col, "n_tokens", *(n.split()[0] for n in names.split(", "))])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, {names}")
