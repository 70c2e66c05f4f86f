"""Exact copies, vector codes and whitening against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispatchlake.llm import exact_copies, group_totals, over_tables, vector_codes, whitening
from dispatchlake.llm.exact_copies import build_levels, slots

DOCS = "doc_id bigint, text string, digest string, keep_id string"
VECTORS = "vec_id bigint, embedding array<float>, label int, error string"


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 30_000])
def test_every_digest_has_a_slot_of_its_own(n):
    words = np.random.default_rng(n).integers(0, 2**63, (n, 4), dtype=np.uint64)
    words[: n // 2, :3] = 5  # digests that differ in their last 64 bits alone
    levels = build_levels(words)
    assert sorted(slots(words, levels)) == list(range(n))
    others = slots(words + np.uint64(1), levels)
    assert others.min(initial=-1) >= -1 and others.max(initial=-1) < max(n, 1)


def _groups(rows):
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[text or ""].append(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        ids = texts[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_digests,large", [(10**6, 2000), (20, 3)])
@pytest.mark.parametrize("historical", ["doc_id < 200", "doc_id % 3 = 0", "true", "false", "null"])
def test_exact_copies_whatever_the_history(spark, monkeypatch, shard_digests, large, historical):
    monkeypatch.setattr(exact_copies, "SHARD_DIGESTS", shard_digests)
    monkeypatch.setattr(group_totals, "LARGE_GROUPS", large)
    rng = random.Random(2)
    texts = [None, "", " ", "a", "a ", "A", "é", "é", "x" * 50_000, *(f"text {i}" for i in range(150))]
    rows = [(i, rng.choice(texts), "d", None) for i in range(400)]
    rows += [(i, "many copies", None, "k") for i in range(400, 700)] + [(699, "many copies", None, "k"), (None, "a", "", ""), (None, "lost", "", "")]
    rng.shuffle(rows)
    got = exact_copies.exact_copies(spark.createDataFrame(rows, DOCS), F.expr(historical).cast("boolean"))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _groups(rows)


def test_exact_copies_of_no_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []


def _made_up_vectors(n, width=32, seed=4):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.2, (n, width)) * rng.choice([0.2, 1], (n, 1))
    vectors[n // 2: n // 2 + n // 3] = vectors[0]  # a third are copies
    vectors[-3:] = 0
    rows = [(int(i), v.astype(np.float32).tolist(), None if i % 5 == 0 else int(i % 3), "e") for i, v in enumerate(vectors)]
    odd = [(10**6, None, 1, ""), (10**6 + 1, [None] * width, 1, ""), (10**6 + 2, [float("nan")] * width, None, ""),
           (10**6 + 3, [float("inf"), *[0.0] * (width - 1)], 1, "")]
    random.Random(seed).shuffle(rows)
    return rows, odd


def _plain_codes(rows, parts=16, entries=64):
    """Every part held against every entry."""
    rows = sorted(rows)
    points = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)

    for _ in range(2):
        codes = nearest()
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                of = points[codes[:, p] == e, p]
                books[p, e] = of.sum(0) // len(of)
    codes = nearest()
    error = sum(((points[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts)).tolist()
    by_label = defaultdict(int)
    for row, e in zip(rows, error, strict=True):
        by_label[row[2]] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return [(r[0], bytes(c.tolist()).hex(), e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, error, strict=True)]


@pytest.mark.parametrize("n,large", [(900, 2000), (900, 2), (40, 2000)])
def test_codes_equal_those_of_exhaustive_comparison(spark, monkeypatch, n, large):
    monkeypatch.setattr(group_totals, "LARGE_GROUPS", large)
    rows, odd = _made_up_vectors(n)
    got = vector_codes.compress(spark.createDataFrame(rows + odd, VECTORS))
    assert sorted(tuple(r) for r in got.collect()) == _plain_codes(rows)


def test_cover_trees_hold_what_they_promise():
    rows, _ = _made_up_vectors(400)
    vectors = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64)
    trees = vector_codes.CoverTrees.from_bytes(vector_codes.CoverTrees.build(vectors).to_bytes())
    assert (trees.points == vectors.reshape(-1, 2)[trees.origin]).all()
    reach = None
    for starts, centres, radii in trees.levels:
        assert starts[0] == 0 and starts[-1] == len(trees.points)
        reach = radii.max() if reach is None else reach / 2
        assert radii.max() <= reach
        for begin, end, centre, radius in zip(starts, starts[1:], centres, radii, strict=False):
            away = np.linalg.norm(trees.points[begin:end] - trees.points[centre], axis=1)
            assert begin <= centre < end and np.isclose(away.max(), radius)
            assert len({*(trees.origin[begin:end] % vector_codes.PARTS)}) == 1


def test_no_vectors_have_no_codes(spark):
    for rows in ([], _made_up_vectors(9)[1]):
        assert vector_codes.compress(spark.createDataFrame(rows, VECTORS)).collect() == []
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 40])
def test_products_from_bit_planes_are_exact(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, (131, 5))
    want = np.triu(values.astype(object).T @ values.astype(object))
    assert (whitening.cross_products(values, bits) == want).all()


def test_whitened_vectors_match_the_covariance(spark):
    rows, odd = _made_up_vectors(900)
    rows = [(i, [*v[:-1], v[0]], *rest) for i, v, *rest in rows]  # one dimension repeats
    got = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(5)).toPandas()
    rows.sort()
    x = np.floor(1024 * np.array([r[1] for r in rows], float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    variance, turn = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    variance, turn = variance[::-1], turn[:, ::-1]
    want = (x - sums / n) @ turn[:, :8] / np.sqrt(variance[:8])
    got = got.sort_values(["vec_id", "component"])
    assert got.component.tolist() == [*range(1, 9)] * n and (got.n == n).all()
    assert [int(d) for d in got.deviation[::8]] == ((n * x - sums) ** 2).sum(1).tolist()
    white = got.whitened.to_numpy().reshape(n, 8)
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-8
    assert np.allclose(got.explained[:8], variance[:8] / variance.sum(), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 7), 1.0, 2.0 * (i % 7)], 0, "") for i in range(50)] + [(99, [], 0, ""), (98, [3.0], 0, "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(got) == 52 * len({r.component for r in got}) and {r.component for r in got} <= {1, 2, 3}
    assert whitening.whiten(spark.createDataFrame(rows[:1], VECTORS)).collect() == []


def test_large_numbers_are_squared_exactly():
    values = np.array([[2**50 + 12345, -(2**49) - 7], [3, -4]])
    assert whitening._squared(values).tolist() == [sum(int(v) ** 2 for v in row) for row in values]


def test_queries_cover_whole_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = over_tables.exact_copy_groups(spark, odd).collect()
    assert sorted((tuple(r) for r in got), key=str) == _groups([tuple(r) for r in docs])
