"""Vector codes against plain nearest-entry rounds over all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tracewise.llm import vector_codes
from tracewise.llm.vector_codes import BoxTree, Codebook

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Code, error and group error by key, and the codebooks' digest, from full distance tables."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    scaled = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 1024).astype(np.int64)
    codes, error, books = [""] * len(kept), np.zeros(len(kept), np.int64), []
    for part in np.split(scaled, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            nearest = ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)
            for e in set(nearest.tolist()):
                book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        distance = ((part[:, None] - book[None]) ** 2).sum(2)
        codes = [c + f"{e:02x}" for c, e in zip(codes, distance.argmin(1))]
        error += distance.min(1)
        books.append(book)
    groups = {}
    for (_, _, label), e in zip(kept, error.tolist()):
        groups[label] = groups.get(label, 0) + e
    digest = vector_codes.codebook_digest(books)
    return sorted((r[0], c, e, groups[r[2]], digest) for r, c, e in zip(kept, codes, error.tolist()))


def coded(df):
    return sorted(tuple(r) for r in vector_codes.compress_vectors(df).select(
        "vec_id", "code", "error", "group_error", "codebooks_sha256").collect())


@pytest.mark.parametrize("n", [1, 3, 255, 700])
def test_codes_match_full_distance_tables(spark, n):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(5, 8))
    vectors = (centres[draw.integers(0, 5, n)] + draw.normal(scale=0.1, size=(n, 8))).astype(np.float32).tolist()
    # Many equal vectors make entries tie.
    vectors[n // 2:] = [vectors[0]] * (n - n // 2)
    rows = [(i * 3, v, None if i % 4 == 0 else i % 4) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [None] * 8, 1), (4, [math.nan] * 8, 1), (5, [math.inf] + [0.0] * 7, None)]
    assert coded(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)) == plain_codes(rows + odd)


def test_search_keeps_the_nearest_entry_at_any_scale():
    draw = np.random.default_rng(5)
    for spread in (1, 1000, vector_codes.LIMIT):
        points = np.concatenate([draw.integers(-spread, spread + 1, (300, 4)), np.full((200, 4), spread // 2)])
        book = points[draw.integers(0, 500, 37)]
        tree = BoxTree(points, 8)
        choice, sums = Codebook(book).nearest(tree)
        want = ((tree.points[:, None] - book[None]) ** 2).sum(2).argmin(1)
        assert choice.tolist() == want.tolist()
        assert sums[:, -1].tolist() == np.bincount(want, minlength=37).tolist()
        assert all(sums[e, :-1].tolist() == tree.points[want == e].sum(0).tolist() for e in range(37))


def test_far_nodes_are_assigned_as_a_whole():
    points = np.repeat([[0, 0], [10_000, 0], [0, 10_000], [10_000, 10_000]], 64, axis=0) + np.arange(256)[:, None] % 5
    settled, leaves, _ = Codebook(points[::64]).search(BoxTree(points, 8))
    assert not len(leaves) and sum(256 >> level for level, _, _ in settled) == 256


def test_other_lengths_repeated_keys_and_clashing_columns(spark):
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [0.5] * 8, 1), (3, [], 1), (None, [2.0] * 4, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = vector_codes.compress_vectors(df.selectExpr("*", "'x' AS code", "'y' AS error", "'z' AS vector", "1 AS key")).collect()
    assert sorted((r.vec_id or 0, r.error, r.group_error) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert vector_codes.compress_vectors(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="5 components"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 5, 1)], SCHEMA))
