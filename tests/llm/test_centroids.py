"""Centroid clusters against plain rounds over all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pricecast.llm import centroids

SCHEMA = "vec_id int, values array<int>, cluster string"


def plain_rounds(vectors, starts, rounds):
    centres = np.array(starts)
    for _ in range(rounds):
        nearest = np.array([((v - centres) ** 2).sum(axis=1).argmin() for v in vectors])
        centres = np.array([vectors[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(len(centres))])
    distances = np.array([((v - centres) ** 2).sum(axis=1) for v in vectors])
    return list(zip(distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist())), centres.tolist()


@pytest.mark.parametrize("width, rounds", [(1, 3), (2, 25), (16, 6)])
def test_clusters_equal_plain_rounds(spark, monkeypatch, width, rounds):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 50)
    vectors = np.random.default_rng(width).integers(-20, 20, (400, width))  # so few values that many distances tie
    vectors[::7] = vectors[0]
    starts = [*vectors[1:6].tolist(), vectors[1].tolist(), [10_000] * width]  # two equal starts, and one that stays empty
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors.tolist())], SCHEMA).repartition(3)
    found, final = centroids.cluster_vectors(table, starts, rounds)
    expected, centres = plain_rounds(vectors, starts, rounds)
    assert final == centres
    assert [(r["cluster"], r["distance"]) for r in found.orderBy("id").collect()] == expected


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    rows = [(1, [1, 2], None), (1, [1, 2], None), (None, [5, 5], None), (2, None, None), (3, [1], None), (4, [1, None], None), (5, [], None)]
    found, final = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), [[0, 0]])
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 2), (1, 0, 2), (None, 0, 13)] and final == [[2, 3]]
    empty = spark.createDataFrame([], SCHEMA)
    assert centroids.cluster_vectors(empty, [[0, 0]])[1] == [[0, 0]]
    assert centroids.cluster_vectors(empty, [])[0].count() == 0


def test_only_vectors_with_expired_gaps_are_scanned_again():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-50, 50, (500, 8)), rng.integers(950, 1050, (500, 8)), np.full((3, 8), 499)])
    block = centroids.BlockHeaps(vectors, None, 2)
    block.advance(np.array([[0] * 8, [1000] * 8]), np.zeros(2))
    before = [set(heap) for heap in block.heaps]
    block.advance(np.array([[1] * 8, [1000] * 8]), np.array([6.0, 6.0]))
    again = sum(len(now - old) for now, old in zip(map(set, block.heaps), before))
    assert 0 < again <= 3
