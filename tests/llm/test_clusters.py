"""Clusters compared with a plain version on small tables made for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from voxframe.llm.clusters import OrchardSearch, cluster_embeddings, cluster_vectors, scaled_vectors


@pytest.mark.parametrize("k, spread", [(1, 5), (2, 3), (8, 4), (40, 50), (40, 2)])
def test_search_equals_a_full_comparison(k, spread):
    rng = np.random.default_rng(k + spread)
    centroids, vectors = rng.integers(-spread, spread, (k, 3)), rng.integers(-spread, spread, (3000, 3))
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    number, distance = OrchardSearch(centroids).nearest(vectors)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def _plain_rounds(vectors, centroids, rounds):
    for _ in range(rounds):
        own = [min(range(len(centroids)), key=lambda c: (math.dist(v, centroids[c]), c)) for v in vectors]
        for c in set(own):
            members = [v for v, o in zip(vectors, own) if o == c]
            centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return [min(range(len(centroids)), key=lambda c: (math.dist(v, centroids[c]), c)) for v in vectors], centroids


def test_rounds_equal_a_plain_version(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (400, 2)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<bigint>").repartition(5)
    got, centroids = cluster_vectors(df, np.array([*vectors[:4], [99, 99], vectors[0]]), 7)
    own, expected = _plain_rounds(vectors, [*map(list, vectors[:4]), [99, 99], list(vectors[0])], 7)
    assert centroids.tolist() == expected and [r.cluster for r in got.orderBy("id").collect()] == own


def test_odd_rows(spark, tmp_path):
    good = [0.5] * 63
    rows = [(1, [*good, 0.25], 1), (1, [*good, 0.25], 1), (None, [*good, -0.0001], 1), (2, good, 1), (3, None, 1), (4, [*good, None], 1),
            (5, [*good, math.nan], 1), (6, [*good, math.inf], 1), (7, [*good, 3e38], 1), (8, [], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    kept = scaled_vectors(df).collect()
    assert [r.id for r in kept] == [1, 1, None] and kept[2].vector[-1] == -1 and kept[0].vector[-1] == 256
    df.write.parquet(f"{tmp_path}/a/embeddings.parquet")
    df.limit(0).write.parquet(f"{tmp_path}/b/embeddings.parquet")
    got = cluster_embeddings(spark, f"{tmp_path}/a").collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_embeddings(spark, f"{tmp_path}/b").count() == 0


def test_clusters_of_a_table(spark, sf001):
    rows = cluster_embeddings(spark, sf001).collect()
    assert len({r.centroid_sha256 for r in rows}) == len({r.cluster for r in rows}) == 8
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
