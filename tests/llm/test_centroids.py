"""Centroid clustering against a plain count of every distance."""

from __future__ import annotations

import hashlib

import numpy as np

from panelcast.llm import centroids


def plain(vectors: dict[int, list[float]], k: int, rounds: int, seed: int = 3) -> dict[int, tuple]:
    ids = sorted(vectors)
    whole = [[int(np.floor(1024 * x)) for x in vectors[i]] for i in ids]
    order = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"{seed}:{ids[n]}".encode()).hexdigest())
    places = [list(whole[n]) for n in order[:k]]

    def assign():
        square = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in places] for v in whole]
        return [min(range(len(places)), key=lambda j: (row[j], j)) for row in square], square

    for _ in range(rounds):
        own, _ = assign()
        for j in range(len(places)):
            members = [v for v, o in zip(whole, own) if o == j]
            if members:
                places[j] = [sum(column) // len(members) for column in zip(*members)]
    own, square = assign()
    return {i: (o, row[o]) for i, o, row in zip(ids, own, square)}


def test_clusters_match_a_plain_count(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, 64)) * 0.2
    vectors = {i: (middles[i % 5] + rng.normal(size=64) * 0.1).tolist() for i in range(300)}
    # Copies, and one far away.
    vectors |= {1000 + i: vectors[3] for i in range(40)} | {2000: [90.0] + [-70.5] * 63}
    odd = [(None, vectors[1]), (9001, None), (9002, []), (9003, [1.0] * 63), (9004, [float("nan")] * 64),
           (9005, [None] * 64), (9006, [float("inf")] + [0.0] * 63)]
    rows = spark.createDataFrame(list(vectors.items()) + odd, "vec_id long, embedding array<double>")
    got = centroids.clustered(rows.selectExpr("*", "1 as cluster", "'x' as ids").repartition(3)).toPandas()
    expected = plain(vectors, 8, 10)
    assert dict(zip(got["vec_id"], zip(got["cluster"], got["distance"]))) == expected
    assert set(got["inertia"]) == {sum(d for _, d in expected.values())}
    by_cluster = got.groupby("cluster")
    assert (by_cluster["cluster_inertia"].first() == by_cluster["distance"].sum()).all()
    assert by_cluster["centroid_sha256"].nunique().eq(1).all()


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(i, [float(i)] * 64) for i in range(3)], "vec_id long, embedding array<float>")
    got = centroids.clustered(rows).toPandas()
    assert sorted(got["distance"]) == [0, 0, 0] and got["cluster"].nunique() == 3
    assert centroids.clustered(rows.limit(0)).count() == 0


def test_no_point_of_the_sphere_comes_closer_than_the_bound_says():
    rng = np.random.default_rng(1)
    below = 0
    for _ in range(300):
        centre, old = rng.normal(size=(2, 6)) * 3
        new = old + rng.normal(size=6) * rng.choice([0.1, 1, 5])
        radius = rng.uniform(0.1, 3)
        bound = centroids.loosening(centre, radius, old, new)
        directions = rng.normal(size=(400, 6))
        points = centre + radius * directions / np.linalg.norm(directions, axis=1)[:, None] * rng.uniform(0, 1, (400, 1)) ** 0.2
        closer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        assert closer.max() <= bound + 1e-9
        below += bound < 0.9 * np.linalg.norm(new - old)
    assert below > 100


def test_bounds_spare_most_vectors_a_scan(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(8, 64))
    whole = (1024 * (middles[np.arange(4_000) % 8] + rng.normal(size=(4_000, 64)) * 0.05)).astype(np.int64)
    places = whole[:8] + rng.integers(-20, 20, (8, 64))
    own, upper, lower = centroids.nearest(whole, places)
    moved = np.array([whole[own == i].sum(axis=0) // (own == i).sum() for i in range(8)])
    radii = np.array([upper[own == i].max() for i in range(8)])
    moves = centroids.Moves(places, moved, radii)
    assert (upper + moves.drift[own] < lower - moves.loss[own]).mean() > 0.95
    assert (moves.loss < moves.drift.max()).all()
