"""Clusters of embeddings around centroids, with bounds that most vectors never have to leave.

Lloyd's rounds in integers. Every vector carries an upper bound on the distance to its own centroid
and a lower bound on that to any other. When centroids move, bounds loosen, and only a vector
whose bounds then overlap is compared with all centroids again, exactly.

How far a lower bound loosens follows from the geometry of the plane through a cluster's centre and
another centroid's old and new place (after Rysavy and Hamerly, "Geometric Methods to Accelerate
k-Means Algorithms", 2016). All vectors of the cluster lie in a sphere. No point can come closer to
the moved centroid than the drift times the cosine between the drift and the point as seen from the
middle of the move; the widest such angle that the sphere allows is the loss, often far below the
whole drift and nothing for a centroid that moves away.

Vectors are kept in blocks of many, with their bounds, and each round writes them anew: a round reads
its predecessor's files alone. Only sums by cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored

# Components beyond this could overflow a squared distance.
LARGEST = 1 << 27
# Covers rounding in bounds, relative to the distances involved.
SLACK = 1e-9
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
BLOCK = (
    "ids array<long>, vectors binary, width int, cluster array<int>, upper array<double>, lower array<double>, "
    "square array<long>"
)
TALLY = "tally array<long>, scanned long"


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors from one point or from a point each."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (ties: the smallest number), and the distances to it and to the next best."""
    square = np.stack([squared(vectors, c) for c in centroids], axis=1)
    own = square.argmin(axis=1)
    rows = np.arange(len(vectors))
    best = np.sqrt(square[rows, own].astype(float))
    others = square.astype(float)
    others[rows, own] = np.inf
    return own.astype(np.int32), best, np.sqrt(others.min(axis=1))


def loosening(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which a point within ``radius`` of ``centre`` can come closer when ``old`` moves to ``new``."""
    move = new - old
    drift = float(np.sqrt(move @ move))
    if not drift:
        return 0.0
    sight = centre - (old + new) / 2
    away = float(np.sqrt(sight @ sight))
    if away <= radius:
        return drift
    angle = np.arccos(np.clip(sight @ move / (away * drift), -1, 1)) - np.arcsin(radius / away)
    return drift * max(0.0, float(np.cos(max(0.0, angle))))


class Moves:
    """What one move of the centroids does to the bounds of each cluster's vectors."""

    def __init__(self, old: np.ndarray, new: np.ndarray, radii: np.ndarray):
        before, after = old.astype(float), new.astype(float)
        self.drift = np.sqrt(((after - before) ** 2).sum(axis=1))
        clusters = range(len(old))
        self.loss = np.array([
            max((loosening(before[i], radii[i], before[j], after[j]) for j in clusters if j != i), default=0.0)
            for i in clusters
        ])


def _frame(schema: str, **values) -> pd.DataFrame:
    """One row with the schema's columns, null where no value is given."""
    names = [part.split()[0] for part in schema.split(", ")]
    return pd.DataFrame({name: pd.Series([values.get(name)], dtype=object) for name in names})


def _blocks(vectors: DataFrame) -> DataFrame:
    """Usable vectors as integers, many to a row, not yet assigned."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not len(pdf):
                continue
            whole = np.floor(1024 * np.stack(pdf["embedding"]).astype(float))
            if np.abs(whole).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST // 1024} are out of range")
            kind = np.int16 if np.abs(whole).max() < 1 << 15 else np.int32
            yield _frame(BLOCK, ids=pdf["vec_id"].to_numpy(), vectors=whole.astype(kind).tobytes(), width=kind().itemsize)

    return vectors.select("vec_id", "embedding").mapInPandas(pack, BLOCK)


def _assigned(blocks: DataFrame, centroids: np.ndarray, moves: Moves | None = None, last: bool = False) -> DataFrame:
    """``blocks`` after one assignment, and from each task a row of sums by cluster.

    Without ``moves`` there are no bounds yet. The ``last`` assignment gives exact squared distances.
    """
    k, size = centroids.shape
    schema = f"{BLOCK}, {TALLY}"

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, sizes, radii, scanned = np.zeros((k, size), np.int64), np.zeros(k, np.int64), np.zeros(k), 0
        # Upper and lower halves are summed apart, so that no sum overflows.
        squares = np.zeros((2, k), np.int64)
        for pdf in batches:
            for block in pdf.itertuples(index=False):
                vectors = np.frombuffer(block.vectors, f"i{block.width}").reshape(-1, size).astype(np.int64)
                if moves is None:
                    own, upper, lower = nearest(vectors, centroids)
                    scanned += len(vectors)
                else:
                    own = block.cluster.copy()
                    upper = (block.upper + moves.drift[own]) * (1 + SLACK)
                    lower = (block.lower - moves.loss[own]) * (1 - SLACK)
                    # Where bounds overlap, first the distance to the own centroid, then all distances.
                    unsure = np.flatnonzero(upper >= lower)
                    upper[unsure] = np.sqrt(squared(vectors[unsure], centroids[own[unsure]]).astype(float))
                    unsure = unsure[upper[unsure] * (1 + SLACK) >= lower[unsure]]
                    own[unsure], upper[unsure], lower[unsure] = nearest(vectors[unsure], centroids)
                    scanned += len(unsure)
                order = np.argsort(own, kind="stable")
                found, starts = np.unique(own[order], return_index=True)
                sizes += np.bincount(own, minlength=k)
                if last:
                    square = squared(vectors, centroids[own])
                    squares[0, found] += np.add.reduceat(square[order] >> 32, starts)
                    squares[1, found] += np.add.reduceat(square[order] & 0xFFFFFFFF, starts)
                    yield _frame(schema, ids=block.ids, cluster=own, square=square)
                    continue
                sums[found] += np.add.reduceat(vectors[order], starts)
                np.maximum.at(radii, own, upper)
                yield _frame(schema, ids=block.ids, vectors=block.vectors, width=block.width, cluster=own, upper=upper, lower=lower)
        tally = np.concatenate([sizes, squares.ravel(), np.ceil(radii).astype(np.int64), sums.ravel()])
        yield _frame(schema, tally=tally, scanned=scanned)

    return blocks.mapInPandas(assign, schema)


@dataclass(frozen=True)
class Tally:
    """A round's exact totals by cluster, and the radii of the spheres around the centroids."""

    sums: np.ndarray
    sizes: np.ndarray
    inertia: list[int]
    radii: np.ndarray

    @staticmethod
    def of(written: DataFrame, k: int) -> Tally:
        """The tasks' tallies of a written round, added up by Spark."""
        parts = written.filter("scanned is not null").select(F.posexplode("tally").alias("at", "part"))
        totals = parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).cast("string"), F.max("part")).collect()
        exact = np.array([int(row[1]) for row in sorted(totals)], object)
        high, low = exact[k : 3 * k].reshape(2, k)
        radii = np.array([row[2] for row in sorted(totals)][3 * k : 4 * k], float)
        return Tally(exact[4 * k :].reshape(k, -1), exact[:k], [(h << 32) + l for h, l in zip(high, low)], radii)


def clustered(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable row of ``vectors``.

    Usable are rows (vec_id, embedding) with an id and ``size`` components, none null or non-finite;
    others are not returned. A component x counts as floor(1024 x); beyond 131072 in size it raises an
    error. Centroids start as the ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256 and are
    numbered in its order; fewer vectors make fewer clusters. Each round assigns vectors to the nearest
    centroid (ties: the smaller number) and moves centroids to the floor of their vectors' mean; an empty
    cluster's centroid stays. Distances are squared, after a last assignment. Rows that repeat a vec_id
    are vectors of their own. An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.coalesce((F.size("embedding") == size) & finite, F.lit(False))
    )
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = usable.orderBy(name, "embedding").limit(k).collect()
    if not starts:
        return vectors.sparkSession.createDataFrame([], RESULT)
    centroids = np.floor(1024 * np.array([row["embedding"] for row in starts], float)).astype(np.int64)
    blocks = stored(_assigned(_blocks(usable), centroids), "centroid-round")
    for left in reversed(range(rounds)):
        tally = Tally.of(blocks, len(centroids))
        moved = centroids.copy()
        for i in np.flatnonzero(tally.sizes):
            moved[i] = [total // tally.sizes[i] for total in tally.sums[i]]
        moves = Moves(centroids, moved, tally.radii)
        centroids = moved
        blocks = stored(_assigned(blocks.filter("ids is not null"), centroids, moves, last=not left), "centroid-round")
    inertia = Tally.of(blocks, len(centroids)).inertia
    names = np.array([hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], object)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for block in pdf.itertuples(index=False):
                yield pd.DataFrame({
                    "vec_id": block.ids, "cluster": block.cluster, "distance": block.square,
                    "cluster_inertia": np.array(inertia)[block.cluster], "inertia": sum(inertia),
                    "centroid_sha256": names[block.cluster],
                })

    return blocks.filter("ids is not null").select("ids", "cluster", "square").mapInPandas(rows, RESULT)
