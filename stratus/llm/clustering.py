"""Clusters of vectors around centroids, with the nearest centroid found in a vantage-point tree.

Every round builds a tree over the current centroids, broadcasts it, lets each vector search its nearest
centroid, and replaces each centroid by the mean of its vectors. Components are integers, so distances, sums
and ties are exact and the result doesn't depend on how the rows are split.

A tree node holds one centroid, the vantage point, and halves the others by their distance from it. A vector
visits nodes in order of the least distance that any centroid below them can have, and stops when that is
larger than the best distance found. Nodes at exactly the best distance are still visited, since a centroid
with a smaller number may tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import save
from stratus.llm.vectors import integer_vectors, matrices

#: Components are multiples of 1 / SCALE.
SCALE = 64
DIMS = 64
CLUSTERS = 16
ROUNDS = 3
#: Centroids that a leaf of the tree compares one by one.
LEAF = 4
#: Relative allowance for rounding in the distances that decide which nodes are left out.
_SLACK = 1e-9


@dataclass
class _Node:
    """Centroids compared on a visit, the vantage point first, and how far those of each half are from it."""

    members: np.ndarray
    near: int = -1
    far: int = -1
    near_most: float = 0.0
    far_least: float = 0.0
    far_most: float = 0.0


class VantageTree:
    """Finds the nearest of some integer points; of equally near ones, that with the smallest number."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.nodes: list[_Node] = []
        if len(points):
            self._add(np.arange(len(points)))

    def _add(self, members: np.ndarray) -> int:
        place = len(self.nodes)
        self.nodes.append(node := _Node(members))
        if len(members) <= LEAF:
            return place
        away = np.sqrt(squared_distances(self.points[members[1:]], self.points[members[:1]])[:, 0])
        near = away <= np.median(away)
        if near.all():  # as far as half of the points or more; the others are not farther
            near = away < away.max()
        if not near.any():
            return place
        node.members, rest = members[:1], members[1:]
        node.near_most, node.far_least, node.far_most = away[near].max(), away[~near].min(), away.max()
        node.near, node.far = self._add(rest[near]), self._add(rest[~near])
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest point."""
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(self.points))
        # The least distance below each node that a vector may still visit; infinite for all others.
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, :1] = 0
        rows = np.arange(len(vectors)) if self.nodes else np.zeros(0, np.int64)
        while len(rows):
            places = bounds[rows].argmin(1)
            least = bounds[rows, places]
            going = least <= np.sqrt(best[rows])
            rows, places, least = rows[going], places[going], least[going]
            for place in np.unique(places).tolist():
                own = places == place
                self._visit(place, vectors, rows[own], least[own], best, number, bounds)
        return number, best

    def _visit(self, place: int, vectors: np.ndarray, rows: np.ndarray, least: np.ndarray, best: np.ndarray, number: np.ndarray, bounds: np.ndarray) -> None:
        node = self.nodes[place]
        found = squared_distances(vectors[rows], self.points[node.members])
        first = found.argmin(1)  # members are in ascending order
        distance, member = found[np.arange(len(rows)), first], node.members[first]
        better = (distance < best[rows]) | ((distance == best[rows]) & (member < number[rows]))
        best[rows[better]], number[rows[better]] = distance[better], member[better]
        bounds[rows, place] = np.inf
        if node.near >= 0:
            away = np.sqrt(found[:, 0])
            slack = _SLACK * (away + node.far_most)
            bounds[rows, node.near] = np.maximum(least, away - node.near_most - slack)
            bounds[rows, node.far] = np.maximum(least, np.maximum(node.far_least - away, away - node.far_most) - slack)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer matrices."""
    most = int(max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)))
    # Doubles multiply much faster than integers and are exact up to 2**53.
    kind = np.float64 if 4 * most * most * a.shape[1] < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


@dataclass
class Clusters:
    """The cluster of every vector (columns id, cluster and distance, which is squared), and the centroids."""

    members: DataFrame
    centroids: np.ndarray


def _first_centroids(rows: DataFrame, clusters: int, seed: int, dims: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; those without an id come last."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(place.asc_nulls_last(), "x").limit(clusters).collect()
    return np.array([r["x"] for r in first], np.int64).reshape(-1, dims)


def _sums(tree, dims: int):
    """Sums over the vectors of each cluster in a task: one row for each cluster and component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = len(tree.value.points)
        totals, counts = np.zeros((points, dims), np.int64), np.zeros(points, np.int64)
        for _, x in matrices(batches, dims):
            number, _ = tree.value.nearest(x)
            np.add.at(totals, number, x)
            counts += np.bincount(number, minlength=points)
        held = np.flatnonzero(counts)
        columns = (np.repeat(held, dims), np.tile(np.arange(dims), len(held)), np.repeat(counts[held], dims), totals[held].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["cluster", "dim", "n", "total"])

    return run


def _members(tree, dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches, dims):
            number, distance = tree.value.nearest(x)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1, scale: int = SCALE, dims: int = DIMS,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> Clusters:
    """Divides vectors into at most ``clusters`` clusters in ``rounds`` rounds.

    Each component c counts as floor(scale * c). Null vectors, those of another length than dims and those
    with a null or non-finite component are left out; repeated rows each count and each get their row. Of
    fewer vectors than clusters each starts a cluster; one that loses all its vectors keeps its centroid.
    Without vectors there are no clusters and no rows.
    """
    rows = save(spark, integer_vectors(vectors, scale, dims, id_column, vector_column), "vectors")
    centroids = _first_centroids(rows, clusters, seed, dims)
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        sums = rows.mapInArrow(_sums(tree, dims), "cluster long, dim long, n long, total long")
        # A row for each centroid and component, however many vectors there are.
        for r in sums.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            centroids[r["cluster"], r["dim"]] = r["total"] // r["n"]
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    members = save(spark, rows.mapInArrow(_members(tree, dims), "id long, cluster int, distance long"), "clusters")
    return Clusters(members, centroids)


def cluster_inertia(clusters: Clusters) -> DataFrame:
    """The members with cluster_inertia and inertia: the distances of their cluster, and of all, in sum."""
    totals = clusters.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    everything = sum(r["cluster_inertia"] for r in totals)
    own = F.create_map(*(F.lit(v) for r in totals for v in (r["cluster"], r["cluster_inertia"]))) if totals else F.lit(None).cast("map<int,long>")
    return clusters.members.withColumns({"cluster_inertia": own[F.col("cluster")], "inertia": F.lit(everything).cast("long")})
