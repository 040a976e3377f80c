"""Clusters around centroids, with a table of distances to fixed pivots that spares most comparisons.

Vectors become whole numbers, so sums and squared distances are exact whatever the order of
rows. The first centroids double as pivots: each vector's distances to them are stored once.
By the triangle inequality the distance to a centroid is at least the difference between the
vector's and the centroid's distance to any pivot. In each round these differences rule out
most centroids; the others get their exact distance.

A round reads the table, adds up each task's members per centroid and sends only these sums on.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import ship_package, work_dir

#: Rows that a task compares together.
BLOCK = 4_096


class Clusters(NamedTuple):
    """``members``: vec_id, cluster, distance (squared), one row per vector. ``centroids`` and the
    summed distances of each cluster, ``inertia``, are in the order of their numbers."""

    members: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def largest_component(dimensions: int) -> int:
    """The largest whole component for which squared distances fit into 63 bits."""
    return int((2 ** 61 / dimensions) ** 0.5 / 2)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``v``, floor(scale * component), of rows with an id and ``dimensions`` finite components.

    Larger components than ``largest_component`` count as that.
    """
    v, most = F.col("embedding"), largest_component(dimensions)
    usable = (F.size(v) == dimensions) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(most))), F.lit(float(-most)))).cast("int"))
    return (vectors.where(F.col("vec_id").isNotNull() & v.isNotNull()).where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v")))


def squared_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = rows - point
    return np.einsum("ij,ij->i", apart, apart)


def assign(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid (ties: the smaller number) of each row.

    ``to_pivots`` holds the rows' distances to ``pivots``. The centroid with the lowest bound is
    measured first; then, in turn, those whose bound does not exceed the best distance so far.
    """
    between = np.sqrt(np.array([squared_distances(pivots, c) for c in centroids], np.float64))
    bounds = np.abs(to_pivots[:, None, :] - between).max(axis=2)
    bounds = bounds * (1 - 1e-9) - 1e-6  # rounding must not rule out an equal distance
    nearest = bounds.argmin(axis=1)
    distance = np.empty(len(rows), np.int64)
    for c in np.unique(nearest):
        mine = nearest == c
        distance[mine] = squared_distances(rows[mine], centroids[c])
    first = nearest.copy()
    for c in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, c] <= np.sqrt(distance)) & (first != c))
        found = squared_distances(rows[open_], centroids[c])
        better = (found < distance[open_]) | (found == distance[open_]) & (c < nearest[open_])
        nearest[open_[better]], distance[open_[better]] = c, found[better]
    return nearest, distance


def _blocks(batches, dimensions: int):
    """Ids, vectors and pivot distances of the stored rows, block by block."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            rows, far = (np.frombuffer(b"".join(part.column(c).to_pylist()), kind).reshape(len(part), -1)
                         for c, kind in ((1, "<i4"), (2, "<f8")))
            yield part.column(0), rows.astype(np.int64), far


def cluster(vectors: DataFrame, k: int, rounds: int, dimensions: int, scale: int = 1024, seed: int = 3) -> Clusters:
    """Cluster the rows of ``vectors`` (vec_id, embedding) around ``k`` centroids.

    Centroids start as the vectors whose ids have the smallest seeded hashes. Each of ``rounds``
    moves every centroid to the floor of its members' mean; one without members stays. Rows
    without an id, and embeddings that are null, of another length or hold null or
    non-finite components take no part. Fewer than ``k`` rows give fewer centroids. Rows that repeat an
    id count one by one. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = whole_vectors(vectors, dimensions, scale)
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "v").limit(k).collect()
    centroids = pivots = np.array([r.v for r in first], np.int64).reshape(len(first), dimensions)
    path = work_dir(spark, "clusters") + "/pivot-distances"

    def measured(batches):
        for batch in batches:
            if len(batch):
                rows = batch.column(1).flatten().to_numpy().reshape(len(batch), dimensions)
                far = np.sqrt(np.column_stack([squared_distances(rows.astype(np.int64), p) for p in pivots]).astype(np.float64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([r.tobytes() for r in rows.astype("<i4")], pa.binary()), pa.array([r.tobytes() for r in far], pa.binary())],
                    ["vec_id", "v", "to_pivots"])

    whole.mapInArrow(measured, "vec_id long, v binary, to_pivots binary").write.parquet(path)
    table = spark.read.schema("vec_id long, v binary, to_pivots binary").parquet(path)

    def summed(centroids: np.ndarray) -> list:
        """Count, summed distance and summed components of each centroid's members (cluster, position, sum)."""
        def sums(batches):
            totals = np.zeros((len(centroids), dimensions + 2), np.int64)
            spread = [0] * len(centroids)
            for _, rows, far in _blocks(batches, dimensions):
                nearest, distance = assign(rows, far, centroids, pivots)
                for c in np.unique(nearest):
                    mine = nearest == c
                    totals[c, 0] += mine.sum()
                    totals[c, 2:] += rows[mine].sum(axis=0)
                    spread[c] += sum(distance[mine].tolist())
            for c in np.flatnonzero(totals[:, 0]):
                yield pa.RecordBatch.from_pydict({
                    "cluster": np.full(dimensions + 2, c, np.int32), "at": np.arange(dimensions + 2, dtype=np.int32),
                    "sum": pa.array([Decimal(int(n)) for n in [totals[c, 0], spread[c], *totals[c, 2:]]], pa.decimal128(38))})

        return table.mapInArrow(sums, "cluster int, at int, sum decimal(38,0)").groupBy("cluster", "at").agg(F.sum("sum")).collect()

    for step in range(rounds + 1):
        totals = [[0] * (dimensions + 2) for _ in centroids]
        for c, at, total in summed(centroids) if len(centroids) else []:
            totals[c][at] = int(total)
        if step < rounds:
            centroids = np.array([[s // n for s in sums] if n else old.tolist() for (n, _, *sums), old in zip(totals, centroids)],
                                 np.int64).reshape(len(centroids), dimensions)

    def members(batches):
        for ids, rows, far in _blocks(batches, dimensions):
            nearest, distance = assign(rows, far, centroids, pivots)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return Clusters(table.mapInArrow(members, "vec_id long, cluster int, distance long"), centroids, [t[1] for t in totals])
