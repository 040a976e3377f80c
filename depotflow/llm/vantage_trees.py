"""Nearest neighbours by largest inner product, with a vantage-point tree for each shard.

Vectors are dealt to shards of bounded size. A shard's tree splits its vectors by their
distance to a vantage point, again and again, down to leaves. The triangle inequality gives
a lower bound for the distance of a query to all vectors of a leaf; a leaf whose bound,
times a relaxing factor, exceeds the query's k-th distance so far is skipped. Factor one
skips only leaves that cannot matter, so the search is exact; larger factors skip more.

Largest inner product becomes smallest distance by one more coordinate, which brings all
stored vectors to one length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.session import ship_package

SHARD_ROWS, LEAF_ROWS, QUERY_BLOCK = 16_384, 256, 1_024


class Tree:
    """``ids`` and ``vectors`` of one shard in leaves, with each leaf's distance ranges."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors = ids, vectors
        extra = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        self.points = np.column_stack([vectors, extra])
        self.leaves, self.ranges, vantages = [], [], []
        todo = [(np.arange(len(ids)), [])]
        while todo:
            rows, known = todo.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                self.ranges.append(known)
                continue
            vantage = self.points[rows[len(rows) // 2]]
            distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
            order = np.argsort(distance, kind="stable")
            for half in np.array_split(order, 2):
                ends = (len(vantages), distance[half[0]], distance[half[-1]])
                todo.append((rows[half], [*known, ends]))
            vantages.append(vantage)
        self.vantages = np.array(vantages).reshape(len(vantages), self.points.shape[1])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float):
        """For each query the positions and scores of its ``k`` nearest vectors found, nearest first."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        norms = (points ** 2).sum(axis=1)
        to_vantage = np.sqrt(np.maximum(norms[:, None] + (self.vantages ** 2).sum(axis=1) - 2 * points @ self.vantages.T, 0))
        bounds = np.zeros((len(queries), len(self.leaves)))
        for leaf, known in enumerate(self.ranges):
            for v, low, high in known:
                np.maximum(bounds[:, leaf], np.maximum(low - to_vantage[:, v], to_vantage[:, v] - high), out=bounds[:, leaf])
        order = np.argsort(bounds, axis=1, kind="stable")
        found = [(np.empty(0, np.int64), np.empty(0)) for _ in queries]
        reach = np.full(len(queries), np.inf)
        side = (self.points[:1] ** 2).sum() if len(self.points) else 0.0  # all points have this square length
        for step in range(len(self.leaves)):
            leaf_of = order[:, step]
            open_ = factor * bounds[np.arange(len(queries)), leaf_of] <= reach + 1e-6
            for leaf in np.unique(leaf_of[open_]):
                asked, rows = np.flatnonzero(open_ & (leaf_of == leaf)), self.leaves[leaf]
                scores = queries[asked] @ self.vectors[rows].T
                for q, row in zip(asked, scores):
                    mine = rows[self.ids[rows] != query_ids[q]]
                    known, values = found[q]
                    known = np.concatenate([known, mine])
                    values = np.concatenate([values, row[self.ids[rows] != query_ids[q]]])
                    if len(known) > k:
                        # Rounding must not part equal vectors: keep all near the k-th, then sum in one fixed order.
                        near = values >= np.partition(values, -k)[-k] - 1e-9
                        known = known[near]
                        values = (self.vectors[known] * queries[q]).sum(axis=1)
                        best = np.lexsort((self.ids[known], -values))[:k]
                        known, values = known[best], values[best]
                        reach[q] = np.sqrt(max(norms[q] + side - 2 * values[-1], 0))
                    found[q] = known, values
        out = []
        for q, (known, _) in enumerate(found):
            values = (self.vectors[known] * queries[q]).sum(axis=1)
            best = np.lexsort((self.ids[known], -values))
            out.append((known[best], values[best]))
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows whose embedding has a direction: no null, zero or non-finite ones."""
    v = F.col("embedding")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & v.isNotNull()).where(finite & F.exists(v, lambda x: x != 0))
            .select("vec_id", v.cast("array<double>").alias("embedding")))


def nearest(vectors: DataFrame, is_query, k: int, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest others for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id, score. Ties go to the smaller vec_id. Rows with
    an unusable vector or no vec_id take no part, nor do vectors of another length than
    the query's. Rows that share a vec_id are the same item: none is the other's neighbour, and
    they are one query, with the least of their vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    stored = usable(vectors).withColumn("size", F.size("embedding"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = stored.agg(F.count("*"), F.max(length)).first()
    n_shards = max(1, -(-total // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    queries = (stored.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
               .withColumn("size", F.size("embedding")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
               .withColumn("is_query", F.lit(1)))
    rows = stored.withColumn("shard", shard).withColumn("is_query", F.lit(0)).unionByName(queries)

    def searched(batches):
        group, tree, ids, parts = None, None, [], []

        def answers():
            q, v = np.array(ids), np.array(parts)
            for i in range(0, len(q), QUERY_BLOCK):
                found = tree.search(q[i:i + QUERY_BLOCK], v[i:i + QUERY_BLOCK], k, factor)
                counts = [len(rows) for rows, _ in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(q[i:i + QUERY_BLOCK], counts),
                    "vec_id": tree.ids[np.concatenate([r for r, _ in found])], "score": np.concatenate([s for _, s in found])})

        for batch in batches:
            for size, part, is_q, key, vector in zip(*(batch.column(c).to_pylist() for c in ("size", "shard", "is_query", "vec_id", "embedding"))):
                if (size, part, is_q) != group or is_q and len(ids) >= QUERY_BLOCK:
                    if group and group[2] and tree and ids:
                        yield from answers()
                    elif group and not group[2]:
                        tree = Tree(np.array(ids), np.array(parts), longest)
                    if group and (size, part) != group[:2]:
                        tree = None
                    group, ids, parts = (size, part, is_q), [], []
                ids.append(key)
                parts.append(vector)
        if group and group[2] and tree and ids:
            yield from answers()

    found = (rows.repartition(F.col("size"), F.col("shard")).sortWithinPartitions("size", "shard", "is_query", "vec_id")
             .mapInArrow(searched, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
