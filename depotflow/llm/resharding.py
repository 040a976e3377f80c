"""Moving a stored corpus into shards of equal size with the fewest bytes moved.

The files that hold a corpus are its old shards. A minimum-cost flow from their sizes to
the new shards' capacities, where staying is free and moving costs its bytes, says how
much each file hands to each shard. Documents lie in blocks, chosen by a hash of their id;
each file hands over runs of blocks, and only a run's first and last block are cut, between
documents. Shards that gain or lose documents are then rewritten.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents above this share of a shard are placed one by one, so that the cuts between
#: runs stay exact; there are fewer than n_shards / LARGE of them.
LARGE = 1 / 500
#: Blocks hold about so many bytes each, unless that makes more than MAX_BLOCKS.
BLOCK_BYTES, MAX_BLOCKS = 32 << 20, 20_000


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Units to send from each source to each sink: all supply, at the lowest total cost.

    Successive cheapest paths through the residual graph; ``capacity`` must suffice.
    """
    n, m = len(supply), len(capacity)
    flow, left, room = [[0] * m for _ in supply], list(supply), list(capacity)
    while any(left):
        dist = [0 if x else math.inf for x in left] + [math.inf] * m
        via = [None] * (n + m)
        for _ in range(n + m):
            for i in range(n):
                for j in range(m):
                    if dist[i] + cost[i][j] < dist[n + j]:
                        dist[n + j], via[n + j] = dist[i] + cost[i][j], i
                    if flow[i][j] and dist[n + j] - cost[i][j] < dist[i]:
                        dist[i], via[i] = dist[n + j] - cost[i][j], n + j
        end = min((j for j in range(m) if room[j]), key=lambda j: dist[n + j])
        path = [n + end]
        while via[path[-1]] is not None:
            path.append(via[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(left[path[-1]], room[end], *(flow[b][a - n] for a, b in steps if a >= n), math.inf)
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[-1]] -= amount
        room[end] -= amount
    return flow


def reshard(docs: DataFrame, old_shard: str, n_shards: int) -> tuple[DataFrame, list[int]]:
    """Give each row of ``docs`` (doc_id, text and any others) its new shard.

    ``old_shard`` is an expression for the name of the file or shard that holds the row.
    Returns the rows with size (bytes of the text in UTF-8, and 1), shard and slot (0, 1, ...
    in each shard), replacing columns of these names, and the list of shards that gain or
    lose rows. The largest old shards stay as the new ones. A null text has no bytes; null
    and repeated doc_ids are allowed.
    """
    spark = docs.sparkSession
    rows = docs.drop("size", "shard", "slot").select(
        "*", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.expr(old_shard).alias("_old"), F.xxhash64("doc_id", "text").alias("_row"))
    files = sorted(((r.n, r._old) for r in rows.groupBy("_old").agg(F.sum("size").alias("n")).collect()),
                   key=lambda x: (-x[0], x[1]))
    total, names = sum(n for n, _ in files), [c for c in docs.columns if c not in ("size", "shard", "slot")]
    if not total:
        return rows.select(*names, "size", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")), []
    # Files beyond the first n_shards all go; to the flow they are one source, the last.
    homes = {name: i for i, (_, name) in enumerate(files[:n_shards])}
    home = F.lit(n_shards)
    for name, i in homes.items():
        home = F.when(F.col("_old") == name, i).otherwise(home)
    n_blocks = min(MAX_BLOCKS, max(64, total // BLOCK_BYTES))
    rows = rows.withColumn("_home", home).withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int"))

    room = [total // n_shards + (i < total % n_shards) for i in range(n_shards)]
    limit = int(total / n_shards * LARGE)
    placed = []
    large = rows.where(F.col("size") > limit).groupBy("_row", "_home", "size").agg(F.count("*").alias("copies")).collect()
    for r in sorted(large, key=lambda r: (-r.size, r._row, r._home)):
        for copy in range(r.copies):  # equal rows may go to different shards
            stays = r._home < n_shards and room[r._home] >= r.size
            shard = r._home if stays else max(range(n_shards), key=room.__getitem__)
            placed.append((r._row, r._home, copy + 1, shard))
            room[shard] -= r.size
    if placed:
        table = spark.createDataFrame(placed, "_row long, _home int, _copy int, _placed int")
        copy = F.row_number().over(Window.partitionBy("_home", "_block", "doc_id", "_row").orderBy("size"))
        rows = (rows.withColumn("_copy", F.when(F.col("size") > limit, copy))
                .join(F.broadcast(table), ["_row", "_home", "_copy"], "left"))
    else:
        rows = rows.withColumn("_placed", F.lit(None).cast("int"))

    # Where each block of small documents starts among those of its source.
    starts, supply = [], [0] * (n_shards + 1)
    for r in (rows.where(F.col("size") <= limit).groupBy("_home", "_block").agg(F.sum("size").alias("n"))
              .orderBy("_home", "_block").collect()):
        starts.append((r._home, r._block, supply[r._home]))
        supply[r._home] += r.n
    over = sum(supply) - sum(max(0, x) for x in room)  # large documents may have overfilled a shard
    room = [max(0, x) + (over // n_shards + 1 if over > 0 else 0) for x in room]
    flow = cheapest_flow(supply, room, [[int(i != j) for j in range(n_shards)] for i in range(n_shards + 1)])
    shard = F.lit(0)
    for i, sent in enumerate(flow):
        at = supply[i]
        for j in sorted(range(n_shards), key=lambda j: j == i):  # from the end; what stays lies first
            if sent[j]:
                at -= sent[j]
                shard = F.when((F.col("_home") == i) & (F.col("_at") >= at) & (F.col("_at") < at + sent[j]), j).otherwise(shard)
    inside = Window.partitionBy("_home", "_block").orderBy("doc_id", "_row")
    small = F.when(F.col("_placed").isNull(), F.col("size")).otherwise(0)
    table = spark.createDataFrame(starts, "_home int, _block int, _start long")
    rows = (rows.join(F.broadcast(table), ["_home", "_block"], "left")
            .withColumn("_at", F.col("_start") + F.sum(small).over(inside) - small)
            .withColumn("shard", F.coalesce("_placed", shard)))

    counts = rows.groupBy("shard", "_home", "_block").count().orderBy("shard", "_home", "_block").collect()
    before, slots, moved = defaultdict(int), [], set()
    for r in counts:
        slots.append((r.shard, r._home, r._block, before[r.shard]))
        before[r.shard] += r["count"]
        moved |= {r.shard, r._home} if r.shard != r._home else set()
    table = spark.createDataFrame(slots, "shard int, _home int, _block int, _before long")
    rank = F.row_number().over(Window.partitionBy("_home", "_block", "shard").orderBy("doc_id", "_row"))
    rows = (rows.withColumn("_rank", rank).join(F.broadcast(table), ["shard", "_home", "_block"])
            .withColumn("slot", F.col("_before") + F.col("_rank") - 1))
    return rows.select(*names, "size", "shard", "slot"), sorted(moved - {n_shards})


def rewrite_shards(placed: DataFrame, affected: list[int], path: str) -> DataFrame:
    """Write the affected shards below ``path``, a folder for each, and return all rows of all shards.

    Rows of shards that nothing entered or left are read from where they are.
    """
    if not affected:
        return placed
    changed = F.col("shard").isin(affected)
    placed.where(changed).write.partitionBy("shard").parquet(path)
    written = placed.sparkSession.read.schema(placed.schema).parquet(path)
    n_shards = placed.where(~changed).select("shard").distinct().count()
    return written.unionByName(placed.where(~changed)) if n_shards else written
