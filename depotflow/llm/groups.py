"""Groups of texts that links connect: splitting large buckets, confirming links, joining groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.shingles import shingle_set

#: Larger buckets are compared in blocks of about so many members or bytes of text, each pair of blocks by itself.
BLOCK, BLOCK_BYTES = 4_000, 16 << 20


def in_groups(batches, n_keys: int):
    """The rows of sorted Arrow batches as (key, columns), one key after another."""
    last, columns = None, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:n_keys] != last:
                if last is not None:
                    yield last, columns
                last, columns = row[:n_keys], [[] for _ in row[n_keys:]]
            for column, value in zip(columns, row[n_keys:]):
                column.append(value)
    if last is not None:
        yield last, columns


def n_blocks(size=None):
    """Aggregate: how many blocks the members of a bucket need, by their number and, if given, their bytes of text."""
    by_count = F.ceil(F.count("*") / BLOCK)
    return (by_count if size is None else F.greatest(by_count, F.ceil(F.sum(size) / BLOCK_BYTES))).cast("int").alias("blocks")


def block_pairs(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """The members of ``buckets`` (bucket, blocks) once for each pair of blocks (a, b) that their own block is in."""
    return (members.join(buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "block",
                    *[c for c in members.columns if c != "bucket"]))


def confirm_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs with ``linked``: whether their full sets reach the threshold."""
    def compared(batches):
        last = None
        for batch in batches:
            linked = []
            for other, a, b in zip(*(batch.column(c).to_pylist() for c in ("other", "text", "other_text"))):
                if last is None or last[0] != other:
                    last = other, shingle_set(b, width)
                mine = shingle_set(a, width)
                both = len(np.intersect1d(mine, last[1], assume_unique=True))
                linked.append(100 * both >= percent * (len(mine) + len(last[1]) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                                             ["class", "other", "linked"])

    other = texts.select(F.col("class").alias("other"), F.col("text").alias("other_text"))
    return (pairs.select("class", "other").join(texts, "class").join(other, "other")
            .select("class", "other", "text", "other_text").mapInArrow(compared, "class long, other long, linked boolean"))


def join_groups(groups: DataFrame, links: DataFrame, save) -> DataFrame:
    """``groups`` (class, group) after joining the groups that ``links`` connect, named by their least."""
    ends = links.join(groups, "class").select("other", F.col("group").alias("a"))
    ends = ends.join(groups.withColumnRenamed("class", "other"), "other").select("a", F.col("group").alias("b"))
    edges = save(ends.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
                 .select("e.*").distinct())
    names = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    while True:
        # Take the least name among the neighbours, then the name that this one has taken itself.
        near = edges.join(names.select(F.col("a").alias("b"), F.col("least").alias("n")), "b").groupBy("a").agg(F.min("n").alias("n"))
        step = names.join(near, "a").select("a", F.least("least", "n").alias("n"), F.col("least").alias("was"))
        jump = names.select(F.col("a").alias("n"), F.col("least").alias("jump"))
        new = save(step.join(jump, "n", "left").select("a", F.least("n", "jump").alias("least"), "was"))
        names = new.select("a", "least")
        if new.where("least != was").isEmpty():
            break
    return save(groups.join(names.withColumnRenamed("a", "group"), "group", "left")
                .select("class", F.coalesce("least", "group").alias("group")))
