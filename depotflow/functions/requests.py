"""Helpers for applying request tables in bulk.

Requests carry a unique ``seq`` that orders them. A request may be delivered
twice as an exact copy with the same ``seq``; ``distinct_requests`` keeps one.
"Last wins" means the highest ``seq`` per key, which equals replaying the
requests one at a time.

``rank_within`` numbers rows 1, 2, ... inside groups by an ordering without
sending a whole group to one task: rows are range-partitioned on
(group keys, ordering), numbered inside each partition, and every
(partition, group) segment is shifted by the sizes of the same group's segments
in earlier partitions. A group holding a third of all rows is therefore spread
over many tasks. ``assign_ids`` is the same with no group keys: increasing
surrogate ids in ``seq`` order, continuing from a given last id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def distinct_requests(df: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per ``seq`` (copies share seq and are equal), optionally of one kind."""
    if kind is not None:
        df = df.filter(F.col("kind") == F.lit(kind))
    return df.dropDuplicates(["seq"])


def last_by_seq(df: DataFrame, keys: list[str], values: list[str], seq: str = "seq") -> DataFrame:
    """For each key, the values of the row with the highest seq.

    ``max_by`` over a struct is a declarative aggregate, so it combines on the
    map side: a hot key costs one partial row per task before the shuffle.
    """
    packed = F.struct(*[F.col(v) for v in values])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(seq)).alias("_last"), F.max(seq).alias(f"last_{seq}"))
            .select(*keys, f"last_{seq}", *[F.col(f"_last.{v}").alias(v) for v in values]))


def first_by(df: DataFrame, keys: list[str], order: str = "id") -> DataFrame:
    """For each key (nulls grouped together), the whole row with the lowest ``order``."""
    cols = df.columns
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_first"))
            .select("_first.*"))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], out: str = "rn",
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per group of ``keys`` in ``order`` (which must make rows
    unique within a group). Exact and deterministic; see the module notes on skew.

    The range-partitioned, numbered rows are checkpointed once (to the shared
    checkpoint folder) so that the partition boundaries, which come from a sample,
    are fixed for both the segment counts and the final numbering.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    # Without a count adaptive execution sizes the partitions, so that few rows take few tasks.
    count = [partitions] if partitions else []
    tagged = (df.repartitionByRange(*count, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_pid", F.shiftright("_mid", _POS_BITS)))
    seg = (tagged.groupBy("_pid", *keys)
           .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    # A group has at most one segment in each partition, so these windows are small.
    w = Window.partitionBy(*keys).orderBy("_pid") if keys else Window.orderBy("_pid")
    seg = seg.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    seg = seg.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_spid"),
                     "_first", "_before")
    if not keys:
        # One row for each partition. Joined by a shuffle, several whole partitions could meet in one task.
        seg = F.broadcast(seg)
    cond = tagged["_pid"] == seg["_spid"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(seg[f"_k_{k}"])
    joined = tagged.join(seg, cond, "inner")
    return (joined.withColumn(out, (F.col("_mid") - F.col("_first") + 1 + F.col("_before")).cast("bigint"))
            .drop("_mid", "_pid", "_spid", "_first", "_before", *[f"_k_{k}" for k in keys]))


def assign_ids(df: DataFrame, order: list[Column], last_id: Column, out: str = "id") -> DataFrame:
    """Surrogate ids ``last_id + 1, last_id + 2, ...`` in ``order``.

    ``last_id`` is a Column, for example the literal highest id of the target
    table (``with_last_id``), so ids never reuse an issued id.
    """
    ranked = rank_within(df, [], order, out="_rank")
    return ranked.withColumn(out, (last_id + F.col("_rank")).cast("bigint")).drop("_rank")


def last_issued_id(table: DataFrame, id_col: str = "id", referring: tuple[DataFrame, str] | None = None) -> int:
    """The highest id issued in ``table`` (0 when empty): one scalar, read once.

    ``referring`` names a table and its column that points to these ids. An id that it
    still holds counts as issued even if its row is gone, so that no new row takes over
    the old one's lines.
    """
    ids = table.select(F.col(id_col).alias("id"))
    if referring:
        ids = ids.unionByName(referring[0].select(F.col(referring[1]).alias("id")))
    return int(ids.agg(F.max("id")).first()[0] or 0)


def with_last_id(df: DataFrame, table: DataFrame, id_col: str = "id", alias: str = "_last_id") -> DataFrame:
    """Attach the highest issued id of ``table`` (0 when empty) as a literal column."""
    return df.withColumn(alias, F.lit(last_issued_id(table, id_col)).cast("bigint"))


def sum_before(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group of ``keys`` that come earlier in ``order``.

    Like ``rank_within``, for any group size: a range partitioning splits a hot group into
    segments, each is summed by itself, and the sums of earlier segments are added. ``order`` must make
    rows unique within a group. The frame is checkpointed, so pass only the columns needed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    segments = tagged.groupBy(*keys, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_part").alias("_segment"),
                               F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = tagged["_part"] == segments["_segment"]
    for k in keys:
        same = same & tagged[k].eqNullSafe(segments[f"_k_{k}"])
    summed = tagged.join(segments, same).withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("_offset"))
    return summed.select(*df.columns, out)


def last_named_id(*columns: tuple[DataFrame, str]) -> int:
    """The highest id that any of the (table, column) pairs holds, 0 if none: above it, no row or request names an id."""
    named = None
    for table, column in columns:
        highest = table.agg(F.max(F.col(column).cast("bigint")).alias("id"))
        named = highest if named is None else named.unionByName(highest)
    return int(named.agg(F.max("id")).first()[0] or 0)
