"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

Equal sets are one class from the start. Each class has ``bands * rows`` minima; classes
that agree in a band share a bucket and are candidates. Of each minimum only the lowest
bits are kept, packed into a signature; counting equal groups of bits and correcting for
chance agreement estimates the similarity of a pair. Pairs that may reach the threshold are
confirmed on their texts.

Only links between groups that are still apart matter for the result. Two rounds compare
each class with one member of each of its buckets and join most groups of copies. Then the
signatures tell which members of a bucket may still be linked across groups; their full
sets are compared in one task for each bucket, which returns only links that join groups.
So a group of thousands of copies, or of documents that share a long passage, gives a few
rows for each member and never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.groups import block_pairs, confirm_links, in_groups, join_groups, n_blocks
from depotflow.llm.shingles import shingle_set
from depotflow.session import ship_package, work_dir

BANDS, ROWS, BITS = 42, 6, 4
#: Pairs whose estimate lies this far below the threshold are not confirmed: over four standard errors.
SLACK = 0.12
#: Rounds that compare one member of each bucket with the others, before all are compared.
HUB_ROUNDS = 2
_MASK = np.uint64(0x1111111111111111)


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier the least product with any shingle, modulo 2**32."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (short[i:i + 1024, None] * multipliers).min(axis=0), out=least)
    return least


def pack_bits(least: np.ndarray) -> bytes:
    """The lowest ``BITS`` bits of each minimum, 16 to a 64-bit word."""
    low = np.zeros(-(-len(least) // 16) * 16, np.uint64)
    low[:len(least)] = least & np.uint32(2**BITS - 1)
    return (low.reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).tobytes()


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures (last axis: words), corrected for chance agreement."""
    differ = a ^ b
    differ = differ | differ >> np.uint64(1)
    differ = (differ | differ >> np.uint64(2)) & _MASK
    agree = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / (BANDS * ROWS)
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def _features(docs: DataFrame, width: int) -> DataFrame:
    multipliers = _multipliers()

    def features(batches):
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                sizes, classes, signatures, buckets = [], [], [], []
                for text in part.column(1).to_pylist():
                    shingles = shingle_set(text, width)
                    sizes.append(len(shingles))
                    if not len(shingles):
                        classes.append(None), signatures.append(None), buckets.append(None)
                        continue
                    least = minima(shingles, multipliers)
                    classes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63)
                    signatures.append(pack_bits(least))
                    buckets.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=n) - 2**63
                                    for n, band in enumerate(least.reshape(BANDS, ROWS))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "text_hash": part.column(2),
                    "n_shingles": pa.array(sizes, pa.int64()), "class": pa.array(classes, pa.int64()),
                    "signature": pa.array(signatures, pa.binary()), "buckets": pa.array(buckets, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        features, "doc_id long, text_hash long, n_shingles long, class long, signature binary, buckets array<long>")


def _hub_pairs(members: DataFrame, signatures: DataFrame, seed: int) -> DataFrame:
    """Each member of a bucket with one other in another group, which a hash of class and bucket chooses."""
    hubs = members.groupBy("bucket").agg(
        F.min_by(F.struct("class", "group"), F.xxhash64("class", F.pmod("bucket", F.lit(4)), F.lit(seed))).alias("hub"))
    pairs = (members.join(hubs, "bucket").where(F.col("group") != F.col("hub.group"))
             .select("class", F.col("hub.class").alias("other")).distinct())
    other = signatures.select(F.col("class").alias("other"), F.col("signature").alias("other_signature"))
    return pairs.join(signatures, "class").join(other, "other").select("class", "signature", "other", "other_signature")


def _estimated(pairs: DataFrame, least: float) -> DataFrame:
    def estimated(batches):
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in (1, 3))
                found = similarity(a, b)
                keep = pa.array(found >= least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(keep), batch.column(2).filter(keep), pa.array(found).filter(keep)],
                    ["class", "other", "estimate"])

    return pairs.mapInArrow(estimated, "class long, other long, estimate double")


def _searching(groups: list) -> tuple[np.ndarray, np.ndarray]:
    """Members in the order of their groups' sizes, and those outside the largest group, who search it."""
    _, number, sizes = np.unique(np.array(groups), return_inverse=True, return_counts=True)
    order = np.lexsort((np.arange(len(sizes)), sizes)).argsort()[number]
    return order, np.flatnonzero(order < order.max())


def _near_others(packed: np.ndarray, order: np.ndarray, mine: np.ndarray, others: np.ndarray, least: float, near: np.ndarray) -> None:
    """Mark in ``near`` the members on both sides that may be linked across groups, slice by slice."""
    for i in range(0, len(mine), 128):
        left = mine[i:i + 128]
        for j in range(0, len(others), 1024):
            right = others[j:j + 1024]
            close = (similarity(packed[left, None], packed[right]) >= least) & (order[left, None] != order[right])
            near[right] |= close.any(axis=0)
            near[left] |= close.any(axis=1)


def _open_members(members: DataFrame, signatures: DataFrame, least: float) -> DataFrame:
    """The bucket members that may be linked with a member of another group, by their signatures."""
    mixed = (members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), n_blocks())
             .where("low != high").select("bucket", "blocks"))
    rows = block_pairs(members, mixed).join(signatures, "class")

    def found(batches):
        for (bucket, a, b), (blocks, classes, groups, packed) in in_groups(batches, 3):
            order, searching = _searching(groups)
            packed = np.frombuffer(b"".join(packed), np.uint64).reshape(len(classes), -1)
            near, blocks = np.zeros(len(classes), bool), np.array(blocks)
            for mine, other in {(a, b), (b, a)}:
                _near_others(packed, order, searching[blocks[searching] == mine], np.flatnonzero(blocks == other), least, near)
            if near.any():
                keep = np.array(classes)[near]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket] * len(keep)), pa.array(keep), pa.array(np.array(groups)[near])], ["bucket", "class", "group"])

    return (rows.select("bucket", "a", "b", "block", "class", "group", "signature").repartition("bucket", "a", "b")
            .sortWithinPartitions("bucket", "a", "b").mapInArrow(found, "bucket long, class long, group long").distinct())


def _remaining_links(open_members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join the groups within each bucket, by comparing full sets of all its open members.

    Each task holds the sets of one bucket, or of a pair of its blocks, and counts overlaps
    by an index of their shingles; it returns no more links than these have groups.
    """
    sizes = texts.select("class", "size")
    buckets = open_members.join(sizes, "class").groupBy("bucket").agg(n_blocks("size"))
    rows = block_pairs(open_members, buckets).join(texts, "class")

    def linked(batches):
        for _, (classes, groups, texts) in in_groups(batches, 3):
            order, searching = _searching(groups)
            sets = [shingle_set(t, width) for t in texts]
            sizes = np.array([len(x) for x in sets])
            _, code = np.unique(np.concatenate(sets), return_inverse=True)
            owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
            ends = np.cumsum(np.bincount(code))
            first = np.cumsum(sizes) - sizes
            root, out = order.copy(), []
            for i in searching:
                mine = code[first[i]:first[i] + sizes[i]]
                both = np.bincount(np.concatenate([owner[ends[c - 1] if c else 0:ends[c]] for c in mine]), minlength=len(sets))
                near = 100 * both >= percent * (sizes[i] + sizes - both)
                for j in np.flatnonzero(near & (root != root[i])):
                    if root[i] != root[j]:
                        root[root == root[j]] = root[i]
                        out.append((classes[i], classes[j]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["class", "other"])

    return (rows.select("bucket", "a", "b", "class", "group", "text").repartition("bucket", "a", "b")
            .sortWithinPartitions("bucket", "a", "b").mapInArrow(linked, "class long, other long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the group of near-duplicates that it belongs to.

    Documents are linked if their sets of ``width``-word shingles overlap by ``percent`` of
    their union or more; a group is all that links connect. Returns doc_id, n_shingles,
    component_id (least doc_id of the group) and kept (doc_id = component_id). A text that is
    null or without words is linked with nothing. Rows that repeat a doc_id are rows of
    their own; a row without doc_id is kept unless it has linked rows with one. Other columns
    are ignored. Sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder, saved = work_dir(spark, "near-duplicates"), [0]

    def save(frame: DataFrame) -> DataFrame:
        saved[0] += 1
        frame.write.parquet(f"{folder}/{saved[0]}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{saved[0]}")

    features = save(_features(docs, width))
    classes = features.where("class is not null")
    bucketed = classes.select("class", F.explode("buckets").alias("bucket")).distinct()
    shared = bucketed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = save(bucketed.join(shared, "bucket", "left_semi"))
    groups = save(members.select("class").distinct().withColumn("group", F.col("class")))
    signatures = save(classes.select("class", "signature").join(groups.select("class"), "class", "left_semi").dropDuplicates(["class"]))
    # One text stands for its class; its hash finds it among the documents.
    chosen = classes.join(groups, "class", "left_semi").groupBy("class").agg(F.min("text_hash").alias("text_hash"))
    texts = save(docs.select(F.xxhash64("text").alias("text_hash"), "text").join(chosen, "text_hash")
                 .select("class", "text", F.octet_length("text").alias("size")).dropDuplicates(["class"]))

    least = percent / 100 - SLACK
    for seed in range(HUB_ROUNDS):
        pairs = _estimated(_hub_pairs(members.join(groups, "class"), signatures, seed), least)
        order = Window.partitionBy("class").orderBy(F.desc("estimate"), "other")
        best = pairs.withColumn("n", F.row_number().over(order)).where("n <= 2")
        groups = join_groups(groups, save(confirm_links(best, texts, width, percent)).where("linked"), save)
    left = save(_open_members(members.join(groups, "class"), signatures, least))
    groups = join_groups(groups, save(_remaining_links(left, texts, width, percent)), save)

    named = features.select("doc_id", "n_shingles", "class").join(groups, "class", "left")
    named = named.withColumn("group", F.coalesce("group", "class"))
    least_ids = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (named.join(least_ids, "group", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) with exactly one of each group of near-duplicates.

    The row with the least doc_id stays, whatever other rows share that id; a row without one only if none
    has one. Of rows equal in all columns one stays. Texts that are null or without words belong to no group, so all their rows stay.
    """
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in docs.columns])
    rows = docs.withColumn("_row", row).withColumn("_text", F.xxhash64("text"))
    # Texts take the place of documents, so that rows that share an id are told apart.
    groups = near_duplicates(docs.select(F.xxhash64("text").alias("doc_id"), "text"), width, percent)
    groups = groups.where("n_shingles > 0").select(F.col("doc_id").alias("_text"), F.col("component_id").alias("_group")).distinct()
    # The first row of each text, then of each group: a text with very many copies is no hot key.
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    firsts = rows.groupBy("_text").agg(F.min(order).alias("first")).join(groups, "_text")
    chosen = firsts.groupBy("_group").agg(F.min("first").alias("first")).select("first._row")
    copies = rows.groupBy("_row").agg((F.count("*") > 1).alias("_copied")).join(chosen, "_row")
    kept = rows.join(copies, "_row")
    # Only rows that have equal ones need to be compared with each other.
    return (kept.where("not _copied").unionByName(kept.where("_copied").dropDuplicates(["_row"])).select(*docs.columns)
            .unionByName(docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))))
