"""Exact join of texts on the overlap of their word n-grams, in tiles of sets of like size.

Sets that overlap by ``percent`` of their union share one of their first elements, if all are
put in one order: of n elements, the first n - ceil(n * percent / 100) + 1 will do. Any order
is exact. Here n-grams that many texts share come last, so that a common passage makes no
candidates, and the rest follow their hashes. Each such first element is a key.

Sets under one key are compared in tiles by size, since linked sets differ little in size. Each
set has a bitmap of its elements' hashes, in which every bit says whether an odd number fell
there. Two bitmaps differ in no more bits than the sets differ in elements, so counting bits bounds the
overlap from above. Pairs within the bound are confirmed by intersecting their sorted sets.

Only links between groups that are still apart matter. First each set meets the best connected
one under its keys, which joins most groups of copies; then its nearest by bitmap in another
group; at last every one in another group within the bound. So a large group gives
a few rows for each member, never all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.groups import block_pairs, confirm_links, in_groups, join_groups, n_blocks
from depotflow.llm.shingles import shingle_set
from depotflow.session import ship_package, work_dir

#: Texts that are searched together for common n-grams, and how many of them must share one.
SAMPLE_ROWS, COMMON_IN = 1_000, 10
#: So many common n-grams are put last, the commonest first. More only cost time.
MOST_COMMON = 1 << 16
#: The fewest bits of a bitmap.
LEAST_BITS = 2_048


def bitmap(elements: np.ndarray) -> bytes:
    """A bit for each residue of the hashes, set if an odd number of elements has it; about 8 bits an element."""
    bits = max(LEAST_BITS, 1 << (8 * len(elements) - 1).bit_length())
    odd = np.bincount((elements >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(packed: bytes, size: int) -> bytes:
    """A bitmap as it would be with ``size`` bytes, a power of two of at most its own size."""
    return np.bitwise_xor.reduce(np.frombuffer(packed, np.uint8).reshape(-1, size), axis=0).tobytes()


def most_different(a, b, percent: int):
    """How many elements, in one of them alone, linked sets of ``a`` and ``b`` elements have at most."""
    return (a + b) * (100 - percent) // (100 + percent)


def _features(docs: DataFrame, width: int) -> DataFrame:
    """Size, class and bitmap of each text's set; every thousandth row or so also lists n-grams common around it."""
    def features(batches):
        for batch in batches:
            for at in range(0, len(batch), SAMPLE_ROWS):
                part = batch.slice(at, SAMPLE_ROWS)
                sets = [shingle_set(text, width) for text in part.column(1).to_pylist()]
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                common = found[times >= COMMON_IN].view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "text_hash": part.column(2), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "class": pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets], pa.int64()),
                    "bits": pa.array([bitmap(s) if len(s) else None for s in sets], pa.binary()),
                    "common": pa.array([common, *[None] * (len(part) - 1)], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        features, "doc_id long, text_hash long, n_shingles long, class long, bits binary, common array<long>")


def first_elements(elements: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The elements of which linked sets share one. ``common`` (sorted) come last in the order."""
    n = len(elements) - -(-len(elements) * percent // 100) + 1
    at = np.minimum(np.searchsorted(common, elements), max(len(common) - 1, 0))
    late = common[at] == elements if len(common) else np.zeros(len(elements), bool)
    return np.concatenate([elements[~late], elements[late]])[:n]


def _keys(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Keys that two classes or more have, with these classes (key, class, n), each once."""
    def keyed(batches):
        for batch in batches:
            for at in range(0, len(batch), SAMPLE_ROWS):
                sets = [shingle_set(text, width) for text in batch.column(0).slice(at, SAMPLE_ROWS).to_pylist()]
                sets = [s for s in sets if len(s)]
                if sets:
                    keys = [first_elements(s, common, percent) for s in sets]
                    counts = [len(k) for k in keys]
                    classes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets], np.int64)
                    yield pa.RecordBatch.from_pydict({
                        "key": np.concatenate(keys).view(np.int64), "class": np.repeat(classes, counts),
                        "n": np.repeat(np.array([len(s) for s in sets], np.int32), counts)})

    def shared(batches):
        # The last row waits for the next batch, which may hold its key or its copy.
        held, open_ = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)], False
        for batch in batches:
            key, class_, n = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns))
            if not len(key):
                continue
            new = np.append(True, (key[1:] != key[:-1]) | (class_[1:] != class_[:-1]))
            key, class_, n = key[new], class_[new], n[new]
            same = key[1:] == key[:-1]
            member = np.append(open_, same) | np.append(same, False)
            yield pa.RecordBatch.from_pydict({"key": key[:-1][member[:-1]], "class": class_[:-1][member[:-1]], "n": n[:-1][member[:-1]]})
            held, open_ = [key[-1:], class_[-1:], n[-1:]], bool(member[-1])
        if open_:
            yield pa.RecordBatch.from_pydict(dict(zip(("key", "class", "n"), held)))

    schema = "key long, class long, n int"
    return (docs.select("text").mapInArrow(keyed, schema).repartition("key").sortWithinPartitions("key", "class")
            .mapInArrow(shared, schema))


def _with_tile_bits(classes: DataFrame) -> DataFrame:
    """``classes`` with their bitmaps also folded to about one bit an element, enough to tell unlike sets in a tile."""
    def short(batches):
        for batch in batches:
            bits = [folded(b, max(LEAST_BITS, len(b)) // 8) for b in batch.column("bits").to_pylist()]
            yield batch.append_column("tile_bits", pa.array(bits, pa.binary()))

    return classes.select("class", "text_hash", "bits", "n").mapInArrow(short, "class long, text_hash long, bits binary, n long, tile_bits binary")


def _like_sizes(a: str, b: str, percent: int):
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each class with the best connected one under each of its keys."""
    keys = members.groupBy("class").agg((F.count("*") / F.max("n")).alias("share"))
    hubs = (members.join(keys, "class").groupBy("key")
            .agg(F.max_by(F.struct("class", "n"), F.struct("share", "class")).alias("hub")))
    return (members.join(hubs, "key").where(F.col("class") != F.col("hub.class")).where(_like_sizes("n", "hub.n", percent))
            .select("class", F.col("hub.class").alias("other")).distinct())


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Members by key and size band (bucket); each also stands, as not ``own``, with the next larger band."""
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    rows = members.withColumn("up", F.explode(F.array(F.lit(0), F.lit(1))))
    tiles = rows.select(F.xxhash64("key", band + F.col("up")).alias("bucket"), "class", "group", "n", (F.col("up") == 0).alias("own"))
    mixed = (tiles.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("own").alias("any"), n_blocks(),
                                         F.count("*").alias("size"), F.bit_xor(F.xxhash64("class", "own")).alias("who"))
             .where("low != high and any"))
    # Texts that share a passage meet under many keys; tiles with the same members are compared once.
    return block_pairs(tiles, mixed.groupBy("who", "size").agg(F.min("bucket").alias("bucket"), F.min("blocks").alias("blocks"))
                       .select("bucket", "blocks"))


def _tile_pairs(members: DataFrame, bitmaps: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of classes in different groups whose bitmaps allow a link; of each class only its ``nearest``, if asked."""
    def found(batches):
        for _, (blocks, classes, groups, sizes, own, packed) in in_groups(batches, 3):
            blocks, classes, groups, sizes, own = map(np.array, (blocks, classes, groups, sizes, own))
            width = min(map(len, packed))
            packed = np.frombuffer(b"".join(p if len(p) == width else folded(p, width) for p in packed), np.uint64).reshape(len(classes), -1)
            # Two blocks meet each other, one block itself. The largest group need not search.
            names, number, counts = np.unique(groups, return_inverse=True, return_counts=True)
            searching = np.flatnonzero(number != counts.argmax())
            for i in range(0, len(searching), 64):
                left = searching[i:i + 64]
                best = np.full(len(left), np.iinfo(np.int64).max)
                partner = np.zeros(len(left), np.int64)
                for j in range(0, len(classes), 1024):
                    right = slice(j, j + 1024)
                    differ = np.bitwise_count(packed[left, None] ^ packed[right]).sum(axis=2, dtype=np.int64)
                    open_ = ((differ <= most_different(sizes[left, None], sizes[right], percent)) & (groups[left, None] != groups[right])
                             & (own[left, None] | own[right]) & ((blocks[left, None] != blocks[right]) | (blocks.min() == blocks.max())))
                    if not nearest:
                        a, b = np.nonzero(open_)
                        if len(a):
                            yield pa.RecordBatch.from_pydict({"class": classes[left[a]], "other": classes[right][b]})
                        continue
                    differ[~open_] = np.iinfo(np.int64).max
                    at = differ.argmin(axis=1)
                    least = differ[np.arange(len(left)), at]
                    partner[least < best] = classes[right][at[least < best]]
                    best = np.minimum(best, least)
                if nearest and (hit := best < np.iinfo(np.int64).max).any():
                    yield pa.RecordBatch.from_pydict({"class": classes[left[hit]], "other": partner[hit]})

    rows = _tiles(members, percent).join(bitmaps.select("class", "tile_bits"), "class")
    return (rows.select("bucket", "a", "b", "block", "class", "group", "n", "own", "tile_bits").repartition("bucket", "a", "b")
            .sortWithinPartitions("bucket", "a", "b").mapInArrow(found, "class long, other long")
            .select(F.least("class", "other").alias("class"), F.greatest("class", "other").alias("other")).distinct())


def _within_bound(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole bitmaps still allow a link."""
    def kept(batches):
        for batch in batches:
            keep = []
            for a, b, n, m in zip(*(batch.column(c).to_pylist() for c in ("bits", "other_bits", "n", "other_n"))):
                size = min(len(a), len(b))
                differ = np.bitwise_count(np.frombuffer(folded(a, size), np.uint64) ^ np.frombuffer(folded(b, size), np.uint64)).sum(dtype=np.int64)
                keep.append(bool(differ <= most_different(n, m, percent)))
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("class", "other")], ["class", "other"])

    other = bitmaps.select(F.col("class").alias("other"), F.col("bits").alias("other_bits"), F.col("n").alias("other_n"))
    return (pairs.join(bitmaps.select("class", "bits", "n"), "class").join(other, "other")
            .select("class", "other", "bits", "n", "other_bits", "other_n").mapInArrow(kept, "class long, other long"))


def linked_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    Two texts link if their sets of ``width``-word n-grams, A-Z in lower case, share ``percent`` (1 to 99) of
    their union or more; component_id is the least doc_id that links reach. A text with fewer
    words is one n-gram; one that is null or without words is linked with nothing. Rows that
    repeat a doc_id are rows of their own; a row without one takes the least of its group, if any has
    one. Other columns are ignored. Sets and n-grams are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder, saved = work_dir(spark, "jaccard-join"), [0]

    def save(frame: DataFrame) -> DataFrame:
        saved[0] += 1
        frame.write.parquet(f"{folder}/{saved[0]}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{saved[0]}")

    features = save(_features(docs, width))
    seen = features.select(F.explode("common").alias("element")).groupBy("element").agg(F.count("*").alias("n"))
    common = np.sort(np.array([r[0] for r in seen.orderBy(F.desc("n"), "element").limit(MOST_COMMON).collect()], np.int64).view(np.uint64))
    members = save(_keys(docs, width, percent, common))
    groups = save(members.select("class").distinct().withColumn("group", F.col("class")))

    classes = features.where("class is not null")
    chosen = classes.join(groups, "class", "left_semi").groupBy("class").agg(
        F.min("text_hash").alias("text_hash"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n"))
    bitmaps = save(_with_tile_bits(chosen))
    # One text stands for its class; its hash finds it among the documents.
    texts = save(docs.select(F.xxhash64("text").alias("text_hash"), "text").join(bitmaps.select("class", "text_hash"), "text_hash")
                 .dropDuplicates(["text_hash"]).select("class", "text"))

    def join_linked(groups: DataFrame, pairs: DataFrame) -> DataFrame:
        # Stored pairs have a known size: few of them are sent to the texts, instead of texts to them.
        likely = save(_within_bound(save(pairs), bitmaps, percent))
        named = likely.select(F.explode(F.array("class", "other")).alias("class")).distinct()
        linked = save(confirm_links(likely, texts.join(named, "class", "left_semi"), width, percent)).where("linked")
        return join_groups(groups, linked, save)

    groups = join_linked(groups, _hub_pairs(members, percent))
    for nearest in (True, False):
        groups = join_linked(groups, _tile_pairs(members.join(groups, "class"), bitmaps, percent, nearest))

    named = features.select("doc_id", "n_shingles", "class").join(groups, "class", "left").withColumn("group", F.coalesce("group", "class"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (named.join(least, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")))
