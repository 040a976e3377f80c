"""Token ids in a compact word-aligned binary format, written and read by Spark.

Each 64-bit word holds a selector in its top 4 bits and up to 60 bits of payload: as many
ids as fit at the selector's width. Selector 15 is the escape: its word holds one id of up
to 32 bits, for ids wider than any packed width. Documents are stored in ascending order,
in blocks of whole documents. A block is a row of a Parquet table, with its words, its
documents' ids and lengths, and its offset among the ids of its part, so that a reader
opens any block alone and unpacks all words of one selector at once. Spark's own writer
commits the files, so a lost executor leaves no half-written part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tokens import read_vocabulary, text_encoder
from depotflow.session import ship_package

#: Ids in a word, by selector 0-7; each id then has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 6, 4, 3])
WIDTHS = 60 // COUNTS
ESCAPE = 15
#: A block is closed once it holds so many ids.
BLOCK_IDS = 65_536

BLOCKS = "part int, block int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, words binary"


def pack(ids: np.ndarray) -> np.ndarray:
    """Unsigned 32-bit ids to 64-bit words. ``unpack`` gives them back."""
    ids = np.asarray(ids, np.uint32)
    n = len(ids)
    if not n:
        return np.empty(0, np.uint64)
    # fits[s][i]: the word that starts at id i can hold COUNTS[s] ids at that selector's width.
    fits = np.full(n, ESCAPE, np.uint8)
    wide = np.zeros(n + 1, np.int32)  # ids before i that are too wide for the selector
    for s in range(len(COUNTS) - 1, -1, -1):
        np.cumsum(ids >= 1 << int(WIDTHS[s]), out=wide[1:])
        last = n - COUNTS[s] + 1
        if last > 0:
            fits[:last][wide[COUNTS[s]:] == wide[:last]] = s
    step = np.append(COUNTS, [1] * 8)[fits]
    starts, at, steps = [], 0, step.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    selectors = fits[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        rows = np.flatnonzero(selectors == s)
        count, width = (1, 0) if s == ESCAPE else (COUNTS[s], WIDTHS[s])
        for k in range(count):
            words[rows] |= ids[starts[rows] + k].astype(np.uint64) << np.uint64(k * width)
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of ``pack``'s words, as unsigned 32-bit integers."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1] * 8)[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), "<u4")
    for s in np.unique(selectors):
        rows = np.flatnonzero(selectors == s)
        count, width = (1, 32) if s == ESCAPE else (COUNTS[s], WIDTHS[s])
        mask = np.uint64((1 << int(width)) - 1)
        for k in range(count):
            ids[starts[rows] + k] = words[rows] >> np.uint64(k * width) & mask
    return ids


def write_token_ids(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) whole, end each document with ``end_id`` and write the blocks.

    Documents are dealt by ranges of doc_id. Rows that share a doc_id are stored one after
    another in the order of their texts; a null doc_id comes first, a null text is empty.
    Other columns are ignored. ``path`` must not exist.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches):
        from pyspark import TaskContext

        encode, part = text_encoder(vocabulary.value), TaskContext.get().partitionId()
        block = start = size = 0
        doc_ids, ids = [], []

        def closed():
            flat = np.frombuffer(b"".join(ids), "<u4")
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "part_start": [start], "n_ids": [len(flat)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": [[len(x) // 4 for x in ids]],
                "words": [pack(flat).tobytes()]})

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(keys), 256):
                for key, found in zip(keys[i:i + 256], encode(texts[i:i + 256])):
                    doc_ids.append(key)
                    ids.append(found + end)
                    size += len(ids[-1]) // 4
                    if size >= BLOCK_IDS:
                        yield closed()
                        block, start, size, doc_ids, ids = block + 1, start + size, 0, [], []
        if ids:
            yield closed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_ids(spark, path: str) -> DataFrame:
    """Each stored document: doc_id, start (ids of all documents before it), ids (binary).

    ``ids`` holds little-endian unsigned 32-bit integers. Blocks are decoded independently.
    Their offsets in the whole corpus come from the parts' totals, one row for each part.
    """
    ship_package(spark)
    stored = spark.read.schema(BLOCKS).parquet(path)
    totals = sorted((r.part, r.n) for r in stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    before, at = {}, 0
    for part, n in totals:
        before[part], at = at, at + n

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], np.uint64))
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts + before[row["part"]] + row["part_start"],
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return stored.mapInArrow(documents, "doc_id long, start long, ids binary")
