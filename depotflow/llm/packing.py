"""Training sequences of several context sizes, packed with next to no padding.

Every document is cut into as many windows of the longest size as it fills; what is left
is routed to the smallest size (tier) that holds it. Tiers are packed from the longest
down: each window opens with a piece of its own tier, takes the largest shorter pieces
that fit, and closes its last gap with the head of a shorter piece, whose tail goes back
to its tier. So all windows are full but the last of a batch. Windows are then dealt to
step groups of nearly equal attention cost.

Tasks pack their own documents where they lie: there is no shuffle, no group of rows and
no hot key, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.llm.tokens import read_vocabulary, text_encoder
from depotflow.session import ship_package

TIERS = (512, 1024, 2048, 4096)
#: Documents are packed together until they hold so many tokens; this bounds a task's memory.
BATCH_TOKENS = 8_000_000
#: Tokens of a training step's group of sequences.
GROUP_TOKENS = 65_536

PIECES = ("doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, "
          "tier int, step_group long")


def plan_windows(lengths: list[int], tiers=TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (tier, [(document, start, length)]) that hold every token of every document once.

    Each window but the last is exactly as long as its tier. The last may be shorter; its
    tier is then the longest size.
    """
    longest = tiers[-1]
    windows, pool = [], []  # pool: (length, document, start), shortest first
    for doc, n in enumerate(lengths):
        full = n // longest * longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, full, longest)]
        if n > full:
            pool.append((n - full, doc, full))
    pool.sort()
    while pool:
        n, doc, start = pool.pop()
        tier = next(t for t in tiers if t >= n)
        pieces, gap = [(doc, start, n)], tier - n
        while gap and pool:
            fit = bisect_right(pool, (gap, float("inf")))
            n, doc, start = pool.pop(max(fit - 1, 0))
            if n > gap:  # even the shortest is too long: it gives its head
                insort(pool, (n - gap, doc, start + gap))
                n = gap
            pieces.append((doc, start, n))
            gap -= n
        windows.append((tier if not gap else longest, pieces))
    return windows


def step_groups(windows: list[tuple[int, list]], group_tokens: int = GROUP_TOKENS) -> list[int]:
    """A group number for each window; costs (tokens times context) differ little between groups."""
    groups = [(0, g) for g in range(max(1, round(sum(t for t, _ in windows) / group_tokens)))]
    out = [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: -windows[i][0]):
        cost, g = heapq.heappop(groups)
        out[i] = g
        heapq.heappush(groups, (cost + windows[i][0] ** 2, g))
    return out


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, tiers=TIERS) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text), each with its place in a sequence.

    ``ids`` are little-endian unsigned 32-bit integers. A null text is empty and yields its
    end id alone; repeated and null doc_ids are packed like any other row; other columns
    are ignored. Sequences that are not exactly as long as their tier are to be padded to
    the longest size; there is at most one for each batch of ``BATCH_TOKENS`` tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        from pyspark import TaskContext

        encode, next_id = text_encoder(vocabulary.value), TaskContext.get().partitionId() << 40

        def packed(keys, ids):
            nonlocal next_id
            windows = plan_windows([len(x) // 4 for x in ids], tiers)
            groups, rows = step_groups(windows), []
            for i, ((tier, inside), group) in enumerate(zip(windows, groups)):
                at = 0
                for doc, start, n in inside:
                    rows.append((keys[doc], start, len(ids[doc]) // 4, ids[doc][4 * start:4 * (start + n)],
                                 next_id + i, at, tier, next_id + group))
                    at += n
            next_id += len(windows)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = [c.split()[0] for c in PIECES.split(", ")]
            for i in range(0, len(rows), 4000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[i:i + 4000]), types)], names)

        keys, ids, size = [], [], 0
        for batch in batches:
            more, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(more), 256):
                found = [x + end for x in encode(texts[i:i + 256])]
                keys += more[i:i + 256]
                ids += found
                size += sum(map(len, found)) // 4
                if size >= BATCH_TOKENS:
                    yield from packed(keys, ids)
                    keys, ids, size = [], [], 0
        if ids:
            yield from packed(keys, ids)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)
