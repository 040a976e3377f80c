"""Importance resampling: draw the documents whose words are most like those of a target.

Each run of words is a feature and falls into a bucket by the CRC-32 of its bytes. A bucket
that the target fills more than the corpus does raises a document's weight, and seeded noise
turns the highest scores into a weighted sample without replacement.

A CRC is linear: every byte contributes by its value and its distance from the end, whatever
stands beside it. One table holds these contributions, so the CRCs of all features of a text
are XORs over spans of looked-up numbers, with one constant for each length. Spans longer than
the table are folded block by block, the CRC so far joining the first bytes of the next block.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.requests import rank_within
from depotflow.session import ship_package, work_dir

#: Bytes of a span that the table covers; longer spans are folded.
REACH = 512
#: Bytes of features that are looked up together.
CHUNK = 1 << 18

#: Bytes that belong to words: digits, letters and all bytes of characters beyond ASCII.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC by its distance from the end, and the CRC of so many zero bytes."""
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [last]
    for _ in range(REACH - 1):
        rows.append(rows[-1] >> np.uint32(8) ^ last[rows[-1] & np.uint32(255)])
    return np.array(rows), np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _folded(span: np.ndarray) -> int:
    """CRC-32 of a span of any length."""
    table, _ = _tables()
    register = np.frombuffer(b"\xff\xff\xff\xff", np.uint8)
    size = len(span) % REACH or REACH
    for at in [0, *range(size, len(span), REACH)]:
        block = span[at:at + (size if at == 0 else REACH)].copy()
        n = min(4, len(block))
        block[:n] ^= register[:n]
        crc = int(np.bitwise_xor.reduce(table[np.arange(len(block) - 1, -1, -1), block]))
        if n < 4:  # a first block shorter than the register leaves its upper bytes, moved down
            crc ^= int.from_bytes(register.tobytes(), "little") >> 8 * n
        register = np.frombuffer(crc.to_bytes(4, "little"), np.uint8)
    return crc ^ 0xFFFFFFFF


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data`` (bytes); spans hold a byte at least and may overlap."""
    table, zeros = _tables()
    sizes = ends - starts
    out = np.zeros(len(starts), np.uint32)
    short = np.flatnonzero(sizes <= REACH)
    parts = np.cumsum(sizes[short]) // CHUNK
    for rows in np.split(short, np.flatnonzero(np.diff(parts)) + 1):
        if len(rows):
            n = sizes[rows]
            first = np.cumsum(n) - n
            left = np.repeat(first + n - 1, n) - np.arange(n.sum())  # bytes that follow in the span
            adds = table[left, data[np.repeat(ends[rows] - 1, n) - left]]
            out[rows] = np.bitwise_xor.reduceat(adds, first) ^ zeros[n]
    for i in np.flatnonzero(sizes > REACH):
        out[i] = _folded(data[starts[i]:ends[i]])
    return out


def feature_crcs(text: bytes | None, least: int, most: int) -> tuple[int, np.ndarray]:
    """The text's number of words, and the CRC-32 of each run of ``least`` to ``most`` of them.

    Words are runs of letters and digits, A-Z in lower case and joined by one space. A null
    text has none.
    """
    raw = _LOWER[np.frombuffer(text or b"", np.uint8)]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _IN_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if most > 1 and len(starts):
        sizes = ends - starts
        keep = inside[1:-1].copy()
        keep[ends[:-1]] = True  # one separator after each word but the last
        raw = np.where(inside[1:-1], raw, np.uint8(32))[keep]
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
    found = [span_crcs(raw, starts[:len(starts) - n + 1], ends[n - 1:]) for n in range(least, most + 1) if n <= len(starts)]
    return len(starts), np.concatenate(found) if found else np.zeros(0, np.uint32)


def bucket_counts(texts: DataFrame, least: int, most: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Each task adds up its own first."""
    def counted(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(feature_crcs(text, least, most)[1] % np.uint32(buckets), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: thousandths of the log ratio of its smoothed shares."""
    n = len(corpus)
    whole, aimed = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole / ((s + 1.0) * aimed)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, least: int = 1, most: int = 1, buckets: int = 10_000) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``docs`` (doc_id, text), by its likeness to ``target`` (text).

    A document without words weighs 0. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, least, most, buckets), bucket_counts(target, least, most, buckets))

    def weighed(batches):
        for batch in batches:
            rows = [feature_crcs(text, least, most) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([len(f) for _, f in rows], pa.int64()),
                 pa.array([int(gains[f % np.uint32(buckets)].sum()) for _, f in rows], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 20, seed: int = 2024, **features) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``shortest`` words, those most like ``target`` first.

    Returns doc_id, n_features, weight, score and rank of every row of ``docs``; rank is null
    if it is not drawn. The score is the weight plus noise that only ``seed`` and doc_id decide, so
    that the highest scores are a sample in which likely documents have the better chance. Ties go
    to the smaller doc_id; rows that repeat a doc_id are ranked one by one, and rows without one
    share their noise and come first among ties.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    path = work_dir(docs.sparkSession, "weights") + "/documents"
    weigh_documents(docs, target, **features).write.parquet(path)  # texts are read no further for the ranking
    scored = docs.sparkSession.read.parquet(path).withColumn("score", (F.col("weight") + noise).cast("long"))
    ranked = rank_within(scored.withColumn("long_enough", F.col("n_words") >= shortest), ["long_enough"],
                         [F.desc("score"), F.asc_nulls_first("doc_id"), F.asc("n_features"), F.asc("weight")], out="place")
    drawn = ranked.where("long_enough").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("long_enough") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
