"""Importance resampling, centroid clusters and the n-gram join against plain versions of each."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from depotflow.llm import groups, importance, jaccard_join, pivot_clusters, queries

WORDS = "the river bends slowly past old mills where quiet herons wait for silver fish under low bridges".split()
# Columns that carry the names of what the operators compute.
SCHEMA = "doc_id long, text string, weight string, class string, bucket int, `group` string, n int, place int"


def rows(texts):
    return [(i, t, "w", "c", 1, "g", 2, 3) for i, t in enumerate(texts)]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(n))


# Importance resampling

def plain_features(text, least, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(least, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("widths", [(1, 1), (1, 3), (2, 2)])
def test_feature_crcs_equal_the_checksum_of_each_feature(widths):
    texts = [None, "", "--", "a", "It's ÀÉ 12x, É!", "x" * 5_000 + " yz", "b" * 513 + " " + "c" * 512, "q" * 1_027, "Word " * 70_000]
    for text in texts:
        n, found = importance.feature_crcs(None if text is None else text.encode(), *widths)
        words, features = plain_features(text, *widths)
        assert n == words and sorted(found.tolist()) == sorted(zlib.crc32(f.encode()) for f in features)


def test_resampling_equals_a_plain_version(spark):
    texts = [None, "", "few words"] + [prose(i, 10 + i % 50) for i in range(200)] + [prose(5, 40)] * 3
    target = [None, "", *(prose(i, 30) for i in range(0, 40, 4))]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    sizes = {i: plain_features(t, 1, 1) for i, t in enumerate(texts)}
    s, t = (Counter(zlib.crc32(f.encode()) % 10_000 for x in all_ for f in plain_features(x, 1, 1)[1]) for all_ in (texts, target))
    S, T = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in s}
    score = {}
    for i, (_, features) in sizes.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in features)
        score[i] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    long_enough = sorted((i for i in sizes if sizes[i][0] >= 20), key=lambda i: (-score[i][1], i))
    rank = {i: r for r, i in enumerate(long_enough[:10 * len(long_enough) // 100], 1)}
    got = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {
        i: (len(sizes[i][1]), *score[i], rank.get(i)) for i in sizes}


def test_resampling_of_odd_rows(spark):
    target = spark.createDataFrame([], "text string")
    assert importance.resample(spark.createDataFrame([], SCHEMA), target).count() == 0
    docs = spark.createDataFrame([(None, prose(1, 30), *[None] * 6)] * 3 + rows([prose(2, 30)]) * 20, SCHEMA)
    got = importance.resample(docs, target).collect()
    assert len(got) == 23 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]


# Centroid clusters

def plain_clusters(vectors, k, rounds):
    """Cluster and squared distance of each id, and the centroids, in whole Python numbers."""
    whole = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {n: [] for n in range(len(centroids))}
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else centroids[n] for n, vs in members.items()]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


def test_clusters_equal_a_plain_version(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(5, 6))
    vectors = {i: np.float32(centres[i % 5] + pick.normal(size=6) / 4) for i in range(400)}
    vectors |= {400 + i: np.float32([i % 2, 0, 0, 0, 0, 0]) for i in range(60)}  # many equal ones
    found = pivot_clusters.cluster(
        spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>"), 8, 10, 6)
    members, centroids = plain_clusters(vectors, 8, 10)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members
    assert found.centroids.tolist() == centroids
    assert found.inertia == [sum(d for c, d in members.values() if c == n) for n in range(8)]


def test_clusters_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0, None], [nan, 1.0], [inf, 0.0], [0.0, 0.0], [1e300, -1e300], [0.5, 0.5]]
    schema = "vec_id long, embedding array<double>, cluster string, v int, distance int"
    table = spark.createDataFrame([(i, v, "c", 1, 2) for i, v in enumerate(odd)] + [(None, [1.0, 1.0], None, None, None)], schema)
    found = pivot_clusters.cluster(table, 8, 2, 2)
    assert sorted((r.vec_id, r.distance) for r in found.members.collect()) == [(6, 0), (7, 0), (8, 0)]
    assert pivot_clusters.cluster(table.limit(0), 8, 2, 2).members.count() == 0


# N-gram join

def plain_groups(texts, width, percent):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    sets = {i: {tuple(w[j:j + width]) for j in range(max(len(w) - width + 1, 1))} if w else set() for i, w in words.items()}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {i: (len(s), least[i]) for i, s in sets.items()}


def edited(text: str, n: int, seed: int) -> str:
    """The text with ``n`` words replaced."""
    words, pick = text.split(), random.Random(seed)
    for i in pick.sample(range(len(words)), n):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


@pytest.mark.parametrize("width,percent", [(5, 80), (2, 60)])
def test_join_equals_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(groups, "BLOCK", 40)  # so that tiles are split
    passage = prose(500, 60)
    texts = [None, "", " \t", "one", "ONE", "a b c d", "a b c d e f g h", "a b c d e f g h i"]
    texts += [edited(prose(1, 200), n % 6, n) for n in range(120)]  # copies near the threshold
    texts += [prose(n, 100) + " " + passage for n in range(2, 60)] + [prose(9, 4_000), edited(prose(9, 4_000), 30, 1)]
    texts += [prose(n, 8) for n in range(100, 140)] * 2
    got = jaccard_join.linked_groups(spark.createDataFrame(rows(texts), SCHEMA), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(dict(enumerate(texts)), width, percent)


def test_join_of_sample_documents_equals_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = queries.shared_passage_groups(spark, sf001).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(texts, 5, 80)


def test_join_of_odd_rows(spark):
    assert jaccard_join.linked_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "x y", *[None] * 6)] * 2 + [(7, "x  Y", *[None] * 6)] * 2 + [(None, None, *[None] * 6)], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in jaccard_join.linked_groups(docs).collect())
    assert got == [(0, 0, 0), (0, 7, 1), (0, 7, 1), (7, 7, 1), (7, 7, 1)]


def test_bitmaps_bound_the_difference():
    pick = np.random.default_rng(2)
    for n in (3, 300, 5_000):
        a = np.unique(pick.integers(0, 2**64, n, np.uint64))
        b = np.unique(np.append(a[: n - n // 5], pick.integers(0, 2**64, n // 3, np.uint64)))
        x, y = jaccard_join.bitmap(a), jaccard_join.bitmap(b)
        for size in (min(len(x), len(y)), jaccard_join.LEAST_BITS // 8):
            differ = np.bitwise_count(np.frombuffer(jaccard_join.folded(x, size), np.uint8) ^ np.frombuffer(jaccard_join.folded(y, size), np.uint8)).sum(dtype=int)
            assert differ <= len(np.setxor1d(a, b))


# Registered forms

def test_jobs_return_their_columns(spark, sf001):
    sample = queries.benchmark_like_sample(spark, sf001)
    assert sample.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    found = queries.embedding_clusters(spark, sf001)
    assert found.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"),
                            ("inertia", "bigint"), ("centroid_sha256", "string")]
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding and len(r.embedding) == 64}
    members, centroids = plain_clusters(vectors, 8, 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found.collect()} == {
        i: (c, d, digests[c]) for i, (c, d) in members.items()}
