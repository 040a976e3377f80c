"""Corpus jobs of (spark, root): each applies one operator to a whole table below ``root``.

They report lengths, offsets and digests in place of token ids and rewritten texts; call the
operators themselves for those. The vocabulary is ``word_bpe_49k.json`` in TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import (bpe, importance, jaccard_join, language_id, minhash, packing, pivot_clusters, quality_rules,
                           resharding, simple8b, site_style, vantage_trees)
from depotflow.llm.tokens import default_vocabulary
from depotflow.session import work_dir

END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line-first quality verdict and base measures of each document."""
    return quality_rules.judge_documents(_table(spark, root, "documents")).drop("clean_text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others, by inner product, of every twentieth embedding."""
    return vantage_trees.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Length, place and checksum of each document's ids, read back from word-aligned token files."""
    path = work_dir(spark, "token-ids") + "/blocks"
    simple8b.write_token_ids(_table(spark, root, "documents"), path, default_vocabulary(), END_ID)
    return simple8b.read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    texts = site_style.extract_main_text(_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = bpe.encode_and_decode(_table(spark, root, "documents"), default_vocabulary())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by a model that never saw the held-out quarter of them."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return (language_id.identify(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), default_vocabulary(), END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents' files rewritten as eight shards of equal bytes, with the fewest bytes moved."""
    placed, affected = resharding.reshard(_table(spark, root, "documents"), "_metadata.file_path", 8)
    shards = resharding.rewrite_shards(placed.select("doc_id", "text", "size", "slot", "shard"), affected,
                                       work_dir(spark, "shards") + "/documents")
    return shards.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash.near_duplicates(_table(spark, root, "documents"), width=2, percent=80)


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings' clusters around eight centroids after ten rounds, with each cluster's summed distances."""
    found = pivot_clusters.cluster(_table(spark, root, "embeddings"), k=8, rounds=10, dimensions=64)
    rows = [(c, min(spread, 2**63 - 1), hashlib.sha256(",".join(map(str, v.tolist())).encode()).hexdigest())
            for c, (spread, v) in enumerate(zip(found.inertia, found.centroids))]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")
    return (found.members.join(F.broadcast(clusters), "cluster")  # one row for each centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia",
                    F.lit(min(sum(found.inertia), 2**63 - 1)).cast("long").alias("inertia"), "centroid_sha256"))


def shared_passage_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word passages, found exactly."""
    return jaccard_join.linked_groups(_table(spark, root, "documents"))
