"""The corpus operators over the tables of one data folder, with small columns that sum up each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (
    bit_slices,
    conversation_trie,
    hard_negatives,
    katz,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    suffix_dedup,
    token_store,
    warc,
)
from lakemart.session import new_run_folder

NEAR_THRESHOLD = 85
QUERY_EVERY = 20
FOLDS, HELD_OUT = 5, 1
ANCHOR_EVERY = 100
RELABELLED_EVERY, LABELS = 7, 10


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a backoff model of four fifths of the documents."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    return katz.katz_scores(_table(spark, data_dir, "documents"), fold != HELD_OUT)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in as few sequences of 4096 as the fitted patterns allow."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 per cent similarity of five-word shingles."""
    groups = near_dedup.near_duplicates(_table(spark, data_dir, "documents"), NEAR_THRESHOLD)
    return groups.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("component").alias("component_id"), "kept")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors for every twentieth vector, over all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return bit_slices.top_products(vectors, F.col("vec_id") % QUERY_EVERY == 0)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that three or more documents share."""
    report = line_dedup.line_report(_table(spark, data_dir, "documents"))
    return report.select("doc_id", "n_lines", "n_dropped",
                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in the order of first use in training."""
    plan = mixing.mix_plan(_table(spark, data_dir, "documents"))
    return plan.orderBy(F.array_min("positions").asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "positions")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to files and read back from them."""
    path = new_run_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), path)
    return token_store.read_tokens(spark, path)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the quality verdict of every document."""
    return _table(spark, data_dir, "documents").select("doc_id", quality.quality("text").alias("q")).select(
        "doc_id", "q.*")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as an archive record, written to packages and read back from them."""
    return warc.archive_round_trip(_table(spark, data_dir, "pages"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with near-equal bytes in 40 shards."""
    shards = sharding.shard_documents(_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that stand earlier in the corpus."""
    cut = suffix_dedup.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations' prefixes and what sharing them would save."""
    return conversation_trie.conversation_trie(_table(spark, data_dir, "conversations"))


def close_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; some labels are moved on by one, so that close rows differ."""
    moved = F.when(F.col("vec_id") % RELABELLED_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % ANCHOR_EVERY == 0)
