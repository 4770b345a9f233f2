"""A training corpus from raw documents: clean, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes the documents its predecessor
kept and returns documents again, except the last, which returns the packed
pieces. ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.llm import line_dedup, mixing, near_dedup, packing, quality
from lakemart.session import stored_copy


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return line_dedup.drop_shared_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, which follow the documents' order."""
    return packing.pack_documents(packing.stored_order(docs), position="position")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
