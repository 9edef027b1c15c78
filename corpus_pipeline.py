"""From raw documents to packed training sequences: each stage writes a table that the next one reads.

Poor documents go first, then near copies, then passages that repeat across documents. What is left is put in the order
of the source mix and packed into sequences of tokens that follow this order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import mixing, near_duplicates, packing, quality, substrings
from comptoir.llm.work import read
from comptoir.session import work_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality.drop_poor_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: shingles of five words, similarity 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; ``n_chars`` follows the shorter text."""
    return substrings.drop_repeated_passages(docs).drop("removed").withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the source mix, with their ``position`` in it."""
    return mixing.in_mixed_order(docs, position_col="position")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, numbered in the order of the source mix."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer, position_col="position" if "position" in docs.columns else None)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_passages),
    ("source mix", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents under ``sf_dir`` and returns the last table."""
    folder, docs = work_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
