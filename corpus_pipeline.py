"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its
decisions take effect: poor documents, all but one of each group of near
duplicates, and documents that hold benchmark items are dropped, and
live-looking credentials are masked. The last stage returns token pieces with
their places in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.llm.decontamination import without_leaks
from basketry.llm.near_duplicates import without_near_duplicates
from basketry.llm.packing import pack_documents
from basketry.llm.quality_rules import good_documents
from basketry.llm.secrets import mask_live_secrets
from basketry.llm.tables import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_live_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokenizer's folder is named by TOKENIZER_DIR."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", keep_unleaked),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
