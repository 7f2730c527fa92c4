"""The operators applied to a folder of ``<table>.parquet`` files.

Every job takes (spark, folder), reads its whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlekit.llm import (language_model, main_text, near_duplicates, packing, phrases, quality_rules, repeated_text,
                           secret_scan, similar_vectors, source_mixing, token_ids, web_archives)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in sequences of 4,096 words."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document at a shingle similarity of 0.75."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict for each document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all sources takes of each document."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"))[1]


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more within a label."""
    return similar_vectors.similar_vectors(_table(spark, folder, "embeddings"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document."""
    return language_model.score_texts(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def store_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and describe each from what was written.

    ``tokenizer`` defaults to the byte-level file in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_ids.read_token_ids(token_ids.write_token_ids(_table(spark, folder, "documents"), tokenizer))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC archives and describe each from what was written."""
    return web_archives.store_pages(_table(spark, folder, "pages"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur 100 times."""
    return phrases.collocations(_table(spark, folder, "documents"))
