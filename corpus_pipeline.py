"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read again as
the next stage's ``docs``. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm import near_duplicates, packing, quality_rules, secret_scan, source_mixing
from candlekit.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    A document without an id gets a negative one made from its text, so that it is judged like any
    other and the later stages can follow it. Of rows that repeat an id, all stay if one is good.
    """
    made = -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    verdicts = quality_rules.judge_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    kept = verdicts.where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of it."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares.

    The stream takes a document a whole number of times, but for one document at each source's end;
    that one counts as taken if at least half of it is.
    """
    taken = source_mixing.mix_sources(docs)[1]
    copies = taken.where("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.join(copies.where("copies > 0"), "doc_id").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_copy), ("secrets", hide_secrets),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
