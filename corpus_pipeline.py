"""Prepares the documents table for training: quality, near copies, repeated passages, benchmark leaks, packing.

Each stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontamination import leaked_items
from churnwise.llm.near_dedup import near_duplicates
from churnwise.llm.packing import pack
from churnwise.llm.quality import quality_scores
from churnwise.llm.substring_dedup import without_repeats
from churnwise.llm.tables import free_name, read_table, stored


def _row_key() -> Column:
    """Tells rows apart that share an id or have none. Rows with equal keys have equal texts, and so the same verdict."""
    return F.concat_ws(":", F.xxhash64("doc_id", "text"), F.hash("text", "doc_id"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose row key is not among the ``doc_id`` of ``rejected``."""
    key = free_name(docs, "row_key")
    keys = rejected.select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, _row_key()).join(keys, key, "left_anti").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on all labels, takes for bad ones."""
    keyed = docs.select(_row_key().alias("key"), "doc_id", "text")
    labels = keyed.select("key", "doc_id").join(read_table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    scores = quality_scores(keyed.select(F.col("key").alias("doc_id"), "text"), labels.select(F.col("key").alias("doc_id"), "quality").distinct())
    return _without(docs, scores.filter("predicted = 0"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, which are linked from a similarity of 80% on: the one with the smallest id.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), percent=80)
    kept = (numbered.select(F.col(row).alias("row"), "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")))
    return numbered.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(docs.columns)


def repeated_passages_cut(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that occur more than once; ``n_chars`` follows the text."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    keyed = docs.select(_row_key().alias("doc_id"), "text")
    return _without(docs, leaked_items(keyed, read_table(spark, data_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of one length, a row for each piece of a document."""
    return pack(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", repeated_passages_cut),
    ("benchmark_leaks", no_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the shared checkpoint folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
