"""Prepares a folder's documents for training, in four stages.

``run`` applies the stages of ``STAGES`` in order.  Each stage's result is
written as Parquet and read back as the next stage's documents.

The documents need the columns doc_id, text and lang; any others stay until the
last stage.  Null and empty texts have no language and go in the first stage.
Without labelled languages nothing can be identified, so nothing stays.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakline.llm import language_id, near_duplicates, packing, quality_rules
from leakline.llm.queries import vocabulary_file
from leakline.llm.tables import read, stored
from leakline.session import ship_package


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the collection's own ``lang`` column teaches."""
    ship_package(spark)
    whole = docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))
    return language_id.identify(whole, F.lit(True), keep=["document"]).where("not rejected").select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    ship_package(spark)
    return quality_rules.keep(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by a number of their own, as ids may be missing or repeated.
    """
    ship_package(spark)
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.struct("*").alias("document")),
                      "numbered-documents")
    groups = near_duplicates.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc_id"), "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")))
    return numbered.join(kept.select("first.row"), "row", "left_semi").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their token ids and their places in training sequences of 2048 tokens."""
    ship_package(spark)
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_quality),
    ("near duplicates", without_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
