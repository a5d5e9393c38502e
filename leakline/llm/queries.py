"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakline.llm import (
    embedding_duplicates,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    phrase_mining,
    quality_classifier,
    quality_rules,
    sql_bpe,
    token_store,
    toxicity,
    vector_search,
)
from leakline.llm.tables import read, remainder
from leakline.session import fresh_folder


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return vector_search.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates at a similarity of 85 %."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to a token store and describes each document as read back."""
    path = fresh_folder(spark, "token-store")
    token_store.write(read(spark, folder, "documents"), path, vocabulary_file("byte_bpe_50k.json"))
    return token_store.read(spark, path)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it."""
    judged = quality_rules.judge(read(spark, folder, "documents").select("doc_id", "text"))
    failed = quality_rules.RULES["short"]() | quality_rules.RULES["repeated words"]()
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept", "rejected_by")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    held_out = remainder("doc_id", 4) == 2
    found = language_id.identify(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's learned quality, from three of four folds of the labels."""
    held_out = remainder("doc_id", 4) == 2
    found = quality_classifier.score(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four of five folds of the labels."""
    held_out = remainder("doc_id", 5) == 0
    found = toxicity.score(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or carries a notice of."""
    return license_scan.scan(read(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    return sql_bpe.encode_and_decode(read(spark, folder, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near duplicates of the same label at a cosine of 0.98."""
    return embedding_duplicates.near_duplicates(read(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_mining.mine(read(spark, folder, "documents"))
