"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import language, near, packing, passages, privacy
from postflow.llm.staging import read_table, staged
from postflow.llm.units import tokenizer_file


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` counted again after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the model is sure of; those without a letter, or empty, go.  ``lang`` stays as it was."""
    found = language.language_of(spark, F.col("text"), language.fit(docs))
    return docs.where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= 0.5))


def first_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: the one with the least id.  Rows without an id stay."""
    later = near.near_copies(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Long passages stay in the first document that has them; documents with nothing else go."""
    return _with_length(passages.without_repeats(docs).where(F.col("text").rlike(r"\S")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced by surrogates."""
    return _with_length(privacy.hide_personal_data(docs, privacy.surrogate_key(spark)))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("known_language", known_language),
    ("first_of_near_copies", first_of_near_copies),
    ("without_repeated_passages", without_repeated_passages),
    ("without_personal_data", without_personal_data),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
