"""Turns raw documents into packed training sequences.

Toxic and poor documents are dropped, one document of each group of near-duplicates
stays, personal data is masked, and what remains is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.jobs import END_ID, quality_column, table, trained_toxicity, vocabulary
from orderlake.llm.near_duplicates import without_near_duplicates
from orderlake.llm.packing import pack_pieces, token_pieces
from orderlake.llm.personal_data import masked_documents
from orderlake.llm.stored import stored
from orderlake.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored under 0.5 for toxicity; all of them if no label can train the model."""
    model = trained_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(model)(F.col("text")) < 0.5) if model else docs


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored 0.5 or more for quality."""
    return docs.where(quality_column(docs, table(spark, data_dir, "labels")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and every document without one."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each span of personal data replaced by its kind."""
    return masked_documents(docs, length_col="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents' pieces and the training sequence and offset of each."""
    pieces = token_pieces(docs, vocabulary("word_bpe_49k.json"), END_ID, with_ids=True)
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("personal-data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the stored result of the one before."""
    rows = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, data_dir), name)
    return rows
