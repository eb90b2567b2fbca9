"""Runnable jobs over a folder of corpus tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``, works on the whole
table and returns one row per document or vector; the source report has one per finding. Vocabularies are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.labelled import held_out, training_texts
from orderlake.llm.near_duplicates import near_duplicates
from orderlake.llm.packing import pack_pieces, token_pieces
from orderlake.llm.passage_quality import quality_model, quality_score
from orderlake.llm.personal_data import with_personal_data
from orderlake.llm.piece_spans import piece_digests
from orderlake.llm.quality_rules import quality_verdicts
from orderlake.llm.repeated_passages import without_repeated_passages
from orderlake.llm.source_divergence import source_divergence
from orderlake.llm.target_sampling import resample
from orderlake.llm.token_counts import token_counts
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.toxicity import toxicity_model, toxicity_score
from orderlake.llm.vector_duplicates import vector_duplicates
from orderlake.session import new_work_dir

#: Closes every tokenised document.
END_ID = 1
#: Documents of more tokens are reported as over the limit.
TOKEN_LIMIT = 2048
#: (folds, held-out fold) of the documents whose labels are kept for measuring a model.
TOXICITY_FOLDS = (5, 0)
QUALITY_FOLDS = (3, 1)
#: Kinds of personal data that are also counted.
COUNTED_KINDS = ("email", "ip", "card", "phone")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trained_toxicity(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """The toxicity model of the labelled documents outside the held-out fold; empty if there are none."""
    folds, fold = TOXICITY_FOLDS
    return toxicity_model(training_texts(docs, labels, "toxic", folds=folds, fold=fold))


def toxicity_column(docs: DataFrame, labels: DataFrame) -> Column:
    """The toxicity of each text, by a model trained on labelled documents outside the held-out fold."""
    return toxicity_score(trained_toxicity(docs, labels))(F.col("text"))


def quality_column(docs: DataFrame, labels: DataFrame) -> Column:
    """The quality of each text, by a model trained on labelled documents outside the held-out fold."""
    folds, fold = QUALITY_FOLDS
    return quality_score(quality_model(training_texts(docs, labels, "quality", folds=folds, fold=fold)))(F.col("text"))


def _scored(docs: DataFrame, score: Column, folds: tuple[int, int]) -> DataFrame:
    rows = docs.select("doc_id", held_out(F.col("doc_id"), *folds).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, and whether its label was kept from training."""
    docs = table(spark, data_dir, "documents")
    return _scored(docs, toxicity_column(docs, table(spark, data_dir, "labels")), TOXICITY_FOLDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, and whether its label was kept from training."""
    docs = table(spark, data_dir, "documents")
    return _scored(docs, quality_column(docs, table(spark, data_dir, "labels")), QUALITY_FOLDS)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files and report every document as read back from them."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    write_token_files(table(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of a document and whether the rules keep it."""
    return quality_verdicts(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document and whether it is the one that stays."""
    return near_duplicates(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places (kind:start:end, in code points) of personal data in each document."""
    found = with_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"), "found")
    of_kinds = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_KINDS),
        F.sha2(listed(of_kinds(*COUNTED_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document and whether it exceeds the token limit."""
    counts = token_counts(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset at which each piece of each document is placed."""
    pieces = token_pieces(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), END_ID)
    return pack_pieces(pieces).withColumnRenamed("id", "doc_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near-duplicates of each embedding and whether it is the one that stays."""
    return vector_duplicates(table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    digests = piece_digests(table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return digests.withColumnRenamed("id", "doc_id")


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and the words typical of each."""
    return source_divergence(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the rank of those drawn by it."""
    drawn = resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of passages that occur elsewhere, and a digest of the rest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return without_repeated_passages(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
