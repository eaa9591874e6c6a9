"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on; all but the last keep the columns of ``documents``.  :func:`run` stores
every stage's result in the shared folder, so a lost executor costs at most
the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends.llm import bpe, exact_dedup, language, mixing, simhash
from chain_trends.llm.common import small_batches
from chain_trends.llm.queries import documents, rank_file
from chain_trends.session import new_work_dir

LEAST_LANGUAGE_SCORE = 0.5


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; those without letters, or equally like several languages, go."""
    small_batches(spark)
    found = docs.select(F.struct("*").alias("doc"), language.identify(F.col("text"), docs, language.train(docs)).alias("found"))
    clear = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_dedup.without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return simhash.without_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for."""
    return mixing.mixed(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit) and where each token ends in its bytes."""
    small_batches(spark)
    coded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), rank_file()).alias("t"))
    return coded.select(
        "doc_id", "lang", "source", F.floor(F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
        F.col("t.ids").alias("token_ids"), F.col("t.ends").alias("token_ends"),
    )


STAGES = [
    ("language identification", in_known_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_by_source),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result is read back from the last stage's table."""
    docs, root = documents(spark, folder), new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
