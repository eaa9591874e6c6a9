"""The operators applied to whole tables of a folder; each job takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends.llm import boilerplate, bpe, exact_dedup, language, lexical_search, mixing, secret_scan, sharding, simhash, suffix_tree, toxicity
from chain_trends.llm.common import small_batches

RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def rank_file(tokenizers: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    path = rank_file(tokenizers)
    coded = documents(spark, folder).select("doc_id", bpe.encode(F.col("text"), path).alias("t"))
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("t.ids"), F.col("t.ends"), path), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    model = language.train(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.identify(F.col("text"), docs, model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicate_groups(documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's text without the lines that its site repeats."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", boilerplate.host_of(F.col("url")).alias("host"), boilerplate.page_text(F.col("html")).alias("text")
    )
    return boilerplate.without_boilerplate(pages).select("page_id", "host", "text", "dropped_lines")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(3) != 1)
    found = toxicity.toxicity(documents(spark, folder), labels)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "evidence")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its equals that stays."""
    found = exact_dedup.duplicate_groups(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Every document's shard, the shards being nearly equal in bytes."""
    found = sharding.shards_by_size(documents(spark, folder), shards)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes that gives each source its weight."""
    found = mixing.mix_sizes(documents(spark, folder))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from four fifths of them."""
    docs = suffix_tree.hashed(documents(spark, folder), "doc_id", (_fold(5) == 1).alias("held_out"))
    tree, others = suffix_tree.train(docs.where(~F.col("held_out")), "words")
    found = suffix_tree.score(docs, tree, others, "doc_id", "held_out", text_col="words")
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that best match each benchmark item, to see where benchmark texts stand in the corpus."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets, with a digest of those told by their form."""
    found = secret_scan.secrets(documents(spark, folder))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    by_form = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, secret_scan.FORMS), F.sha2(text(by_form), 256).alias("base_sha256"), text("spans").alias("spans"))
