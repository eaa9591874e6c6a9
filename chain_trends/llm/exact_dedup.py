"""Exact deduplication that stays even when one text makes up much of the corpus.

Texts are equal when they are the same after lower-casing A-Z.  Equal texts
are combined in three steps: within each task, then within groups of the
digest and a salt, which spreads the copies of a frequent text over many
tasks, and last among the few winners of each digest.  Every step groups by
the text itself, not only by its digest.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chain_trends.llm.common import ascii_lower, text_or_empty

SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the row with the largest id stays.  A null text counts
    as empty.  Null ids are smaller than all others; rows that share an id
    and a text are kept or dropped together.  ``digest`` may be any
    function of the text: texts that share one are told apart by content.
    """
    spark = docs.sparkSession
    text = ascii_lower(text_or_empty(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    salted = (
        rows.groupBy(digest(F.col("text")).alias("digest"), F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    winners = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = winners.select("digest", "keep_id", "group_size").checkpoint()
    shared = groups.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    labels = rows.select("id", digest(F.col("text")).alias("digest"))
    if shared.isEmpty():
        found = labels.join(groups, "digest")
    else:  # different texts with one digest: match those rows by their text
        alone = groups.join(shared, "digest", "left_anti")
        texts = rows.withColumn("digest", digest(F.col("text"))).join(shared, "digest", "left_semi")
        by_text = texts.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = labels.join(alone, "digest").unionByName(texts.join(by_text, ["digest", "text"]).drop("text"))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rows without an id always stay.

    Rows go by id and text, so another text under the same id stays.
    """
    groups = duplicate_groups(docs, id_col, text_col).where(~F.col("kept"))
    dropped = groups.select(F.struct(F.col(id_col).alias("id"), "digest").alias("dropped")).where(F.col("dropped.id").isNotNull())
    own = F.struct(docs[id_col].alias("id"), sha256(ascii_lower(text_or_empty(docs[text_col]))).alias("digest"))
    return docs.join(dropped, own == dropped["dropped"], "left_anti")
