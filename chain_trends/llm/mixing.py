"""Mixing sources to target weights by hash thresholds.

Every row has a fixed place between 0 and 2^60 from a hash of its id and
text.  A source that may give a share of its words gives the rows placed
below a threshold.  To find it, words are summed by source and bucket of
places; the bucket in which the budget ends is cut into finer buckets until
few rows are left in it, and of these, in order of their places, those that
still fit are taken.  Larger budgets only add rows.  Nothing is sorted but
the short tables of sums.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chain_trends.llm.common import WORD, small_side, text_or_empty

PLACE_BITS = 60
LEVEL_BITS = 5
POOL = 1024  # rows (by different places) that may be left in the last bucket
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def place(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - PLACE_BITS)


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words wanted of each source, from ``source, source_size``.

    All targets sum to all words.  Sources in order of their names (null
    last) weigh ``weights``, repeated.  No target is above ``max_epochs``
    times its source; what lies above is shared among the others by weight.
    Works on one row per source.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    nth = (F.row_number().over(named) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), nth))
    capped = weighed.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # If the sources before this one are at their caps, each unit of weight of the rest gets `rate`; the largest such rate is the right one.
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_ratio), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0))
    )
    rated = capped.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
    return rated.select("source", "source_size", F.least("cap", F.col("rate") * F.col("weight")).alias("target"))


def thresholds(rows: DataFrame, targets: DataFrame, pool: int = POOL) -> DataFrame:
    """What each source gives: ``source, source_size, target, epochs, edge, picked``.

    A row of ``rows`` (``source, size, place``) is taken ``epochs`` times,
    and once more if its place is below ``edge`` or among the at most
    ``pool`` places in ``picked``.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (
        targets.withColumn("epochs", epochs.cast("int"))
        .withColumn("left", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
        .withColumn("edge", F.lit(0).cast("bigint"))
        .checkpoint()
    )
    done, bits = [], PLACE_BITS
    while True:
        finer = max(0, bits - LEVEL_BITS)
        inside = _in_bucket(rows, state, bits)
        sums = (
            inside.groupBy("source", F.shiftrightunsigned("place", finer).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
            .checkpoint()
        )
        held = sums.groupBy(F.col("source").alias("_source")).agg(F.sum("rows").alias("rows"))
        state = state.join(held, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").checkpoint()
        small = (F.col("rows") <= pool) | F.lit(bits == 0)
        done.append(_picked(state.where(small), rows, bits))
        state = state.where(~small).drop("rows")
        if state.isEmpty():
            return reduce(DataFrame.unionByName, done)
        state, bits = _ending_bucket(state, sums, finer).checkpoint(), finer


def _in_bucket(rows: DataFrame, state: DataFrame, bits: int) -> DataFrame:
    """The rows in the bucket (2^``bits`` places wide) that starts at their source's ``edge``."""
    wanted = small_side(state.select(F.col("source").alias("_source"), F.shiftrightunsigned("edge", bits).alias("_bucket")))
    return rows.join(
        wanted, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftrightunsigned("place", bits) == F.col("_bucket"))
    ).drop("_source", "_bucket")


def _ending_bucket(state: DataFrame, sums: DataFrame, finer: int) -> DataFrame:
    """``state`` with ``edge`` at the bucket in which the budget ends and ``left`` the budget for it."""
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    run = sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumnRenamed("source", "_source")
    held = state.join(run, F.col("source").eqNullSafe(F.col("_source")) & (F.col("before") <= F.col("left")))
    last = held.groupBy("source", "source_size", "target", "epochs", "left").agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("last"))
    return last.select(
        "source", "source_size", "target", "epochs",
        (F.col("left") - F.col("last.before")).alias("left"), F.shiftleft("last.bucket", finer).alias("edge"),
    )


def _picked(state: DataFrame, rows: DataFrame, bits: int) -> DataFrame:
    """Fill the budget that is ``left`` with rows of the last bucket, in order of their places, passing over those too large."""
    inside = _in_bucket(rows, state, bits)
    units = inside.groupBy("source", "place").agg(F.sum("size").alias("size"))
    pools = units.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("pool"))
    start = F.struct(F.col("left").alias("left"), F.array().cast("array<bigint>").alias("picked"))
    fits = lambda a, x: F.when(
        x["size"] <= a["left"],
        F.struct((a["left"] - x["size"]).alias("left"), F.concat(a["picked"], F.array(x["place"])).alias("picked")),
    ).otherwise(a)
    pools = pools.withColumnRenamed("source", "_source")
    return state.join(pools, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "edge",
        F.coalesce(F.aggregate("pool", start, fits)["picked"], F.array().cast("array<bigint>")).alias("picked"),
    )


def _plan(rows: DataFrame, weights, max_epochs: int) -> DataFrame:
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = thresholds(rows, source_targets(sizes, weights, max_epochs)).checkpoint()
    return small_side(plan.withColumnRenamed("source", "_source"))


def _copies(max_epochs: int) -> Column:
    extra = (F.col("place") < F.col("edge")) | F.array_contains("picked", F.col("place"))
    return F.least(F.col("epochs") + extra.cast("int"), F.lit(max_epochs))


def mix_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per row of ``docs``: id, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` the mix takes.

    Sizes are words; a null text has none.  Null sources are one source.
    Rows that share id and text are taken together.
    """
    rows = docs.select(
        F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), place(id_col, text_col).alias("place")
    ).checkpoint()
    plan = _plan(rows, weights, max_epochs)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        id_col, "source", "size", "source_size", "target", _copies(max_epochs).alias("copies")
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mix_sizes` says, with its columns as they were."""
    rows = docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), place(id_col, text_col).alias("place")
    ).checkpoint()
    plan = _plan(rows, weights, max_epochs).select("_source", "epochs", "edge", "picked")
    renamed = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"), place(id_col, text_col).alias("place"))
    taken = renamed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return taken.where(_copies(max_epochs) > 0).select("row", F.explode(F.array_repeat(F.lit(1), _copies(max_epochs)))).select("row.*")
