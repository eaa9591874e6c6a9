"""Dealing documents into shards of nearly equal bytes.

Documents are put in order of a hash of their text, so equal texts stay
together.  A sample, in which a document's chance grows with its size,
gives splitters that cut this order into many short ranges with about as
many bytes each.  The exact bytes of all ranges are then summed, ranges
that hold too much (one text may fill several shards) are subdivided by
document, and whole ranges are dealt to the shards: first in order, then
ranges of overfull shards move to the emptiest ones.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chain_trends.llm.common import text_or_empty
from chain_trends.llm.ranges import literal_array, quantile_splitters, range_of

ROW_OVERHEAD = 8
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 20


def deal(sizes: list[int], shards: int) -> list[int]:
    """The shard of each range, given the ranges' bytes in order."""
    total, run, load, owner = sum(sizes), 0, [0] * shards, []
    for size in sizes:
        owner.append(min(shards - 1, int((run + size / 2) * shards / total)) if total else 0)
        load[owner[-1]] += size
        run += size
    held = [{i for i, s in enumerate(owner) if s == shard} for shard in range(shards)]
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        movable = [i for i in held[full] if 0 < sizes[i] < gap]
        if not movable:
            return owner
        best = min(movable, key=lambda i: (abs(gap - 2 * sizes[i]), i))
        held[full].remove(best)
        held[empty].add(best)
        owner[best] = empty
        load[full] -= sizes[best]
        load[empty] += sizes[best]


def shards_by_size(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", ranges_per_shard: int = RANGES_PER_SHARD
) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0).

    Size is the text's UTF-8 bytes plus 8; a null text counts as empty.
    Rows without an id, and repeated rows, are dealt out like any others.
    The driver sees one number per range, never rows.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.monotonically_increasing_id().cast("string"))).alias("spread"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return _placed(rows, id_col, F.lit(0), [0], [0])
    ranges = shards * ranges_per_shard
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    sample = rows.where(F.shiftrightunsigned("spread", 11) / float(1 << 53) < chance)
    splitters = quantile_splitters(sample, "key", ranges) or [0]

    at = range_of(F.col("key"), splitters)  # keys above the last splitter are a range of their own
    fair = total / ranges
    sums = {r.at: r.size for r in rows.groupBy(at.alias("at")).agg(F.sum("size").alias("size")).collect()}
    parts = [max(1, round(sums.get(i, 0) / fair)) if sums.get(i, 0) > 2 * fair else 1 for i in range(len(splitters) + 1)]
    firsts = [sum(parts[:i]) for i in range(len(parts))]
    cell = F.get(literal_array(firsts, "int"), at) + F.pmod("spread", F.get(literal_array(parts, "int"), at)).cast("int")
    rows = rows.withColumn("cell", cell)
    cells = {r.cell: r for r in rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    owners = deal([cells[i].size if i in cells else 0 for i in range(sum(parts))], shards)
    starts, filled = [], [0] * shards
    for i, owner in enumerate(owners):
        starts.append(filled[owner])
        filled[owner] += cells[i].n if i in cells else 0
    return _placed(rows, id_col, F.col("cell"), owners, starts)


def _placed(rows: DataFrame, id_col: str, cell: Column, owners: list[int], starts: list[int]) -> DataFrame:
    order = Window.partitionBy("cell").orderBy("key", "id", "spread")
    return rows.withColumn("cell", cell).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.get(literal_array(owners, "int"), F.col("cell")).alias("shard"),
        (F.get(literal_array(starts, "bigint"), F.col("cell")) + F.row_number().over(order) - 1).alias("slot"),
    )
