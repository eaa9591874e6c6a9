"""SimHash near-duplicates by chains of matching segments on a ring.

A text's fingerprint has a bit set where over half of its shingles' hashes
have it.  Fingerprints that differ in at most three bits are linked, and
linked documents form groups.

The 64 bits are eight segments on a ring.  If two fingerprints differ in at
most 3 bits, then from some segment on, every chain of n consecutive
segments differs in at most 3n/8 bits: the first two are equal, the first
five differ in one bit at most, the first seven in two.  So among the third
to fifth segment two are equal as well, and the pair meets under one of 24
keys of 32 equal bits.  Below a key the whole chain is checked before the
full distance.  Keys shared by too many different fingerprints are made
longer until few share them, which loses no pair.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chain_trends.operators.components import connected_components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
SEGMENT = 8
SEGMENTS = 8
BUCKET_LIMIT = 2048
CHUNK = 1 << 16


def fingerprint_of(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The signed 64-bit fingerprint of one whole text; no words: zero."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([digest(join(run), seed) for run in runs], "<u8")
    counts = sum(
        np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), CHUNK)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE, seed: int = SEED) -> Column:
    """Fingerprint of the whole ``text`` as ``bigint``; null counts as empty."""

    @F.arrow_udf("bigint")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py(), shingle, seed) for text in texts], pa.int64())

    return computed(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def chain_masks() -> list[tuple[int, int]]:
    """``(start, mask)``: for each start of a chain, the segments that one of its keys compares."""
    bits = lambda at: 0xFF << (64 - SEGMENT * (at % SEGMENTS + 1))
    return [
        (start, sum(bits(start + k) for k in chosen))
        for start in range(SEGMENTS)
        for chosen in ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))
    ]


def finer_masks(mask: int) -> list[int]:
    """``mask`` with one of four parts of its free bits added; three differing bits leave one part equal."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[k::4]) for k in range(4)]


def _forest(start: int, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one key connected by valid chains, one link less than each group has members."""
    links, rest = [], prints
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            differing = rest ^ one
            turned = (differing << np.uint64(SEGMENT * start)) | (differing >> np.uint64(64 - SEGMENT * start)) if start else differing
            near = np.bitwise_count(turned >> np.uint64(64 - 5 * SEGMENT)) <= 5 * max_bits // SEGMENTS
            near &= np.bitwise_count(turned >> np.uint64(64 - 7 * SEGMENT)) <= 7 * max_bits // SEGMENTS
            near &= np.bitwise_count(differing) <= max_bits
            found = rest[near]
            links += [(int(one), int(x)) for x in found]
            waiting += [*found]
            rest = rest[~near]
    return links


def links(prints: DataFrame, limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect all of ``prints`` (distinct ``fp``) reachable over distances of at most 3 bits."""
    spark = prints.sparkSession

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def forest(starts: pa.Array, groups: pa.Array) -> pa.Array:
        found = [
            [{"a": _signed(a), "b": _signed(b)} for a, b in _forest(start, np.array(group, np.int64).view(np.uint64), MAX_BITS)]
            for start, group in zip(starts.to_pylist(), groups.to_pylist())
        ]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    def connected(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(*key).agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
        return groups.select(F.explode(forest("start", "fps")).alias("link")).select("link.*")

    key, found = ["start", "mask", "value"], []
    keyed = lambda mask: F.col("fp").bitwiseAND(mask).alias("value")
    choices = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(_signed(m)).alias("mask")) for s, m in chain_masks()])
    rows = prints.select("fp", F.explode(choices).alias("key")).select("fp", "key.*", keyed(F.col("key.mask")))
    while True:
        crowded = rows.groupBy(*key).count().where(F.col("count") > limit).select(*key).checkpoint()
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*found, connected(rows)])
        found.append(connected(rows.join(crowded, key, "left_anti")))
        split = crowded.select("start", "mask").distinct().collect()
        finer = [(r.start, r.mask, _signed(f)) for r in split for f in finer_masks(r.mask % (1 << 64))]
        table = F.broadcast(spark.createDataFrame(finer, "start int, mask long, finer long"))
        rows = (
            rows.join(crowded, key, "left_semi").join(table, ["start", "mask"])
            .select("fp", "start", F.col("finer").alias("mask"), keyed(F.col("finer"))).checkpoint()
        )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` and ``component_id``, the smallest id reachable over links.

    Texts are lower-cased (A-Z) and cut into shingles of three words,
    repeats included; shorter texts are one shingle, texts without words
    (and nulls) have fingerprint zero.  Equal fingerprints are always
    linked.  A group whose ids are all null has a null ``component_id``.
    """
    marked = docs.select(id_col, fingerprint(F.col(text_col)).alias("fp")).checkpoint()
    least = marked.groupBy("fp").agg(F.min(id_col).alias("least")).checkpoint()
    edges = links(least.select("fp")).select(F.lit(0).alias("graph"), "a", "b")
    members = connected_components(edges).select(F.col("node").alias("fp"), "component")
    grouped = least.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    owners = grouped.join(smallest, "component").select("fp", "component_id").checkpoint()
    return marked.join(owners, "fp").select(id_col, "fp", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of near-duplicates: the one with the smallest id. Rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
