"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A text is the multiset of its non-empty lines.  Every paragraph is hashed to
a wide vector, and the fingerprint is the sum of these vectors modulo powers
of two.  So equal texts, and texts with the same paragraphs in another order,
have equal fingerprints, and a paragraph is added or removed by adding or
subtracting its own vector, without the rest of the text.

The vector has two parts.  The first, eight 32-bit sums of the paragraph's
hashes, decides equality.  The second counts the hash bits of all pairs of
neighbouring words, a paragraph's ends included.  As random signs these keep
the angle between two texts, so two fingerprints also tell how alike their
texts are, even if these are a few words long.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chain_trends.llm.common import text_or_empty, with_value
from chain_trends.llm.ranges import literal_array, quantile_splitters, range_of

SUMS = 8
SUM_MASK = (1 << 32) - 1
SIGNS = 63
FIELDS = 7  # bit counts that are summed in one 64-bit number, 9 bits each
STRIDE = 9
ONES = sum(1 << (STRIDE * i) for i in range(FIELDS))
FIELD_MASK = (1 << STRIDE) - 1
CHUNK = FIELD_MASK  # pairs of words that fill no field


def _total(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + of(x))


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _sums(paragraphs: Column) -> Column:
    """Eight sums of paragraph hashes modulo 2^32; every second one takes the upper half of a hash."""
    hashes = F.transform(paragraphs, lambda p: F.array(*[F.xxhash64(F.lit(i), p) for i in range(SUMS // 2)]))
    half = lambda k: lambda x: F.shiftrightunsigned(x[k // 2], 32 * (k % 2)).bitwiseAND(F.lit(SUM_MASK))
    return with_value(hashes, lambda h: F.array(*[_total(h, half(k)).bitwiseAND(F.lit(SUM_MASK)) for k in range(SUMS)]))


def _pairs(paragraph: Column) -> Column:
    """Hashes of neighbouring words, with nothing before the first and after the last."""
    edge = F.array(F.lit(""))
    words = F.filter(F.split(paragraph, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return with_value(words, lambda w: F.zip_with(F.concat(edge, w), F.concat(w, edge), lambda x, y: F.xxhash64(x, y)))


def _counts(hashes: Column) -> Column:
    """How many of ``hashes`` have each of their first 63 bits set, and how many there are."""

    def of_chunk(chunk: Column) -> Column:
        packed = [_total(chunk, lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ONES))) for k in range(SIGNS // FIELDS)]
        fields = lambda x: F.array(*[F.shiftrightunsigned(x, STRIDE * i).bitwiseAND(F.lit(FIELD_MASK)) for i in range(FIELDS)])
        return F.concat(F.flatten(F.transform(F.array(*packed), fields)), F.array(F.size(chunk).cast("bigint")))

    chunks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(hashes) / CHUNK).cast("int")), lambda i: with_value(F.slice(hashes, i * CHUNK + 1, F.lit(CHUNK)), of_chunk)
    )
    return F.aggregate(chunks, F.array_repeat(F.lit(0).cast("bigint"), SIGNS + 1), _added)


def vector(text: Column) -> Column:
    """The fingerprint of ``text`` as ``array<bigint>``; null or no paragraph: all zero."""
    paragraphs = F.filter(F.split(text_or_empty(text), "\n"), lambda p: p != "")
    return with_value(
        paragraphs, lambda parts: F.concat(_sums(parts), with_value(F.flatten(F.transform(parts, _pairs)), _counts))
    )


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint after adding (``sign=1``) or removing (``-1``) all paragraphs of ``b``."""
    both = F.zip_with(a, b, lambda x, y: x + sign * y)
    return F.transform(both, lambda x, i: F.when(i < SUMS, x.bitwiseAND(F.lit(SUM_MASK))).otherwise(x))


def as_text(v: Column) -> Column:
    """The fingerprint as lower-case hex numbers."""
    return F.lower(F.array_join(F.transform(v, lambda x: F.hex(x)), "."))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two texts have in common, 0 to 1; exactly 1 for equal fingerprints.

    Twice the inner product of the two sign vectors over the sum of their
    squared lengths, with a standard error of 0.13 at most; never
    above 1 or below 0.
    """

    def signs(v: Column) -> Column:
        n = F.element_at(v, -1)
        return F.transform(F.slice(v, SUMS + 1, SIGNS), lambda c: (2 * c - n).cast("double"))

    def compared(pair: Column) -> Column:
        dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
        x, y = pair["x"], pair["y"]
        size = dot(x, x) + dot(y, y)
        return F.when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(x, y) / size)))

    return F.when(a == b, 1.0).otherwise(with_value(F.struct(signs(a).alias("x"), signs(b).alias("y")), compared))


def with_next(docs: DataFrame, *values: str, id_col: str = "doc_id", rows_per_range: int = 1000) -> DataFrame:
    """``docs`` plus ``next``: the columns ``values`` of the next row by descending id; the last row gets those of the first.

    Rows are dealt out by ranges of the id.  The largest row of each range
    is also sent to the range above it, where it follows the smallest one,
    so rows move once and no task needs more than its range.  Null ids come
    last, and equal ids are ordered by ``values``.
    """
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63)))
    keys = docs.select(key.alias("key"))
    ends = quantile_splitters(keys, "key", max(1, min(50_000, keys.count() // rows_per_range)))
    if not ends:
        return docs.withColumn("next", F.struct(*values))
    home = lambda at, guest: F.struct(at.alias("at"), F.lit(guest).alias("guest"))
    homes = with_value(
        range_of(F.col("_key"), ends),
        lambda r: F.when(
            F.get(literal_array(ends, "bigint"), r) == F.col("_key"), F.array(home(r, False), home((r + 1) % len(ends), True))
        ).otherwise(F.array(home(r, False))),
    )
    dealt = docs.withColumn("_key", key).withColumn("_home", F.explode(homes))
    order = Window.partitionBy("_home.at").orderBy("_home.guest", F.desc("_key"), *values)
    return dealt.withColumn("next", F.lead(F.struct(*values)).over(order)).where(~F.col("_home.guest")).drop("_key", "_home")
