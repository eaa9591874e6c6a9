"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts: the last words before the next one.  A
context is retained if what follows it differs from what follows its own
suffix by more than chance.  The tree grows by one word at a time, for as long
as longer contexts still tell more: a longer context is considered if it is
seen often enough to tell what follows it, its suffix was retained, and it was
considered without its last word.  Next-word distributions are smoothed by
absolute discounting: what is taken from seen words goes to the distribution
of the shorter context, and at the root to words never seen.
Every word is scored in the state of the longest retained suffix before it.

The least counts are fixed numbers, so the tree grows with the text it learned
from, and lives in a distributed table.  This works because a text's score is a
sum over its word sequences: a sequence adds its weight as a context, and what
its last word gains in probability by the words before it.  The most frequent
sequences are sent to every task.  All others are looked up in the table: it
is cut into parts by key, and each part adds up what it knows for many texts
at once, so that no row is made for a single word.  Texts are scored in
slices, so that the keys on their way need the disk of one slice only.

Most pairs of a context and a next word are rare.  Before pairs are shuffled
to be counted, each adds to one of many small counters, which are merged over
all tasks.  A counter never holds less than the count of each of its pairs, so
pairs whose counter stays low are left out, and the counts of all others are
exact.

Words and sequences are known by 64-bit hashes, which are stored once for all
passes over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chain_trends.llm.common import shuffles_freed, stored, stored_briefly

END = b"\n"  # no word holds white space
LEAST_COUNT = 5  # of a context and next word together
CONTEXT_COUNT = 4 * LEAST_COUNT
DISCOUNT = 0.5
FREQUENT = 800_000  # words and sequences that every task knows, at most
FREQUENT_SHARE = 1e-5  # of all words: what a sequence must make up to be frequent, so a text has as many others in any corpus
SLICES = 8  # at most
SLICE_TEXTS = 1 << 15  # at least, if there is more than one slice
PART_KEYS = 1 << 16
HELD_WORDS = 400_000
HELD_PAIRS = 1 << 21
HELD_TEXTS = 1 << 20  # words of texts that are scored together
BASE_WEIGHT = 0.5
TURN = 21
FILTER_BITS = (1 << 20, 1 << 29)  # least and most
BLOCK = 1 << 20  # counters that are merged together; so each task sends at most 512 blocks


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and its end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


class WordHashes(dict):
    """The hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = number = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return number


END_HASH = WordHashes()[END]


def hashed(docs: DataFrame, *keep: str | Column, text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``words``, the hashes of all words of each text (64 bits each), as a stored table.

    It also numbers its rows (``_row``) and deals them into slices (``_slice``), which can be read one at a time.
    """
    hashes = WordHashes()

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        found = [tokens(text.as_py()) for text in texts]
        return pa.array([np.fromiter(map(hashes.__getitem__, own), np.int64, len(own)).tobytes() for own in found], pa.binary())

    row = F.monotonically_increasing_id()
    numbered = docs.select(*keep, words(F.col(text_col)).alias("words"), row.alias("_row"), (row % SLICES).cast("int").alias("_slice"))
    return stored(numbered, split_by="_slice")


def _with_words(docs: DataFrame, column: str, *keep: str | Column) -> DataFrame:
    """``docs`` with the column ``words``, which is either ``column`` already or hashed from its texts."""
    if dict(docs.dtypes)[column] == "binary":
        return docs.select(*keep, F.col(column).alias("words"), "_row", "_slice")
    return hashed(docs, *keep, text_col=column)


def _all_words(texts: pa.Array) -> np.ndarray:
    """The hashes of the words of all ``texts``, one text after the other."""
    return np.frombuffer(b"".join(texts.to_pylist()), np.int64)


def longer(sequence, word):
    """Hash of a sequence followed by a word, for arrays and columns."""
    if isinstance(sequence, Column):
        return F.shiftleft(sequence, TURN).bitwiseOR(F.shiftrightunsigned(sequence, 64 - TURN)).bitwiseXOR(word)
    bits = sequence.view(np.uint64)
    return (bits << np.uint64(TURN) | bits >> np.uint64(64 - TURN)).view(np.int64) ^ word


def sequences(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: the hash of the sequence that ends at each word, and whether it lies within one text."""
    keys, inside, goes_on = words, np.ones(len(words), bool), words != END_HASH
    yield keys, inside
    for _ in range(longest - 1):
        inside = np.append(False, (inside & goes_on)[:-1])
        keys = longer(np.append(np.int64(0), keys[:-1]), words)
        yield keys, inside


def _batch(columns: dict[str, np.ndarray | list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns.values()], [*columns])


def _cells_by_block(cells: np.ndarray, size: int) -> pa.RecordBatch:
    """How often each of ``size`` counters is in ``cells``, packed by blocks of counters."""
    cells, n = np.unique(cells, return_counts=True)
    ends = np.searchsorted(cells, np.arange(0, size + 1, BLOCK))
    full = np.flatnonzero(np.diff(ends))
    places, counts = (cells % BLOCK).astype(np.uint32), np.minimum(n, LEAST_COUNT).astype(np.uint8)
    cut = lambda values: pa.array([values[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), cut(places), cut(counts)], ["block", "places", "counts"])


def _reached(cells: DataFrame, size: int, least: int) -> np.ndarray:
    """One bit for each of ``size`` counters: whether it comes to ``least`` (at most ``LEAST_COUNT``) over all packed ``cells``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                own = total.setdefault(block, np.zeros(BLOCK, np.uint8))
                places = np.frombuffer(places, np.uint32)
                own[places] = np.minimum(own[places] + np.frombuffer(counts, np.uint8), LEAST_COUNT)
        bits = [np.packbits(own >= least, bitorder="little").tobytes() for own in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int64()), pa.array(bits, pa.binary())], ["block", "bits"])

    bits = np.zeros((size // BLOCK, BLOCK // 8), np.uint8)
    for row in cells.repartition("block").mapInArrow(merge, "block bigint, bits binary").toArrow().to_pylist():  # 64 MB at most
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


CELLS = "block bigint, places binary, counts binary"


def _is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def size_for(keys: int) -> int:
    """How many bits or counters serve ``keys`` keys; bounded, so that many more keys are told apart less well."""
    least, most = FILTER_BITS
    return min(most, max(least, 1 << (16 * keys).bit_length()))


@dataclass
class KeyFilter:
    """Tells keys that are surely not in a table."""

    bits: np.ndarray

    @classmethod
    def over(cls, table: DataFrame) -> KeyFilter:
        size = size_for(table.count())

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys = [batch.column(0).to_numpy() for batch in batches]
            if keys:
                yield _cells_by_block(np.concatenate(cls.places(np.concatenate(keys), size)), size)

        return cls(_reached(table.select("key").mapInArrow(mark, CELLS), size, 1))

    @staticmethod
    def places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Two bits for each key, from its low and its high end."""
        return keys & np.int64(size - 1), (keys.view(np.uint64) >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def among(self, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Those of the positions ``at`` whose key may be in the table."""
        low, _ = self.places(keys[at], size := 8 * len(self.bits))
        at = at[_is_set(self.bits, low)]
        _, high = self.places(keys[at], size)
        return at[_is_set(self.bits, high)]


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n`` of every word over all of ``texts`` (a column of word hashes), counted within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.empty(0, np.int64)], 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return _batch({"key": keys, "n": n})

        for batch in batches:
            held.append(_all_words(batch.column(0)))
            size += len(held[-1])
            if size > HELD_PAIRS:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    return texts.select("words").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class PairSource:
    """Finds every context of ``depth`` words and the word after it.

    A pair is left out only if its context surely isn't in ``contexts``, or
    the pair without its first word isn't in ``known``.
    """

    depth: int
    contexts: KeyFilter
    known: KeyFilter

    def pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The keys of many pairs at a time, with their contexts and words."""
        held, size = [], 0
        for batch in batches:
            words = _all_words(batch.column(0))
            *_, (suffix, _), (keys, inside) = [*sequences(words, self.depth + 1)]
            context = np.append(np.int64(0), suffix[:-1])
            use = self.known.among(self.contexts.among(np.flatnonzero(inside), context), suffix)
            held.append(np.stack([keys[use], context[use], words[use]]))
            size += len(use)
            if size > HELD_PAIRS:
                yield np.concatenate(held, axis=1)
                held, size = [], 0
        if held:
            yield np.concatenate(held, axis=1)


def _next_counts(texts: DataFrame, source: PairSource, pairs: int, words: int) -> DataFrame:
    """``context, word, n`` for pairs seen at least ``LEAST_COUNT`` times; ``pairs`` is the number of all, ``words`` that of the texts."""
    spark, size = texts.sparkSession, size_for(words // 8)
    shared = spark.sparkContext.broadcast(source)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *_ in shared.value.pairs(batches):
            yield _cells_by_block(keys & np.int64(size - 1), size)

    # Where few words have a context of this length, shuffling their pairs costs less than another pass.
    sieve = 8 * pairs > words
    often = spark.sparkContext.broadcast(_reached(texts.select("words").mapInArrow(mark, CELLS), size, LEAST_COUNT)) if sieve else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, context, word in shared.value.pairs(batches):
            use = np.flatnonzero(_is_set(often.value, keys & np.int64(size - 1))) if sieve else np.arange(len(keys))
            _, first, n = np.unique(keys[use], return_index=True, return_counts=True)
            yield _batch({"context": context[use[first]], "word": word[use[first]], "n": n})

    found = texts.select("words").mapInArrow(count, "context bigint, word bigint, n bigint")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


@dataclass
class SuffixTree:
    """What the most frequent sequences add to a text's score, and which others may be in the table."""

    keys: np.ndarray  # sorted
    values: np.ndarray
    base: np.ndarray  # base score of a word, NaN for longer sequences
    others: KeyFilter
    total: int
    distinct: int
    discount: float  # of the root
    longest: int  # words in a sequence
    shift: int  # of a key, to get its part of the table

    def __post_init__(self):
        # Keys are spread evenly, so the leading bits of a key nearly tell its place.
        self.spare = 64 - max(1, len(self.keys)).bit_length()
        self.starts = np.searchsorted(self._leading(self.keys), np.arange((1 << 64 - self.spare) + 1))
        self.steps = int(np.diff(self.starts).max())

    def _leading(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) ^ np.uint64(1 << 63)) >> np.uint64(self.spare)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the frequent ones, or -1."""
        found, leading, rest = np.full(len(keys), -1), self._leading(keys), np.arange(len(keys))
        at, end = self.starts[leading], self.starts[leading + 1]
        for _ in range(self.steps):
            open_ = at < end
            rest, at, end = rest[open_], at[open_], end[open_]
            hit = self.keys[at] == keys[rest]
            found[rest[hit]] = at[hit]
            rest, at, end = rest[~hit], at[~hit] + 1, end[~hit]
        return found

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its words, how many are frequent, their base score and the score of all frequent sequences; and all keys to look up, with their texts.

        A longer sequence can only be known if what it ends with, or what it
        begins with, is a known sequence too.
        """
        words, sizes = _all_words(texts), pc.binary_length(texts).to_numpy().astype(np.int64) // 8
        text = np.repeat(np.arange(len(sizes)), sizes)
        added = lambda at, values=None: np.bincount(text[at], values, len(sizes))
        known, base, score, rest = np.zeros(len(sizes), np.int64), np.zeros(len(sizes)), np.zeros(len(sizes)), []
        likely = np.ones(len(words) + 1, bool)
        for length, (keys, inside) in enumerate(sequences(words, self.longest), 1):
            use = np.flatnonzero(inside & likely[:-1])
            at = self.places(keys[use])
            hit, others = at >= 0, self.others.among(use[at < 0], keys)
            score += added(use[hit], self.values[at[hit]])
            if length == 1:
                known, base = added(use[hit]), added(use[hit], self.base[at[hit]])
            rest.append(np.stack([text[others], keys[others]]))
            likely = np.zeros(len(words) + 1, bool)
            for held in (use[hit], others):
                likely[held] = likely[held + 1] = True
        return np.stack([sizes, known, base, score]), *np.concatenate(rest, axis=1)[::-1]


def train(docs: DataFrame, text_col: str = "text", frequent: int = FREQUENT) -> tuple[SuffixTree, DataFrame]:
    """The tree learned from all of ``docs``: its at most ``frequent`` most frequent words and sequences, and the table of all others.

    ``text_col`` holds texts, or their words as :func:`hashed` stores them.
    The table has a row for each part of the keys: the sorted ``keys`` of words
    and sequences, the ``values`` that they add to a text's score, and for words
    their ``base`` scores.
    """
    with shuffles_freed(docs.sparkSession):
        return _grown(_with_words(docs, text_col), frequent)


def _grown(texts: DataFrame, frequent: int) -> tuple[SuffixTree, DataFrame]:
    counts = stored(word_counts(texts))
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    total, discount = max(1, total), min(0.9, once / max(1, once + 2 * twice)) or DISCOUNT
    root, base = F.log10((F.col("n") - discount) / total), F.log10((F.col("n") + BASE_WEIGHT) / (total + BASE_WEIGHT * (distinct + 1)))
    parts = counts.select("key", "n", root.alias("value"), base.alias("base"))
    # Sequences of one length: without their first word (`suffix`), and the probability of their last word after the others.
    known = counts.where(F.col("n") >= LEAST_COUNT).select(
        "key", F.lit(0).cast("bigint").alias("suffix"), (F.col("key") != END_HASH).alias("goes_on"), "n", root.alias("log_prob")
    )
    contexts, longest = known.where(F.col("goes_on") & (F.col("n") >= CONTEXT_COUNT)), 1
    while pairs := contexts.agg(F.sum("n")).first()[0]:
        source = PairSource(longest, KeyFilter.over(contexts), KeyFilter.over(known))
        states, known = _longer_sequences(_next_counts(texts, source, pairs, total), contexts, known)
        longest += 1
        no_base = F.lit(None).cast("double").alias("base")
        parts = parts.unionByName(states.select(F.col("context").alias("key"), F.lit(0).alias("n"), F.col("backoff").alias("value"), no_base))
        parts = parts.unionByName(known.where("gain is not null").select("key", "n", F.col("gain").alias("value"), no_base))
        retained = states.select(F.col("context").alias("suffix"))
        contexts = stored(known.where(F.col("goes_on") & (F.col("n") >= CONTEXT_COUNT)).join(retained, "suffix", "left_semi"))
    values = stored(parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"), F.max("base").alias("base")))
    # The most frequent: those that make up their share, above the lowest count that at most `frequent` reach.
    grade = F.floor(F.log2(F.greatest("n", F.lit(1))) * 8)
    share = int(8 * np.log2(max(1, FREQUENT_SHARE * total)))
    lowest, reached = None, 0
    for row in values.groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).toLocalIterator():
        reached += row["count"]
        if reached > frequent or row.grade < share:
            break
        lowest = row.grade
    chosen = grade >= lowest if lowest is not None else F.lit(False)
    top = values.where(chosen).orderBy("key").toArrow()
    columns = [top.column(name).to_numpy() for name in ("key", "value", "base")]
    shift = 63 - (values.count() // PART_KEYS).bit_length()
    return SuffixTree(*columns, KeyFilter.over(values), total, distinct, discount, longest, shift), _in_parts(values.where(~chosen), shift)


def _in_parts(values: DataFrame, shift: int) -> DataFrame:
    """``values`` with one row for all keys that are equal after a ``shift`` to the right."""

    def pack(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows["key"].to_numpy())
        columns = [pa.array([rows[name].to_numpy()[order].tobytes()], pa.binary()) for name in ("key", "value", "base")]
        return pa.table([rows["part"][:1].combine_chunks(), *columns], ["part", "keys", "values", "base"])

    parts = values.select(F.shiftright("key", shift).alias("part"), "key", "value", "base").groupBy("part")
    return stored(parts.applyInArrow(pack, "part bigint, keys binary, values binary, base binary"))


def _longer_sequences(pairs: DataFrame, contexts: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The retained ones of ``contexts`` with the log10 weight of their suffix (``backoff``), and the sequences that ``pairs`` make with them.

    A context is retained if its next words diverge from those of its suffix.
    Its sequences then have a ``gain``: the log10 probability of the last word
    over what the suffix gives it.
    """
    sized = pairs.join(contexts.select(F.col("key").alias("context"), F.col("n").alias("size"), F.col("suffix").alias("_suffix")), "context")
    comparison = (
        sized.withColumn("suffix", longer(F.col("_suffix"), F.col("word")))
        .join(known.select(F.col("key").alias("suffix"), F.col("log_prob").alias("shorter")), "suffix")
        .select("context", "word", "n", "size", "suffix", "shorter")
    )
    p, q = (F.col("n") - DISCOUNT) / F.col("size"), F.pow(F.lit(10.0), "shorter")
    rest = lambda share: F.greatest(1 - F.sum(share), F.lit(1e-9))
    with stored_briefly(comparison) as compared:
        states = stored(
            compared.withColumns({"p": p, "q": q}).groupBy("context")
            .agg(F.first("size").alias("size"), F.count("*").alias("words"), rest("p").alias("p"), rest("q").alias("q"), F.sum(F.col("p") * F.ln(F.col("p") / F.col("q"))).alias("seen"))
            .where(2 * F.col("size") * (F.col("seen") + F.col("p") * F.ln(F.col("p") / F.col("q"))) > F.col("words") * F.ln("size"))
            .select("context", F.log10(F.col("p") / F.col("q")).alias("backoff"))
        )
        own = F.when(F.col("backoff").isNotNull(), F.log10(p))
        return states, stored(compared.join(states, "context", "left").select(
            longer(F.col("context"), F.col("word")).alias("key"), "suffix", (F.col("word") != END_HASH).alias("goes_on"), "n",
            F.coalesce(own, "shorter").alias("log_prob"), (own - F.col("shorter") - F.col("backoff")).alias("gain"),
        ))


ASKED = "part bigint, chunk bigint, keys binary, texts binary, sums binary"
ANSWERED = "chunk bigint, own boolean, texts binary, sums binary"
SUMS = ["n_tokens", "n_known", "base", "tree"]


def _look_up(asked: pa.Table, part: pa.Table) -> pa.Table:
    """What the keys of one part add to each text of each chunk; a chunk's own sums are passed on."""
    known, values, base = (np.frombuffer(b"".join(part[name].to_pylist()), kind) for name, kind in (("keys", np.int64), ("values", float), ("base", float)))
    is_word, base = ~np.isnan(base), np.nan_to_num(base)
    answers = []
    for chunk, keys, texts, sums in zip(*(asked[name].to_pylist() for name in ("chunk", "keys", "texts", "sums"))):
        if keys is None:
            answers.append((chunk, True, texts, sums))
        elif len(known):
            keys, texts = np.frombuffer(keys, np.int64), np.frombuffer(texts, np.uint32)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            at, texts = at[hit], texts[hit]
            found = np.flatnonzero(np.bincount(texts))
            added = np.stack([np.bincount(texts, of[at])[found] for of in (is_word, base, values)])
            answers.append((chunk, False, found.astype(np.uint32).tobytes(), added.tobytes()))
    columns = zip(*answers) if answers else [[]] * 4
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))], ["chunk", "own", "texts", "sums"])


def _added_up(answers: pa.Table) -> pa.Table:
    """The sums of each text of a chunk over all parts."""
    rows, total, others = None, None, []
    for own, texts, sums in zip(*(answers[name].to_pylist() for name in ("own", "texts", "sums"))):
        if own:
            rows, total = np.frombuffer(texts, np.int64), np.frombuffer(sums).reshape(4, -1).copy()
        else:
            others.append((np.frombuffer(texts, np.uint32), np.frombuffer(sums).reshape(3, -1)))
    for texts, sums in others:
        total[1:, texts] += sums
    return pa.table([rows, *total[:2].astype(np.int64), *total[2:]], ["_row", *SUMS])


def score(docs: DataFrame, tree: SuffixTree, others: DataFrame, *keep: str | Column, text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of the whole text.

    ``score`` is the tree's log10 probability of the text, ``base_score`` that
    of its words alone with 0.5 added to every count.  A null text counts as
    empty: its end is its only token.  ``text_col`` holds texts, or their words
    as :func:`hashed` stores them.
    """
    texts = _with_words(docs, text_col, F.struct(*keep).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    def asked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        """The texts' own sums, and the keys to look up for them by parts of the table."""
        both = pa.Table.from_batches(held).combine_chunks()
        rows = both["_row"].to_numpy()
        sums, keys, texts = shared.value.score(both["words"].combine_chunks())
        order = np.argsort(keys)
        keys, texts = keys[order], texts[order].astype(np.uint32)
        parts, starts = np.unique(keys >> shared.value.shift, return_index=True)
        cuts = [*zip(starts, [*starts[1:], len(keys)])]
        cut = lambda values: [values[start:end].tobytes() for start, end in cuts]
        first = WordHashes()[rows[:1].tobytes()] >> shared.value.shift  # any part may pass on the own sums
        return pa.RecordBatch.from_arrays([
            pa.array([first, *parts], pa.int64()), pa.array([rows[0]] * (len(cuts) + 1), pa.int64()), pa.array([None, *cut(keys)], pa.binary()),
            pa.array([rows.tobytes(), *cut(texts)], pa.binary()), pa.array([sums.tobytes(), *[None] * len(cuts)], pa.binary()),
        ], ["part", "chunk", "keys", "texts", "sums"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes // 8
            if size > HELD_TEXTS:
                yield asked(held)
                held, size = [], 0
        if held:
            yield asked(held)

    unseen = F.col("n_tokens") - F.col("n_known")
    unseen_base = float(np.log10(BASE_WEIGHT / (tree.total + BASE_WEIGHT * (tree.distinct + 1))))
    unseen_root = float(np.log10(max(1, tree.distinct) * tree.discount / tree.total))
    sums = "_row bigint, n_tokens bigint, n_known bigint, base double, tree double"
    scored, slices = [], min(SLICES, 1 + texts.count() // SLICE_TEXTS)
    with shuffles_freed(docs.sparkSession):
        for number in range(slices):
            own = texts.where(F.col("_slice") % slices == number)
            answers = own.select("_row", "words").mapInArrow(ask, ASKED).groupBy("part").cogroup(others.groupBy("part")).applyInArrow(_look_up, ANSWERED)
            found = answers.groupBy("chunk").applyInArrow(_added_up, sums)
            scored.append(stored(own.select("kept", "_row").join(found, "_row").select(
                "kept.*", "n_tokens", "n_known", (F.col("base") + unseen * unseen_base).alias("base_score"), (F.col("tree") + unseen * unseen_root).alias("score")
            )))
    return reduce(DataFrame.unionByName, scored)
