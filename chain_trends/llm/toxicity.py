"""Toxicity by the most similar labelled examples.

Texts are TF-IDF vectors over all terms that the labelled examples hold:
words, and beginnings shared by several words of the text.  A term weighs more
the better it tells toxic examples from clean ones, and none is left out.

The examples, toxic and clean, lie in an inverted index cut into blocks; each
term has its largest weight in every block that holds it.  Terms that many
examples hold are added up for all examples and many texts at once; the lists
of all others are read only in blocks whose best possible cosine can still
reach the nearest examples, so the search is exact.  The neighbours vote, weighted by similarity, and are
returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chain_trends.llm.common import stored

EXAMPLES = 3000  # of each label
TELLING = 200.0  # weight of what a term's presence tells about the label, in nats, beside its plain weight of 1
STEMS = (4, 6)  # letters
NEIGHBOURS = 15
BLOCK = 256
COMMON = 0.08  # share of the examples that hold a common term
TEXTS = 100  # searched at once
PRIOR_WEIGHT = 0.1
LETTERS = re.compile(r"[^\W\d_]+")
THRESHOLD = 0.7


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every span, one span after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@dataclass
class ExampleIndex:
    """Unit vectors of examples as inverted lists; the part of a list in one block has its largest weight beside it."""

    factors: np.ndarray  # weight of each term
    size: int  # examples
    common: np.ndarray  # row of each common term in ``full``, or -1
    full: np.ndarray  # weights of common terms in every example, up to the end of the last block
    ends: np.ndarray  # of each other term's parts; they start where those of the term before end
    blocks: np.ndarray  # of each part
    most: np.ndarray  # largest weight of each part
    starts: np.ndarray  # of each part's postings
    places: np.ndarray  # example of each posting
    weights: np.ndarray  # of each posting

    @classmethod
    def of(cls, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray, share: float = COMMON) -> ExampleIndex:
        """From how many terms each example holds, and these terms with their counts, one example after the other."""
        places = np.repeat(np.arange(len(sizes)), sizes)
        weights = (1 + np.log(counts)) * factors[terms]
        weights /= np.sqrt(np.bincount(places, weights**2, len(sizes)))[places]
        often = np.flatnonzero(np.bincount(terms, minlength=len(factors)) > share * len(sizes))
        common = np.full(len(factors), -1)
        common[often] = np.arange(len(often))
        full, row = np.zeros((len(often), -(-len(sizes) // BLOCK) * BLOCK)), common[terms]
        full[row[row >= 0], places[row >= 0]] = weights[row >= 0]
        order = np.lexsort((places, terms))
        order = order[row[order] < 0]
        terms, places, weights = terms[order], places[order], weights[order]
        first = np.ones(len(terms), bool)
        first[1:] = (terms[1:] != terms[:-1]) | (places[1:] // BLOCK != places[:-1] // BLOCK)
        starts = np.flatnonzero(first)
        most = np.maximum.reduceat(weights, starts) if len(starts) else weights
        ends = np.searchsorted(terms[starts], np.arange(len(factors) + 1))
        return cls(factors, len(sizes), common, full, ends, places[starts] // BLOCK, most, np.append(starts, len(terms)), places, weights)

    def nearest(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, positions and cosines of the ``k`` nearest examples with a cosine above 0; of equals, the first ones.

        Texts are given as how many terms each holds, and these terms with
        their counts, one text after the other.
        """
        ends = np.cumsum(sizes)
        for begin in range(0, len(sizes), TEXTS):
            part = slice(begin, begin + TEXTS)
            own = slice(ends[begin] - sizes[begin], ends[part][-1])
            yield from self._nearest(sizes[part], terms[own], counts[own], k)

    def _nearest(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        texts = np.repeat(np.arange(len(sizes)), sizes)
        weights = (1 + np.log(counts)) * self.factors[terms]
        weights /= np.sqrt(np.bincount(texts, weights**2, len(sizes)))[texts]
        row = self.common[terms]
        often, rare = row >= 0, row < 0
        queries = np.zeros((len(sizes), len(self.full)))
        queries[texts[often], row[often]] = weights[often]
        terms, weights, ends = terms[rare], weights[rare], np.cumsum(np.bincount(texts[rare], minlength=len(sizes)))
        for cosines, begin, end in zip(queries @ self.full, np.append(0, ends), ends):
            least = np.partition(cosines, -k)[-k] - 1e-9 if self.size > k else 0.0  # the others only add to it
            first = self.ends[terms[begin:end]]
            lengths = self.ends[terms[begin:end] + 1] - first
            parts, query = spans(first, lengths), np.repeat(weights[begin:end], lengths)
            blocks = self.blocks[parts]
            able = cosines.reshape(-1, BLOCK).max(1) + np.bincount(blocks, query * self.most[parts], len(cosines) // BLOCK) >= least
            parts, query = parts[able[blocks]], query[able[blocks]]
            lengths = self.starts[parts + 1] - self.starts[parts]
            postings = spans(self.starts[parts], lengths)
            cosines += np.bincount(self.places[postings], np.repeat(query, lengths) * self.weights[postings], len(cosines))
            places = np.flatnonzero((cosines >= least) & (cosines > 0))
            found = cosines[places].round(9)
            best = np.argsort(-found, kind="stable")[:k]
            yield places[best], found[best]


@dataclass
class Neighbourhood:
    """An index of labelled examples with what each of them says."""

    index: ExampleIndex
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray  # how many labelled rows an example stands for
    prior: float
    wordless: float  # score of a text without any term

    def scores(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[float, list[int]]]:
        """For each text the probability of being toxic, and the ids of the nearest examples."""
        for size, (places, cosines) in zip(sizes, self.index.nearest(sizes, terms, counts)):
            votes = cosines * self.votes[places]
            share = (votes @ self.toxic[places] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
            yield (float(share), self.ids[places].tolist()) if size else (self.wordless, [])


def terms_of(text: str | None, among: dict | None = None) -> dict[str, int]:
    """The terms of a text with their counts: its words, and beginnings (marked ``*``) that at least two different words share."""
    words = Counter(LETTERS.findall((text or "").lower()))
    found = words if among is None else {word: words[word] for word in words.keys() & among.keys()}
    for length in STEMS:
        starts = Counter([word[:length] for word in words])
        shared = {start + "*": n for start, n in starts.items() if n > 1}
        found = found | (shared if among is None else {stem: shared[stem] for stem in shared.keys() & among.keys()})
    return found


def term_labels(examples: DataFrame) -> pa.Table:
    """Every term of ``examples`` (``text``, ``toxic``) with how many toxic and clean ones hold it, the commonest first."""

    @F.arrow_udf("array<string>")
    def every(texts: pa.Array) -> pa.Array:
        return pa.array([[*terms_of(text.as_py())] for text in texts], pa.list_(pa.string()))

    held = examples.select("toxic", F.explode(every("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("clean")
    )
    return held.orderBy(F.desc(F.col("toxic") + F.col("clean")), "term").toArrow()


def told(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """What knowing whether a text holds a term tells about its label (mutual information, in nats)."""
    total = all_toxic + all_clean
    rate = (toxic + clean) / total
    cells = (toxic, all_toxic * rate), (clean, all_clean * rate), (all_toxic - toxic, all_toxic * (1 - rate)), (all_clean - clean, all_clean * (1 - rate))
    return np.maximum(0, sum(n * np.log(np.where(n > 0, n, 1) / np.where(n > 0, expected, 1)) for n, expected in cells)) / total


def term_counts(spark: SparkSession, text: Column, terms: list[str]) -> Column:
    """``struct<terms, counts>``: which of ``terms`` (by position) the whole ``text`` holds, and how often."""
    shared = spark.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    @F.arrow_udf("struct<terms: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        place, found, counts = shared.value, [], []
        for text in texts:
            held = terms_of(text.as_py(), place)
            found.append([*map(place.__getitem__, held)])
            counts.append([*held.values()])
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(found, kind), pa.array(counts, kind)], ["terms", "counts"])

    return counted(text)


def _flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, one after the other, and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES) -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` (0 to 1), ``predicted`` and ``evidence`` (ids of the nearest examples).

    ``labels`` (id and ``toxic``, 0 or 1) says what may be learned from.  At
    most ``examples`` rows of each label, drawn by a hash of the id, are the
    examples; document frequencies count all of ``docs``.  Null and empty
    texts, and texts that share no term with any example, have no evidence
    and count as clean as far as examples without any term don't say
    otherwise.  Without toxic and clean labels, every score is 0.5.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    size = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(examples) for label in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).checkpoint()
    # At most 2 * `examples` rows of two numbers, whatever the size of `labels`.
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
    sample = sample.select("text", "toxic").where("text is not null").checkpoint()
    texts = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(texts) < 2:
        return docs.select(id_col, F.lit(0.5).alias("score"), F.lit(0).alias("predicted"), F.array().cast("array<bigint>").alias("evidence"))

    terms = term_labels(sample)
    telling = 1 + TELLING * told(terms["toxic"].to_numpy(), terms["clean"].to_numpy(), texts[1], texts[0])
    counted = term_counts(spark, F.col(text_col), terms["term"].to_pylist())
    vectors = stored(docs.select(F.col(id_col).alias("_id"), counted.alias("v")).select("_id", "v.*"))
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()  # one row for each term of the examples
    holding = np.zeros(len(terms))
    holding[held["term"].to_numpy()] = held["n"].to_numpy()
    factors = (np.log((vectors.count() + 1) / (holding + 1)) + 1) * telling

    # Texts that share their commonest terms lie side by side, so that whole blocks can be skipped.
    alike = F.slice(F.array_sort("terms"), 1, 4)
    labelled = vectors.join(F.broadcast(chosen), "_id")
    share = np.array([size[label] / min(examples, size[label]) for label in (0, 1)])
    rest = {r.toxic: r.n * share[r.toxic] for r in labelled.where(F.size("terms") == 0).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    found = labelled.where(F.size("terms") > 0).orderBy(alike, F.xxhash64("_id"), "_id").toArrow()
    (held_terms, sizes), (counts, _) = _flat(found["terms"]), _flat(found["counts"])
    toxic = found["toxic"].to_numpy()
    prior = size[1] / (size[0] + size[1])
    near = spark.sparkContext.broadcast(
        Neighbourhood(
            ExampleIndex.of(sizes, held_terms, counts, factors), found["_id"].to_numpy(), toxic.astype(np.float64), (share / share.min())[toxic],
            prior, (rest.get(1, 0) + PRIOR_WEIGHT * prior) / (sum(rest.values()) + 1),
        )
    )

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def scored(terms: pa.Array, counts: pa.Array) -> pa.Array:
        (terms, sizes), (counts, _) = _flat(terms), _flat(counts)
        found = [*near.value.scores(sizes, terms, counts)]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))], ["score", "evidence"]
        )

    return vectors.select(F.col("_id").alias(id_col), scored("terms", "counts").alias("s")).select(
        id_col, "s.score", (F.col("s.score") >= THRESHOLD).cast("int").alias("predicted"), "s.evidence"
    )
