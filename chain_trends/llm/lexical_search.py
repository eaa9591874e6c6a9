"""Ranked lexical search of many queries over all documents.

A first pass finds the terms that any query holds in every document, and the
corpus statistics that weigh them.  Then every task ranks its own documents
for all queries, one term at a time and the rarest first.  Each term adds to
the scores (accumulators) of the documents that hold it.  Once the remaining
terms together cannot lift a new document to the lowest score that still
ranks, no further accumulators are created; the documents that can still get
there are updated exactly, and drop out when they cannot.  So frequent terms
are looked up for a few documents instead of added to nearly all.

A task returns its best documents for each query, and these are ranked once
more.  Postings never leave the task that made them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 20
QUERY_TERMS = 500_000  # in all queries that are searched at once
POSTINGS = 1 << 21  # that a task ranks at once
#: ASCII letters and digits, with A-Z in lower case, and all bytes of longer characters; anything else parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
HELD = "doc {0}, n bigint, terms array<int>, counts array<bigint>"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Postings:
    """What a block of documents holds: for each term, ascending documents and what the term adds to their scores."""

    docs: np.ndarray
    scores: np.ndarray
    ends: np.ndarray  # of each term's part; it starts where the part before ends

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.docs[part], self.scores[part]


@dataclass
class QueryBlock:
    """Queries that are searched together: the terms of each, rarest first, and how often it holds them."""

    terms: list[list[int]]
    repeats: list[list[int]]
    weights: np.ndarray  # by term
    documents: int
    length: int  # of all documents, in terms

    def postings(self, n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Postings:
        """From the number of terms and of known terms of each document, and these known terms with their counts."""
        by_term = np.argsort(terms, kind="stable")
        docs, terms, counts = np.repeat(np.arange(len(n)), sizes)[by_term], terms[by_term], counts[by_term]
        damping = 75 + 25 * n * self.documents // max(1, self.length)
        scores = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * damping[docs]))
        return Postings(docs, scores, np.searchsorted(terms, np.arange(len(self.weights) + 1)))

    def rank(self, query: int, held: Postings, documents: int, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents, with their exact scores, among which are the ``best`` of one query that score ``least`` or more."""
        parts = [held.of(term) for term in self.terms[query]]
        parts = [(docs, scores * times) for (docs, scores), times in zip(parts, self.repeats[query]) if len(docs)]
        rest = np.append(np.cumsum([scores.max() for _, scores in parts][::-1])[::-1], 0)  # what terms from here on can add
        scores, least, at = np.zeros(documents, np.int64), max(1, least), 0
        while at < len(parts) and rest[at] >= least:
            docs, added = parts[at]
            scores[docs] += added
            at += 1
            if documents > best:
                least = max(least, int(np.partition(scores, -best)[-best]))
        found = np.flatnonzero(scores)
        scores = scores[found]
        for docs, added in parts[at:]:
            able = scores + rest[at] >= least
            found, scores = found[able], scores[able]
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores += np.where(docs[place] == found, added[place], 0)
            at += 1
            if len(scores) > best:
                least = max(least, int(np.partition(scores, -best)[-best]))
        return found[scores >= least], scores[scores >= least]


def _blocks(queries: DataFrame, limit: int) -> Iterator[list[tuple[object, Counter]]]:
    """Ids and counted terms of the queries, in blocks of at most ``limit`` terms (or one query)."""
    block, size = [], 0
    for id_, text in queries.distinct().toLocalIterator():
        counted = Counter(terms_of(text.encode() if text else None))
        if block and size + len(counted) > limit:
            yield block
            block, size = [], 0
        block.append((id_, counted))
        size += len(counted)
    if block:
        yield block


def _held_terms(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """For every document its number of terms, and which terms of ``places`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            n, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                counted = Counter(words)
                known = places.keys() & counted.keys()
                n.append(len(words))
                terms.append([places[word] for word in known])
                counts.append([counted[word] for word in known])
            lists = pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc", "n", "terms", "counts"])

    return docs.mapInArrow(find, HELD.format(docs.dtypes[0][1]))


def _flat(lists: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The values of list columns, one after the other, and the length of each list."""
    values = np.concatenate([part.flatten().to_numpy(zero_copy_only=False) for part in lists])
    return values, np.concatenate([part.value_lengths().to_numpy(zero_copy_only=False) for part in lists])


def _best_of_tasks(held: DataFrame, block: QueryBlock, best: int, postings: int) -> DataFrame:
    """``query, doc, score`` of the ``best`` documents of every task for each query of the block, by its number."""
    shared = held.sparkSession.sparkContext.broadcast(block)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept, part, size = shared.value, [[] for _ in shared.value.terms], [], 0

        def add() -> None:
            ids = pa.concat_arrays([batch.column(0) for batch in part])
            place = np.argsort(pc.array_sort_indices(ids, null_placement="at_end").to_numpy())
            terms, sizes = _flat([batch.column(2) for batch in part])
            counts, _ = _flat([batch.column(3) for batch in part])
            found = block.postings(np.concatenate([batch.column(1).to_numpy() for batch in part]), sizes, terms, counts)
            for query, old in enumerate(kept):
                docs, scores = block.rank(query, found, len(ids), best, old[-1][0] if len(old) == best else 1)
                first = np.lexsort((place[docs], -scores))[:best]  # of equal scores the smallest ids
                new = zip(scores[first].tolist(), ids.take(pa.array(docs[first])).to_pylist())
                kept[query] = sorted([*old, *new], key=lambda x: (-x[0], x[1] is None, 0 if x[1] is None else x[1]))[:best]

        for batch in batches:
            part.append(batch)
            size += len(batch.column(2).flatten()) + len(batch)
            if size > postings:
                add()
                part, size = [], 0
        if part:
            add()
        if rows := [(query, doc, score) for query, found in enumerate(kept) for score, doc in found]:
            kinds = pa.int32(), batch.column(0).type, pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], ["query", "doc", "score"])

    return held.mapInArrow(rank, f"query int, doc {held.dtypes[0][1]}, score bigint")


def _search_block(docs: DataFrame, queries: list[tuple[object, Counter]], best: int, postings: int) -> DataFrame:
    """``query, rank, doc, score`` for queries few enough to be known to every task."""
    words = sorted({word for _, counted in queries for word in counted})
    places = {word: at for at, word in enumerate(words)}
    held = _held_terms(docs, places).checkpoint()
    documents, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = [0] * len(words)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding]
    terms = [sorted((places[word] for word in counted), key=lambda at: (holding[at], at)) for _, counted in queries]
    repeats = [[counted[words[at]] for at in own] for own, (_, counted) in zip(terms, queries)]
    found = _best_of_tasks(held, QueryBlock(terms, repeats, np.array(weights, np.int64), documents, length), best, postings)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return found.select("query", F.row_number().over(order).alias("rank"), "doc", "score").where(F.col("rank") <= best)


def search(
    docs: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "doc_id", query_col: str = "item_id", text_col: str = "text",
    query_terms: int = QUERY_TERMS, postings: int = POSTINGS,
) -> DataFrame:
    """The ``best`` rows of ``docs`` with a score above 0 for each row of ``queries``: ``query_col``, ``rank``, ``id_col`` and ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as lower case.  A term's weight falls with the number
    of documents that hold it, and what it adds grows ever more slowly with
    its count in a document, the more so the longer the document is.  All
    terms of a query count, repeated ones each time.

    Equal scores rank by ascending id, missing ids last.  Null and empty
    texts hold no terms, so such queries have no rows.  Rows of ``docs`` that
    share an id rank each on its own, and so do queries that share an id;
    repeated rows of ``queries`` count once.  Other columns are ignored.
    """
    texts, wanted = docs.select(id_col, text_col), queries.select(query_col, text_col)
    kind = wanted.dtypes[0][1]
    found = [docs.sparkSession.createDataFrame([], f"item {kind}, rank int, doc {texts.dtypes[0][1]}, score bigint")]
    for block in _blocks(wanted, query_terms):
        ids = docs.sparkSession.createDataFrame([(at, id_) for at, (id_, _) in enumerate(block)], f"query int, item {kind}")
        found.append(_search_block(texts, block, best, postings).join(F.broadcast(ids), "query").select("item", "rank", "doc", "score"))
    return reduce(DataFrame.unionByName, found).select(F.col("item").alias(query_col), "rank", F.col("doc").alias(id_col), "score")
