"""Ranked search against a plain scorer, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from chain_trends.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(docs: list[tuple], queries: list[tuple], best: int) -> Counter:
    held = [(i, Counter(terms(t))) for i, t in docs]
    full = [c for _, c in held if c]
    length, df = sum(c.total() for c in full), Counter(term for c in full for term in c)
    rows = Counter()
    for item, text in {*queries}:
        scores = []
        for i, counts in held:
            m = 75 + 25 * counts.total() * len(full) // max(1, length)
            weight = lambda t: math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            scores += [(-score, i is None, i or 0)] if score else []
        rows.update((item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:best], 1))
    return rows


@pytest.mark.parametrize("limits", [{}, {"postings": 40, "query_terms": 12}])
def test_search_equals_plain_scores(spark, limits):
    random.seed(6)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "中文", "a\x00b", "x_y", "don't", "I", "ı"]
    draw = lambda n: " ".join(random.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, draw(random.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += docs[:30] + [(1000 + i, docs[7][1].upper()) for i in range(60)] + [(None, "w1 w2 É"), (None, None), (-5, ""), (-6, " \n!?"), (-7, "w3 " * 20_000)]
    queries = [(i, draw(random.choice([1, 3, 30]))) for i in range(25)] + [(7, "w3 w3 W3 w4"), (None, "w5"), (90, None), (91, "unseen"), (92, "")]
    table = spark.createDataFrame([(*d, 1, "q") for d in docs], "doc_id long, text string, query int, doc string").repartition(6)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    for best in (3, 20):
        got = lexical_search.search(table, asked, best, **limits)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert Counter(tuple(r) for r in got.collect()) == plain_search(docs, queries, best)
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0
