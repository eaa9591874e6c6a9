"""The text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from chain_trends.llm import boilerplate, bpe, exact_dedup, fingerprints, language, mixing, sharding, simhash, suffix_tree, toxicity
from chain_trends.session import shared_root
from chain_trends.sources import fs

SCHEMA = "doc_id long, text string, lang string, source string, id long, key string, size string, count string, row string, place string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_rows() -> list[tuple]:
    """Nulls, empty, blank, accented, repeated and long texts, repeated and missing ids; invented for the tests."""
    random.seed(7)
    words = "alpha beta gamma delta É été Straße 中文 don't 12 !? the of".split()
    texts = [None, "", " \n\t ", "A b c", "a B C", "É b", "é b", "one", "x " * 30_000 + "end"]
    texts += [" ".join(random.choices(words, k=random.randint(1, 60))).replace("of ", "of.\n") for _ in range(60)]
    rows = [(i, t, random.choice(["en", "fr", None]), random.choice(["a", "b", "é", None])) for i, t in enumerate(texts)]
    rows += [rows[5], rows[12], (None, "A b c", None, "a"), (None, None, None, None), (500, texts[20].upper(), "en", "b")]
    return [r + (1, "k", "s", "c", "r", "p") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks(tmp_path_factory) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def low(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_bpe_equals_tiktoken_and_decodes(spark, docs, ranks):
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    coded = docs.select("text", bpe.encode(F.col("text"), ranks).alias("t")).select("text", "t.ids", bpe.decode(F.col("t.ids"), F.col("t.ends"), ranks).alias("back"))
    for r in coded.collect():
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == expected.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
    random.seed(1)
    signs = "ab'strevmld  \t\n\r12é.!　 \U00010d4a中😀"
    texts = ["".join(random.choices(signs, k=random.choice([0, 1, 3, 40, 700]))) for _ in range(3000)] + ["a" * 3000, " " * 900 + "x"]
    for text, ids in zip(texts, bpe.vocabulary(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)


def test_fingerprints_add_up_and_tell_likeness(spark):
    a, b = "one two. three\nfour five", "six\nseven eight. nine"
    rows = spark.createDataFrame([(a, b, a + "\n" + b, b + "\n" + a, None)], "a string, b string, ab string, ba string, n string")
    hashed = rows.select(*[fingerprints.vector(F.col(c)).alias(c) for c in rows.columns]).checkpoint()
    a, b, ab, n = map(F.col, ("a", "b", "ab", "n"))
    r = hashed.select(
        "*", fingerprints.combined(a, b).alias("sum"), fingerprints.combined(ab, b, -1).alias("less"),
        fingerprints.likeness(a, a).alias("same"), fingerprints.likeness(n, a).alias("none"),
    ).first()
    assert r["ab"] == r["ba"] == r["sum"] and r["less"] == r["a"] != r["b"]
    assert r["same"] == 1 and r["none"] == 0 and set(r["n"]) == {0}


def test_fingerprints_of_very_long_texts_add_up(spark):
    line = F.concat(F.lit("word "), F.col("id").cast("string"), F.lit(" more"))
    parts = spark.range(0, 420_000, 1, 1).groupBy((F.col("id") % 2).alias("half")).agg(F.array_join(F.collect_list(line), "\n").alias("text"))
    row = parts.agg(F.max(F.when(F.col("half") == 0, F.col("text"))).alias("a"), F.max(F.when(F.col("half") == 1, F.col("text"))).alias("b"))
    found = row.select(*[fingerprints.vector(c).alias(n) for n, c in (("a", F.col("a")), ("b", F.col("b")), ("ab", F.concat_ws("\n", "a", "b")))]).checkpoint()
    r = found.select("ab", fingerprints.combined(F.col("a"), F.col("b")).alias("sum")).first()
    assert r["ab"] == r["sum"] and r["ab"][-1] == 4 * 420_000  # over a million pairs of words


def test_short_texts_are_nearer_to_their_edited_copy(spark):
    random.seed(13)
    words = "the of and in river stone house bright morning letter garden window paper silver".split()
    texts = [" ".join(random.choices(words, k=random.randint(4, 25))) for _ in range(400)]
    rows = [(t, t[: len(t) - len(t) // 3] + u[: len(t) // 3], u) for t, u in zip(texts, texts[1:])]
    own, edited, other = (fingerprints.vector(F.col(c)) for c in "abc")
    hashed = spark.createDataFrame(rows, "a string, b string, c string").select(own.alias("a"), edited.alias("b"), other.alias("c")).checkpoint()
    nearer = hashed.where(fingerprints.likeness(F.col("a"), F.col("b")) > fingerprints.likeness(F.col("a"), F.col("c"))).count()
    assert nearer >= 0.95 * len(rows)


def test_next_row_by_descending_id(spark, docs, none):
    ids = [*range(0, 900, 3), 5, 7]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    got = {r.doc_id: r.next.text for r in fingerprints.with_next(rows, "text", rows_per_range=20).collect()}
    down = sorted(ids, reverse=True)
    assert got == {i: f"t{j}" for i, j in zip(down, down[1:] + down[:1])}
    assert fingerprints.with_next(docs, "text", rows_per_range=10).count() == docs.count()
    assert fingerprints.with_next(none, "text").count() == 0


def test_language_of_held_out_texts(spark, none):
    random.seed(3)
    parts = {"en": ["th", "ing", "ed", "sh"], "fr": ["eau", "que", "é", "oi"], "de": ["sch", "ung", "ß", "ei"]}
    text = lambda name: " ".join("".join(random.choices(parts[name], k=random.randint(1, 5))) for _ in range(30))
    rows = [(i, text(name), name) for i in range(300) for name in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    held = docs.where("doc_id >= 200").select("lang", language.identify(F.col("text"), docs, model).alias("p"))
    assert held.where("p.lang = lang").count() >= 0.99 * held.count()
    assert [model.predict(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3
    assert model.predict("quequequequequeoioi")[0] == "fr"  # never seen as a word
    assert language.train(none).predict("words") == ("und", 0.0)


@pytest.mark.parametrize("text", ["½", "²", "①", "Ⅷ", "٣ ½_²", "12 !? ①"])
def test_numerals_are_no_letters(text):
    model = language.LanguageModel(["en", "fr"], {}, {})
    assert model.predict(text) == ("und", 0.0)
    assert model.predict(text + "a")[0] == model.predict("一")[0] == "en"


def test_languages_named_like_columns(spark):
    rows = [(i, text, lang) for i in range(40) for text, lang in (("alpha beta", "item"), ("gamma delta", "count"), ("eta theta", "a`b.c"))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("alpha", "delta", "theta eta")] == ["item", "count", "a`b.c"]


def plain_simhash(text: str | None) -> int:
    words = low(text).split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> dict[int, int]:
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_groups(docs, none):
    rows = [(r.doc_id, plain_simhash(r.text)) for r in docs.select("doc_id", "text").collect()]
    root = components([p for _, p in rows])
    least = defaultdict(list)
    for i, p in rows:
        least[root[p]] += [i] if i is not None else []
    want = Counter((i, p, min(least[root[p]], default=None)) for i, p in rows)
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got) == want
    assert simhash.near_duplicate_groups(none).count() == 0


@pytest.mark.parametrize("limit", [12, 2048])
def test_links_join_all_near_fingerprints(spark, limit):
    random.seed(11)
    centers = [random.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << random.randrange(64) for _ in range(random.randint(0, 4))) % (1 << 64) for c in centers for _ in range(25)}
    frame = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.links(frame, limit).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = components([*prints])
    assert {frozenset(p for p in prints if root[p] == r) for r in root.values()} == {frozenset(p for p in prints if want[p] == r) for r in want.values()}


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "a.example", f"menu\nbody {i}\n\nmenu") for i in range(10)] + [(20 + i, "b.example", "menu" if i == 0 else f"b{i}") for i in range(10)]
    rows += [(40, None, "menu"), (41, "a.example", None), (42, "c.example", "menu"), (1, "a.example", "menu\nbody 1\n\nmenu")]
    got = boilerplate.without_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string"))
    texts = {(r.page_id, r.text, r.dropped_lines) for r in got.collect()}
    assert got.count() == len(rows)
    assert {(3, "body 3\n", 2), (20, "menu", 0), (40, "menu", 0), (41, None, 0), (42, "menu", 0)} <= texts


def test_lines_on_an_eighth_of_a_site_are_boilerplate(spark):
    text = lambda i: "\n".join([f"body {i}"] + ["Subscribe to our letter."] * (i % 8 == 0) + ["A quoted line."] * (i % 33 == 1))
    rows = [(i, "large.example", text(i)) for i in range(160)] + [(200 + i, "small.example", text(i)) for i in range(16)]
    got = {r.page_id: (r.text, r.dropped_lines) for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()}
    assert got[8] == ("body 8", 1) and sum(n for _, n in got.values()) == 20
    assert got[1] == ("body 1\nA quoted line.", 0)  # on 3 % of the pages
    assert got[208] == ("body 8\nSubscribe to our letter.", 0)  # on two pages only


def test_page_text(spark):
    html = '<html><style>p{}</style><body><h1>Title</h1><p>One <b>two</b></p><script>var x;</script> tail'
    assert spark.range(1).select(boilerplate.page_text(F.lit(html))).first()[0] == "Title\nOne\ntwo\ntail"


@pytest.mark.parametrize("html, text", [
    ("<p>a</p><script>if (a < b) { track(); }</script><p>b", "a\nb"),
    ("<!-- old <b>menu</b> -->c<!-- -->d", "c\nd"),
    ("<STYLE type='x'>p > a {}\n</STYLE >e<scripted>f", "e\nf"),
    ("g<script>var x = '<!--';</script>h<!-- <script> -->i", "g\nh\ni"),
    ("j<script src=x></script>k<script>never closed < l", "j\nk"),
    (None, ""),
])
def test_hidden_parts_are_no_text(spark, html, text):
    assert spark.createDataFrame([(html,)], "html string").select(boilerplate.page_text(F.col("html"))).first()[0] == text


def test_boilerplate_keeps_columns_of_any_name(spark):
    columns = ["_host", "_common", "_text", "_lines", "page", "a.b", "line"]
    rows = spark.createDataFrame([(i, "a.example", f"menu\nbody {i}", *columns) for i in range(9)], "page_id long, host string, text string, " + ", ".join(f"`{c}` string" for c in columns))
    got = boilerplate.without_boilerplate(rows)
    assert got.columns == [*rows.columns, "dropped_lines"]
    assert {tuple(r) for r in got.collect()} == {(i, "a.example", f"body {i}", *columns, 1) for i in range(9)}


def test_toxic_words_are_found(spark, none):
    random.seed(5)
    rows = [(i, " ".join(random.choices("red green blue house tree river".split(), k=20) + (["zorg", "blib"] if i % 6 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert len(got) == 602 and all(got[i].predicted == (i % 6 == 0) for i in range(600))
    assert got[900].score == got[None].score < 0.1 and got[402].evidence
    assert {r.score for r in toxicity.toxicity(docs, labels.where("toxic = 0")).collect()} == {0.5}


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 5, (900, 40)) * (rng.random((900, 40)) < rng.choice([0.02, 0.3, 0.9], 40))
    counts[:, 0] = 1
    factors = rng.random(40) * 5 + 0.1
    places, terms = np.nonzero(counts)
    index = toxicity.ExampleIndex.of(np.bincount(places, minlength=900), terms, counts[places, terms], factors, share=0.5)
    queries = np.array([*counts[:90], *rng.integers(0, 2, (60, 40)), np.eye(40, dtype=int)[7]])
    texts, held = np.nonzero(queries)
    results = [*index.nearest(np.bincount(texts, minlength=len(queries)), held, queries[texts, held])]
    assert len(results) == len(queries) and 0 < len(index.full) < 40
    unit = lambda rows: rows / np.linalg.norm(rows, axis=-1, keepdims=True)
    weigh = lambda rows: unit(np.where(rows > 0, 1 + np.log(np.maximum(rows, 1)), 0) * factors)
    for query, (found, cosines) in zip(queries, results):
        every = (weigh(counts) @ weigh(query)).round(9)
        want = [at for at in np.lexsort((np.arange(900), -every))[:15] if every[at] > 0]
        assert np.allclose(cosines, every[want], atol=2e-9) and np.allclose(every[found], cosines, atol=2e-9)


def test_every_text_that_shares_a_term_with_an_example_has_evidence(spark):
    random.seed(11)  # made-up words
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("ta", "vi", "so", "pe")]
    rows = [(i, " ".join(random.choices(words, k=12) + ["zorg"] * (i % 5 == 0))) for i in range(200)]
    docs = spark.createDataFrame(rows + [(200, "unheard words"), (201, "kata unheard"), (202, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert all(len(got[i].evidence) == toxicity.NEIGHBOURS for i in range(200)) and got[201].evidence
    assert got[200].evidence == got[202].evidence == [] and got[200].score == got[202].score < 0.1
    assert all(i in got[i].evidence for i in range(100))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_duplicates_compare_content(docs, none, digest):
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[low(r.text)].append(r.doc_id)
    top = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((r.doc_id, top[low(r.text)], len(groups[low(r.text)]), r.doc_id == top[low(r.text)]) for r in rows)
    assert Counter(tuple(r)[:4] for r in exact_dedup.duplicate_groups(docs, digest=digest).collect()) == want
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert exact_dedup.without_duplicates(docs).columns == docs.columns


def test_other_texts_under_a_shared_id_stay(spark):
    rows = [(1, "same"), (2, "SAME"), (1, "other"), (3, "third"), (None, "same"), (None, "same"), (4, None), (5, "")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, digest string, dropped string")
    got = exact_dedup.without_duplicates(table)
    assert got.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(2, "SAME"), (1, "other"), (3, "third"), (None, "same"), (None, "same"), (5, "")])


def test_shards_are_even_and_gapless(spark, docs, none):
    got = sharding.shards_by_size(docs, 3).collect()
    assert len(got) == docs.count() and sharding.shards_by_size(none, 3).count() == 0
    random.seed(9)
    rows = [(i, "same text of all" if i % 3 == 0 else "x" * random.randint(1, 300)) for i in range(6000)]
    got = sharding.shards_by_size(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    load, slots = Counter(), defaultdict(list)
    for r in got:
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(load) == 8 and max(load.values()) < 1.03 * min(load.values())
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())


def test_mix_meets_its_targets(spark, docs, none):
    assert mixing.mix_sizes(docs).count() == docs.count() and mixing.mix_sizes(none).count() == 0
    random.seed(4)
    rows = [(i, "w " * random.randint(1, 40), random.choices(["a", "b", "c", None], [1, 30, 30, 9])[0]) for i in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sizes(frame).collect()
    taken, target, size = Counter(), {}, {}
    for r in got:
        taken[r.source] += r.size * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 3
    assert target["a"] == 3 * size["a"] and math.isclose(sum(target.values()), sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert mixing.mixed(frame).columns == frame.columns and mixing.mixed(frame).count() == sum(r.copies for r in got)
    assert {tuple(r) for r in mixing.mix_sizes(frame.repartition(9)).collect()} == {tuple(r) for r in got}


def suffix_tree_of(texts: list[str]):
    """The suffix tree of ``texts`` from plain dictionaries: its log10 probability of a word after a context, and the retained contexts."""
    rows = [[*low(text).split(), b"\n"] for text in texts]
    root = Counter(word for words in rows for word in words)
    total, grades = sum(root.values()), Counter(root.values())
    discount = min(0.9, grades[1] / max(1, grades[1] + 2 * grades[2])) or 0.5
    states: dict[tuple, tuple[dict, float]] = {(): ({w: math.log10((n - discount) / total) for w, n in root.items()}, math.log10(len(root) * discount / total))}

    def log_prob(context: tuple, word: bytes) -> float:
        if context not in states:
            return log_prob(context[1:], word)
        own, rest = states[context]
        return own[word] if word in own else rest + (log_prob(context[1:], word) if context else 0)

    considered, depth = {()}, 0
    while considered:  # contexts of one length after the other, for as long as any is worth a look
        depth, follow = depth + 1, defaultdict(Counter)
        for words in rows:
            for i in range(depth, len(words)):
                context = tuple(words[i - depth : i])
                if context[1:] in states and context[:-1] in considered:
                    follow[context][words[i]] += 1
        follow = {context: counts for context, counts in follow.items() if counts.total() >= 20}
        considered = {*follow}
        for context, counts in follow.items():
            size, own = counts.total(), {w: (n - 0.5) / counts.total() for w, n in counts.items() if n >= 5}
            if not own:
                continue
            shorter = {w: 10 ** log_prob(context[1:], w) for w in own}
            p, q = max(1 - sum(own.values()), 1e-9), max(1 - sum(shorter.values()), 1e-9)
            if 2 * size * (sum(own[w] * math.log(own[w] / shorter[w]) for w in own) + p * math.log(p / q)) > len(own) * math.log(size):
                states[context] = {w: math.log10(x) for w, x in own.items()}, math.log10(p / q)
    return log_prob, [*states]


def text_log_prob(text: str | None, log_prob) -> float:
    words = [*low(text).split(), b"\n"]
    return sum(log_prob(tuple(words[max(0, i - 9) : i]), word) for i, word in enumerate(words))


def test_suffix_tree_scores(spark, docs, none):
    random.seed(8)
    follows = {"sun": "rises", "rises": "early", "early": "today", "today": "sun"}
    def text() -> str:
        words = [random.choice([*follows])]
        while len(words) < 60:
            words.append(follows[words[-1]] if random.random() < 0.9 else random.choice([*follows]))
        return " ".join(words)
    rows = [(i, text()) for i in range(300)] + [(900, None), (901, "Sun unseen")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    tree, others = suffix_tree.train(frame.where("doc_id < 200"))
    got = {r.doc_id: r for r in suffix_tree.score(frame, tree, others, "doc_id").collect()}
    counts = Counter(w for i, t in rows if i < 200 for w in [*low(t).split(), b"\n"])
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        words = [*low(t).split(), b"\n"]
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), rel_tol=1e-9)
    assert all(got[i].score > got[i].base_score + 10 for i in range(200, 300))  # order is learned
    log_prob, contexts = suffix_tree_of([t for i, t in rows if i < 200])
    assert {len(c) for c in contexts} >= {0, 1}
    for context in contexts:
        assert 0.9 < sum(10 ** log_prob(context, w) for w in counts) <= 1 + 1e-6
    for i, t in rows:
        assert math.isclose(got[i].score, text_log_prob(t, log_prob), rel_tol=1e-9)
    assert suffix_tree.score(docs, tree, others, "doc_id").count() == docs.count()
    small, rest = suffix_tree.train(frame.where("doc_id < 200"), frequent=2)
    assert math.isclose(suffix_tree.score(frame, small, rest, "doc_id").agg(F.sum("base_score")).first()[0], sum(r.base_score for r in got.values()))
    empty, nothing = suffix_tree.train(none)
    assert suffix_tree.score(docs, empty, nothing, "doc_id").count() == docs.count()
    halves = {r.doc_id: r.score for r in suffix_tree.score(frame, small, rest, "doc_id").collect()}
    assert all(math.isclose(halves[i], r.score, rel_tol=1e-9) for i, r in got.items())


def test_contexts_grow_while_they_tell_more(spark):
    random.seed(12)
    texts = []
    for _ in range(300):  # the sixth word depends on the first alone, which growing word by word does not find
        first = random.choice(["left", "right"])
        texts.append(f"{first} one two three four {first}hand " + " ".join(random.choices("abc", k=3)))
    texts += ["always the very same words in this order again and again " * 3] * 40
    log_prob, contexts = suffix_tree_of(texts)
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    tree, others = suffix_tree.train(frame)
    assert tree.longest <= 9
    for row in suffix_tree.score(frame, tree, others, "doc_id").collect():
        assert math.isclose(row.score, text_log_prob(texts[row.doc_id], log_prob), rel_tol=1e-9)
    stored = suffix_tree.hashed(frame, "doc_id")
    again, rest = suffix_tree.train(stored, "words")
    found = {tuple(r) for r in suffix_tree.score(stored, again, rest, "doc_id", text_col="words").select("doc_id", "n_tokens").collect()}
    assert found == {(i, len(t.split()) + 1) for i, t in enumerate(texts)}


def test_scores_by_slices_and_parts_of_the_table(spark, monkeypatch):
    for name, value in {"SLICE_TEXTS": 40, "PART_KEYS": 4, "HELD_TEXTS": 200, "FREQUENT_SHARE": 0.05}.items():
        monkeypatch.setattr(suffix_tree, name, value)
    random.seed(21)
    texts = [" ".join(random.choices(["one two three", "two one", "four five", "six", f"w{i}"], k=12)) for i in range(120)]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    folder = f"{shared_root(spark)}/text-operators"
    before = {*fs.child_names(spark, folder)}
    tree, others = suffix_tree.train(frame)
    kept = {*fs.child_names(spark, folder)} - before
    assert kept and not any("shorter" in spark.read.parquet(f"{folder}/{name}").columns for name in kept)  # passing tables are removed
    assert 0 < len(tree.keys) <= 8 * 20 and others.count() > 4  # only what makes up a twentieth of all words goes to every task
    log_prob, _ = suffix_tree_of(texts)
    got = {r.doc_id: r.score for r in suffix_tree.score(frame, tree, others, "doc_id").collect()}
    assert len(got) == len(texts) and all(math.isclose(got[i], text_log_prob(t, log_prob), rel_tol=1e-9) for i, t in enumerate(texts))


def test_word_order_is_learned_however_large_the_corpus(spark):
    random.seed(3)
    common = [f"w{i}" for i in range(2000)]
    texts = [" ".join(random.choices(common, k=1000)) for _ in range(400)] + ["rare pair of words"] * 24
    frame = spark.createDataFrame([*enumerate(texts), (900, "a rare pair of words")], "doc_id long, text string")
    tree, others = suffix_tree.train(frame.where("doc_id < 900"))
    got = suffix_tree.score(frame.where("doc_id = 900"), tree, others, "doc_id").first()
    assert got.score > got.base_score + 10
    log_prob, contexts = suffix_tree_of(texts)
    assert (b"rare",) in contexts and math.isclose(got.score, text_log_prob("a rare pair of words", log_prob), rel_tol=1e-9)
