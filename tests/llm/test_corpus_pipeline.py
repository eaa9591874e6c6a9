"""The stages of the corpus pipeline on odd documents, made up for the tests."""

import random

import pytest

from chain_trends.session import new_work_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _found string, doc string, found int"


def documents() -> list[tuple]:
    random.seed(3)
    words = {"en": "the house of a river and stone morning".split(), "fr": "la maison une rivière et pierre matin où".split()}
    text = lambda lang: " ".join(random.choices(words[lang], k=60))
    rows = [(i, text(lang), lang, random.choice(["a", "b", None])) for i in range(200) for lang in [random.choice(["en", "fr"])]]
    rows += [(200 + i, rows[i][1].upper() if i % 2 else rows[i][1], rows[i][2], "a") for i in range(0, 40, 2)]
    rows += [(300, None, "en", "a"), (301, "", None, None), (302, "12 !? ½", "en", "b"), (303, rows[5][1] + " end", "fr", "b")]
    return [(*row, 1, "x", "y", 2) for row in rows]


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        before, docs = docs, stage(spark, docs, "")
        path = new_work_dir(spark, "test-stage")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == before.columns
        ids = {r.doc_id for r in docs.collect()}
        if number == 0:
            assert ids == {r[0] for r in documents()} - {300, 301, 302}
        elif number == 1:
            assert ids == {r[0] for r in documents()} - {300, 301, 302} - set(range(0, 40, 2))
    assert "token_ids" in corpus_pipeline.STAGES[4][1](spark, docs, "").columns


def test_stages_take_empty_tables(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
