"""Language identification from words first, and from character n-grams for words never seen.

The model holds, for every language, log frequencies of its common words and
of the character n-grams inside its words.  A known word is scored by its
frequencies; an unseen one by its longest n-grams that are known, backing off
from four characters to one.  A text's language is the one with the largest
sum over all of its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 3000
MAX_WORDS = 200_000
MAX_GRAMS = 50_000
LONGEST = 4
CACHED_WORDS = 500_000
WORDS = re.compile(r"[^\W\d_]+")  # letters, and numerals such as fractions


@dataclass
class LanguageModel:
    """Log frequencies by language: ``words`` and ``grams`` map to one number per entry of ``languages``."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    rows: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    def word_scores(self, word: str) -> np.ndarray:
        if word in self.words:
            return self.words[word]
        padded = f" {word} "
        for n in range(min(LONGEST, len(padded)), 0, -1):
            known = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in self.grams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        if self.table is None:
            self.table = np.zeros((1024, len(self.languages)), np.float32)
        at = len(self.rows)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = self.word_scores(word)
        self.rows[word] = at
        return at

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        words = WORDS.findall((text or "").lower())
        if not self.languages or not any(any(map(str.isalpha, word)) for word in words):
            return UNDETERMINED, 0.0
        total, known = np.zeros(len(self.languages)), self.rows.get
        for i in range(0, len(words), 100_000):  # a full cache starts anew between these parts, never within one
            if len(self.rows) > CACHED_WORDS:
                self.rows.clear()
            rows = [at if (at := known(word)) is not None else self._row(word) for word in words[i : i + 100_000]]
            total += self.table[rows].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          rows_per_language: int = ROWS_PER_LANGUAGE, max_words: int = MAX_WORDS, max_grams: int = MAX_GRAMS) -> LanguageModel:
    """A model from the rows of ``docs`` that have a language.

    It is fitted on a sample of about ``rows_per_language`` rows of each
    language, drawn by a hash of the id, and keeps the ``max_words`` most
    frequent words and ``max_grams`` most frequent n-grams of each length, so
    that the model fits into every task; rarer words are scored by their n-grams.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return LanguageModel([], {}, {})
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, rows_per_language / sizes[name])])
    drawn = labelled.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < F.element_at(shares, F.col(lang_col)) * float(1 << 20))
    words = (
        drawn.select(F.col(lang_col).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"(\p{L}+)"))).alias("item"))
        .groupBy("lang", "item").count().checkpoint()
    )
    padded = F.concat(F.lit(" "), F.col("item"), F.lit(" "))
    grams = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.length(padded))),
            lambda n: F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substr(padded, i, n)),
        )
    )
    pieces = words.select("lang", F.explode(grams).alias("item"), "count").groupBy("lang", "item").agg(F.sum("count").alias("count"))

    def frequencies(counts: DataFrame, limit: int) -> dict[str, np.ndarray]:
        numbers = [str(i) for i in range(1, len(languages) + 1)]  # a language's name may be anything, also that of a column
        place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("string")
        by_item = counts.withColumn("place", place).groupBy("item").pivot("place", numbers).agg(F.sum("count")).na.fill(0)
        most = by_item.orderBy(F.desc(sum(F.col(f"`{number}`") for number in numbers)), "item").limit(limit).toPandas()
        table = most[numbers].to_numpy(np.float64)
        rates = np.log((table + 0.1) / (table.sum(0) + 0.1 * (len(table) + 1)))
        return dict(zip(most["item"], rates.astype(np.float32)))

    grams_by_length = {}
    pieces = pieces.checkpoint()
    for n in range(1, LONGEST + 1):
        grams_by_length |= frequencies(pieces.where(F.length("item") == n), max_grams)
    return LanguageModel(languages, frequencies(words.where("count > 1"), max_words), grams_by_length)


def identify(text: Column, docs: DataFrame, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of the whole ``text``; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"]
        )

    return predicted(text)
