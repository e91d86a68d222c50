"""Language of a text by word frequencies, with character n-grams for unseen words.

A known word scores its log frequency in each language.  An unseen word falls
back to its character n-grams: from left to right, the longest n-gram seen in
training is scored at each place, down to single characters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.tables import stored

UNKNOWN = "und"
LONGEST = 4
WORDS_PER_STEP = 4096
_LETTER = re.compile(r"[^\W\d_]")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class LanguageModel:
    """Log frequencies of words and n-grams per language, with a cache of scored words."""

    def __init__(self, languages: list[str], words: dict[str, list[float]], grams: dict[str, list[float]]) -> None:
        self.languages = languages
        self.words = {word: place for place, word in enumerate(words, 1)}
        self.grams = {gram: place for place, gram in enumerate(grams)}
        # Row 0 is for tokens without a letter.
        self.word_table = np.array([[0.0] * len(languages), *words.values()], dtype=np.float32)
        self.gram_table = np.array(list(grams.values()))
        self._reset()

    def _reset(self) -> None:
        self.places: dict[str, int] = {}
        self.table, self.used = self.word_table, len(self.word_table)

    def gram_scores(self, words: list[str]) -> np.ndarray:
        """Relative log frequency of unseen words in each language, one row a word; zeros if nothing in it is known."""
        places, steps = [], []
        for word in words:
            marked, before = f"^{word}$", len(places)
            for at in range(len(marked)):
                for past in range(min(at + LONGEST, len(marked)), at, -1):
                    if (place := self.grams.get(marked[at:past])) is not None:
                        places.append(place)
                        break
            steps.append(len(places) - before)
        steps = np.array(steps, dtype=np.int64)
        scores, known = np.zeros((len(words), len(self.languages))), steps > 0
        if known.any():
            firsts = (np.cumsum(steps) - steps)[known]
            scores[known] = np.add.reduceat(self.gram_table[places], firsts, axis=0) / steps[known, None]
        return scores

    def _learn(self, tokens: set[str]) -> None:
        if len(self.places) + len(tokens) > 1_000_000:
            self._reset()
        while self.used + len(tokens) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        unseen: list[str] = []
        for token in tokens:
            word = _NOT_LETTERS.sub("", token)
            place = self.words.get(word) if word else 0
            if place is None:
                place = self.used + len(unseen)
                unseen.append(word)
            self.places[token] = place
        for at in range(0, len(unseen), WORDS_PER_STEP):
            part = unseen[at : at + WORDS_PER_STEP]
            self.table[self.used : self.used + len(part)] = self.gram_scores(part)
            self.used += len(part)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the likelihood over all languages."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        tokens = text.lower().split()
        try:
            places = [self.places[t] for t in tokens]
        except KeyError:
            found = set(tokens)
            self._learn(found.difference(self.places))
            if not found <= self.places.keys():  # the cache was full and started anew
                self._learn(found.difference(self.places))
            places = [self.places[t] for t in tokens]
        scores = self.table[places].sum(axis=0, dtype=np.float64) / math.sqrt(len(places))
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(np.minimum(scores - scores[best], 0)).sum())


COUNTS = "lang string, part string, n long"


def _rows(counts: Counter) -> pa.RecordBatch:
    keys = list(counts)
    columns = [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string())]
    return pa.RecordBatch.from_arrays([*columns, pa.array(list(counts.values()), pa.int64())], names=["lang", "part", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for token, n in Counter(text.lower().split()).items():
                if word := _NOT_LETTERS.sub("", token):
                    counts[lang, word] += n
        yield _rows(counts)


def _grams(word: str) -> Iterator[str]:
    marked = f"^{word}$"
    return (marked[at : at + n] for n in range(1, LONGEST + 1) for at in range(len(marked) - n + 1))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for gram in _grams(word):
                counts[lang, gram] += n
        yield _rows(counts)


def train(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    docs_per_language: int = 2000,
    words_per_language: int = 20_000,
    grams_per_language: int = 20_000,
) -> LanguageModel:
    """Learn from about ``docs_per_language`` texts of each language, chosen by a hash of the text.

    The model keeps the commonest words and n-grams of each language, which
    bounds what reaches the driver.  Rows with a null language or text are left out."""
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(sizes), "lang").where(place * F.col("n") < docs_per_language)
    words = sample.select("lang", "text").mapInArrow(_count_words, COUNTS).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    words = stored(words, "word-counts")
    grams = words.mapInArrow(_count_grams, COUNTS).groupBy("lang", "part").agg(F.sum("n").alias("n"))

    def tables(counts: DataFrame, most: int) -> tuple[list[str], dict[str, list[float]]]:
        totals = Window.partitionBy("lang")
        ranked = counts.withColumn("rank", F.row_number().over(totals.orderBy(F.desc("n"), "part")))
        top = ranked.where(F.col("rank") <= most).select("lang", "part", "n").toPandas()
        names = sorted(top["lang"].unique())
        found: dict[str, np.ndarray] = {}
        for lang, word, n in top.itertuples(index=False):
            found.setdefault(word, np.zeros(len(names)))[names.index(lang)] = n
        mass = top.groupby("lang")["n"].sum().reindex(names).to_numpy(dtype=float)
        return names, {w: np.log((c + 0.5) / mass).round(3).tolist() for w, c in found.items()}

    names, known = tables(words, words_per_language)
    return LanguageModel(names, known, tables(grams, grams_per_language)[1])


def predict_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row; texts that are null or have no letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
