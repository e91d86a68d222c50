"""Toxic texts by a support vector machine over a subsequence string kernel.

Two words are similar when they share letter triples in order, gaps allowed at
a price, so inserted, dropped and trailing letters cost little.  The kernel is
approximated from landmark words (Nyström), a linear machine is trained on that
image, and a text is as toxic as its most toxic word.  Which words of a toxic
text are to blame is learnt from how much more often toxic texts have them.

For a linear machine, the landmarks fold into one weight per triple, so a
word's margin is a sum over its triples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored

REACH = 5  # letters from the first to the last of a triple, at most one more
DECAY = 0.6
WIDTH = 24  # longer words are read in overlapping pieces
LANDMARKS = 256
BY_CHANCE = 0.5
_NOT_LETTERS = re.compile(r"[\W\d_]+")
# Four or more single characters in a row are read as one word.
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
_GAPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]


ALPHABET = 64


class _Letters(dict):
    """Characters as small numbers: a-z are 1 to 26, all other letters share 27 to 63."""

    def __missing__(self, code: int) -> int:
        self[code] = code - 96 if 97 <= code <= 122 else 27 + code % (ALPHABET - 27)
        return self[code]


_LETTERS = _Letters()


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of all letter triples of each word, one row a word; weight 0 fills up."""
    width = max(3, min(WIDTH, max(map(len, words), default=0)))
    plain = b"".join(w[:WIDTH].translate(_LETTERS).encode("latin-1").ljust(width, b"\0") for w in words)
    letters = np.frombuffer(plain, dtype=np.uint8).reshape(len(words), width).astype(np.int32)
    codes, weights = [], []
    for a, b in _GAPS:
        if b < width:
            first, second, third = letters[:, : width - b], letters[:, a : width - b + a], letters[:, b:]
            codes.append((first * ALPHABET + second) * ALPHABET + third)
            weights.append(np.where(third > 0, DECAY ** (b + 1), 0.0))
    codes, weights = np.concatenate(codes, axis=1), np.concatenate(weights, axis=1)
    # A triple that a word has several times counts once, with the sum of its weights.
    order = np.argsort(codes, axis=1)
    codes, weights = np.take_along_axis(codes, order, 1), np.take_along_axis(weights, order, 1)
    sums = np.cumsum(weights, axis=1)
    last = np.concatenate([codes[:, 1:] != codes[:, :-1], np.ones((len(codes), 1), dtype=bool)], axis=1)
    before = np.maximum.accumulate(np.where(last, sums, 0.0), axis=1)
    before = np.concatenate([np.zeros((len(codes), 1)), before[:, :-1]], axis=1)
    weights = np.where(last, sums - before, 0.0)
    size = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return codes, weights / np.maximum(size, 1e-12)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity, 0 to 1, of each word to each landmark."""
    codes, weights = triples(landmarks)
    known, at = np.unique(codes, return_inverse=True)
    place = np.zeros(ALPHABET**3, dtype=np.int64)  # row 0 is for triples that no landmark has
    place[known] = np.arange(1, len(known) + 1)
    table = np.zeros((len(known) + 1, len(landmarks)), dtype=np.float32)
    np.add.at(table, (at.reshape(codes.shape) + 1, np.arange(len(landmarks))[:, None]), weights)
    found = []
    for at in range(0, len(words), 1024):
        codes, weights = triples(words[at : at + 1024])
        found.append(sum(table[place[codes[:, k]]] * weights[:, k, None] for k in range(codes.shape[1])))
    return np.concatenate(found)


def train_machine(features: np.ndarray, toxic: np.ndarray, cost: float = 10.0, steps: int = 30) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss, by Newton steps.

    Both classes weigh the same."""
    x = np.hstack([features, np.ones((len(features), 1))])
    y = np.where(toxic, 1.0, -1.0)
    share = cost * np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    ridge = np.diag([1e-3] * features.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = y * (x @ w) < 1
        held = x[inside] * share[inside, None]
        new = np.linalg.solve(ridge + held.T @ x[inside], held.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2 if _ > 10 else new
    return w


class ToxicityModel:
    """Margins of words, kept once computed, and the limit between clean and toxic texts."""

    def __init__(self, triple_weights: np.ndarray, offset: float, limit: float = 0.0) -> None:
        self.triple_weights, self.offset, self.limit = triple_weights, offset, limit
        self.margins: dict[str, float] = {}

    def word_margins(self, words: list[str]) -> np.ndarray:
        found = []
        for at in range(0, len(words), 1024):
            codes, weights = triples(words[at : at + 1024])
            found.append((self.triple_weights[codes] * weights).sum(axis=1) + self.offset)
        return np.concatenate(found) if found else np.zeros(0)

    def _learn(self, tokens: set[str]) -> None:
        if len(self.margins) + len(tokens) > 1_500_000:
            self.margins.clear()
        pieces = [(t, w[i : i + WIDTH]) for t in tokens for w in [_NOT_LETTERS.sub("", t)] for i in range(0, max(len(w) - WIDTH // 2, 1), WIDTH // 2)]
        self.margins.update(dict.fromkeys(tokens, -9.0))
        for (token, _), margin in zip(pieces, self.word_margins([p for _, p in pieces]).tolist(), strict=True):
            self.margins[token] = max(self.margins[token], margin)

    def margin(self, text: str | None) -> float:
        """That of the text's most toxic word; a text without words has that of a word without triples."""
        lowered = (text or "").lower()
        tokens = set(lowered.split())
        if len(tokens) > 3:
            tokens.update("".join(m.split()) for m in _SPACED.findall(lowered))
        new = tokens.difference(self.margins)
        if new:
            self._learn(new)
            if not tokens <= self.margins.keys():
                self._learn(tokens.difference(self.margins))
        return max(map(self.margins.__getitem__, tokens), default=self.offset)


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of a batch each word occurs."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for word in {_NOT_LETTERS.sub("", t) for t in text.lower().split()}:
                counts.setdefault(word[:WIDTH], [0, 0])[toxic] += 1
        rows = [(w, c[1], c[0]) for w, c in counts.items() if len(w) > 2]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "clean"])


def likelihood_ratio(toxic: Column, clean: Column, all_toxic: int, all_clean: int) -> Column:
    """Twice the log-likelihood ratio between a word that depends on the label and one that does not."""
    share, both = all_toxic / (all_toxic + all_clean), toxic + clean
    without = F.lit(all_toxic + all_clean) - both
    cells = [(toxic, both * share), (clean, both * (1 - share)), (all_toxic - toxic, without * share), (all_clean - clean, without * (1 - share))]
    return 2 * sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))


def chance_limit(words: int) -> float:
    """The likelihood ratio that chance alone lets about ``BY_CHANCE`` of so many words reach."""
    return NormalDist().inv_cdf(1 - BY_CHANCE / (2 * max(words, 1))) ** 2


def _margins(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([shared.value.margin(text) for text in batch.column(0).to_pylist()], pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], names=[*batch.schema.names[1:], "margin"])


def _fit(blamed: list[str], typical: list[str]) -> ToxicityModel:
    """Machine that tells the blamed words from the typical ones."""
    alike, landmarks = kernel(blamed, blamed), []
    for i in range(len(blamed)):
        if len(landmarks) < LANDMARKS and not (alike[i, landmarks] > 0.7).any():
            landmarks.append(i)
    landmarks = [blamed[i] for i in landmarks] + typical[:: max(1, len(typical) // LANDMARKS)][:LANDMARKS]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    image = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    features = kernel(blamed + typical, landmarks) @ image
    machine = train_machine(features, np.arange(len(features)) < len(blamed))
    codes, weights = triples(landmarks)
    table = np.zeros(ALPHABET**3)
    np.add.at(table, codes, weights * (image @ machine[:-1])[:, None])
    return ToxicityModel(table, float(machine[-1]))


def sampled_labels(labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", texts_per_class: int = 4000) -> DataFrame:
    """About ``texts_per_class`` ids of each label (0 or 1), chosen by a hash of the id: enough for ``train``.

    So few rows find their texts by a broadcast join, which moves no text."""
    rows = labels.select(id_column, label_column).dropna().distinct()
    sizes = rows.groupBy(label_column).agg(F.count(F.lit(1)).alias("n_of_label"))
    place = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(sizes), label_column).where(place * F.col("n_of_label") < texts_per_class).select(id_column, label_column)


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", texts_per_class: int = 4000) -> ToxicityModel:
    """Learn from about ``texts_per_class`` texts of each label (0 or 1), chosen by a hash of the text."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic")).dropna()
    sizes = rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(sizes), "toxic").where(place * F.col("n") < texts_per_class).select("text", "toxic").dropDuplicates()
    sample = stored(sample, "labelled-texts")
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel(np.zeros(ALPHABET**3), -1.0)
    counts = sample.mapInArrow(_word_labels, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = stored(counts, "word-labels")
    more = ((F.col("toxic") + 0.5) / totals[1]) / ((F.col("clean") + 0.5) / totals[0])
    sure = likelihood_ratio(F.col("toxic"), F.col("clean"), totals[1], totals[0]) >= chance_limit(counts.count())
    blamed = counts.where((more >= 8) & sure).orderBy(F.desc(F.col("toxic") * F.log(more)), "word")
    blamed = blamed.select("word", "toxic").limit(1000).collect()
    blamed, toxic_counts = [r["word"] for r in blamed], [r["toxic"] for r in blamed]
    clean = counts.where((more < 2) & (F.col("clean") > 0))
    typical = clean.orderBy(F.xxhash64("word")).limit(15_000).unionByName(clean.orderBy(F.desc("clean"), "word").limit(3000))
    typical = [r["word"] for r in typical.select("word").distinct().orderBy("word").collect()]
    if not blamed or not typical:
        return ToxicityModel(np.zeros(ALPHABET**3), -1.0)

    spark = labelled.sparkSession.sparkContext
    for last in (False, True):
        model = _fit(blamed, typical)
        if last:
            break
        # The clean words that come closest to the border join the second training,
        # and a word is not to blame if clean texts often have words much like it.
        shared = spark.broadcast(model)
        hard = clean.select("word", F.col("word").alias("name"), "clean", "toxic").mapInArrow(
            lambda batches: _margins(shared, batches), "name string, clean long, toxic long, margin double"
        )
        hard = hard.orderBy(F.desc("margin"), "name").limit(4000).collect()
        alike = kernel([r["name"] for r in hard], blamed) > 0.7
        among = kernel(blamed, blamed) > 0.7
        clean_texts = alike.T @ np.array([r["clean"] for r in hard]) / totals[0]
        toxic_texts = among @ np.array(toxic_counts) / totals[1]
        fair = toxic_texts > 3 * clean_texts
        if fair.any():
            blamed = [word for word, ok in zip(blamed, fair, strict=True) if ok]
        typical = sorted({*typical, *(r["name"] for r in hard)}.difference(blamed))

    shared = labelled.sparkSession.sparkContext.broadcast(model)
    judged = sample.mapInArrow(lambda b: _margins(shared, b), "toxic int, margin double").toPandas().sort_values("margin")
    margins, toxic = judged["margin"].to_numpy(), judged["toxic"].to_numpy()
    # The limit with the fewest errors, halfway between two texts; clean texts weigh by their number.
    errors = np.concatenate([[0], np.cumsum(toxic / totals[1])]) + (totals[0] - np.concatenate([[0], np.cumsum(1 - toxic)])) / totals[0] * 2
    edges = np.concatenate([[margins[0] - 1], (margins[1:] + margins[:-1]) / 2, [margins[-1] + 1]])
    edges[1:-1][margins[1:] == margins[:-1]] = np.nan
    model.limit = float(edges[np.nanargmin(np.where(np.isnan(edges), np.nan, errors))])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, predicted) of every row; the score is 0.5 at the model's limit.  Null is the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, margin double"
    score = 1 / (1 + F.exp(F.lit(-4.0) * (F.col("margin") - model.limit)))
    scored = rows.mapInArrow(lambda batches: _margins(shared, batches), schema).select("id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
