"""Quality verdicts, mixing, languages, toxicity and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from murmur.llm import backoff_lm, language, mixing, outliers, toxicity
from murmur.llm.backoff_lm import backoff_arcs, traverse
from tests.llm.conftest import odd_rows, words


def test_text_statistics(odd_docs, no_docs):
    got = outliers.judge_quality(odd_docs).collect()
    want = Counter()
    for doc_id, text, *_ in odd_rows():
        text = text or ""
        tokens = [w for w in __import__("re").findall(r"[^\x20\x09-\x0D]+", text)]
        runs = Counter(zip(tokens, tokens[1:], tokens[2:]))
        covered = {i + k for i, r in enumerate(zip(tokens, tokens[1:], tokens[2:])) if runs[r] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        want[
            doc_id, len(tokens), sum(map(len, tokens)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered), len(tokens) < 50 or 100 * len(covered) > 50 * len(tokens),
        ] += 1
    assert want == Counter(
        (r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got
    )
    assert not any(r.kept and r.base_failed for r in got)
    assert outliers.judge_quality(no_docs).count() == 0


def test_outliers_are_rejected(spark):
    rng = random.Random(3)
    speak = lambda: [rng.choice("thing other make right there where every small large world".split()) + rng.choice("abcdef") for _ in range(120)]
    rows = [(i, " ".join(speak())) for i in range(150)] + [(i, "### ".join(speak())) for i in range(150, 165)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = {r.id for r in outliers.judge_quality(docs).where("kept").collect()}
    assert len(kept & set(range(150))) >= 148 and not kept & set(range(150, 165))


def test_small_sources_and_languages_are_judged(spark):
    rng = random.Random(3)
    speak = lambda: [rng.choice("thing other make right there where every small large world".split()) + rng.choice("abcdef") for _ in range(120)]
    groups = [("en", "web", 150, ""), ("en", "notes", 20, ""), ("en", "notes", 3, "### "), ("xx", "web", 5, ""), (None, None, 2, "### ")]
    rows = [(" ".join(speak()) if not junk else junk.join(speak()), lang, source, junk) for lang, source, n, junk in groups for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, junk string")
    kept = {r.id for r in outliers.judge_quality(docs).where("kept").collect()}
    assert not kept & {i for i, r in enumerate(rows) if r[3]} and len(kept) >= 172


def test_mix_meets_targets(odd_docs, no_docs):
    drawn = mixing.draw_mix(odd_docs).collect()
    sizes, taken, targets, largest = Counter(), Counter(), {}, Counter()
    for r in drawn:
        largest[r.source] = max(largest[r.source], r["size"])
        assert len(r.draws) <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.draws)
        targets[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        open_size = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: open_size * weights[s] / sum(weights[o] for o in order if o not in full) for s in order if s not in full}
        above = {s for s, t in share.items() if t > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for s in order:
        assert math.isclose(targets[s], share.get(s, 3 * sizes[s]), rel_tol=1e-9)
        # A document larger than what is missing is taken or left, whichever comes nearer.
        missed, closest = abs(taken[s] - targets[s]), 0.05 * targets[s] + 60
        assert missed <= (largest[s] / 2 if largest[s] > targets[s] else closest)
    again = mixing.draw_mix(odd_docs).collect()
    key = lambda r: (str(r.id), r.place, str(r.draws))
    assert sorted(map(key, drawn)) == sorted(map(key, again))
    mix = mixing.mixed_documents(odd_docs)
    assert mix.columns == odd_docs.columns and mix.count() == sum(len(r.draws) for r in drawn)
    assert mixing.draw_mix(no_docs).count() == 0


def test_mix_passes_by_a_document_that_does_not_fit(spark):
    sizes = [(s, n) for s in "ab" for n in [40_000] + [20] * 3000]
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    for seed in (1, 2, 3):
        drawn = mixing.draw_mix(docs, seed=seed).groupBy("source", "target").agg(F.sum(F.col("size") * F.size("draws")).alias("taken"))
        assert all(abs(r.taken - r.target) <= 20 for r in drawn.collect())


def test_languages_on_unseen_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    parts = {"aa": ["ta", "ko", "mi", "ru"], "bb": ["sche", "gen", "ver", "licht"], "cc": ["eau", "oui", "que", "elle"]}
    speak = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(30))
    rows = [(i, speak(lang), lang) for i in range(60) for lang in parts]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(i, speak(lang), lang) for i, lang in enumerate(list(parts) * 10)], "doc_id long, text string, lang string")
    found = language.predict_language(test, model).withColumnRenamed("id", "doc_id").join(test, "doc_id").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    assert language.predict_language(odd_docs, language.train(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_toxicity_tolerates_gaps(spark, odd_docs, no_docs):
    """The insults are made up for the test."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(3, 8))) for _ in range(500)]
    speak = lambda *more: " ".join(rng.sample(plain, 25) + list(more))
    rows = [(speak(rng.choice(["zwockel", "quarmixy"])) if i % 2 else speak(), i % 2) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [speak(w) for w in ("zwockel", "Zwock-el!", "z w o c k e l", "zwocxkel", "quarmixys")] + [speak() for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert [found[i] for i in range(5)] == [1] * 5 and sum(found[i] for i in range(5, 25)) <= 1
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scores)


def test_language_model_scores(odd_docs, no_docs):
    rows = odd_rows()
    tokens = [[*words(r[1]), None] for r in rows]
    counts = Counter(t for ts in tokens for t in ts)
    room = sum(counts.values()) + 0.1 * (len(counts) + 1)
    base = sorted(round(sum(math.log10((counts[t] + 0.1) / room) for t in ts), 6) for ts in tokens)
    got = backoff_lm.score_texts(odd_docs, odd_docs).collect()
    assert np.allclose(sorted(r.base_score for r in got), base, atol=1e-5)
    assert all(r.n_known == r.n_tokens and r.train_tokens == sum(counts.values()) for r in got)
    untrained = backoff_lm.score_texts(odd_docs, no_docs).collect()
    assert all(r.n_known == 0 and r.score <= 0 for r in untrained)


def test_insults_of_a_small_language_are_learnt(spark):
    """The insults are made up for the test."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(3, 8))) for _ in range(500)]
    speak = lambda *more: " ".join(rng.sample(plain, 25) + list(more))
    rows = [(speak("zwockel"), 1) for _ in range(400)] + [(speak("hyvänjyx"), 1) for _ in range(9)] + [(speak(), 0) for _ in range(1200)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.margin(speak("hyvänjyx")) > model.limit and model.margin(speak("zwockel")) > model.limit
    assert sum(model.margin(speak()) > model.limit for _ in range(50)) <= 2


def test_every_word_run_counts(spark, monkeypatch):
    """Runs of words too rare for any share of the corpus still shape the scores, whatever the size of chunks and parts."""
    monkeypatch.setattr(backoff_lm, "PART_TOKENS", 5000)
    filler = " ".join(f"w{i}" for i in range(500))
    rows = [(i, filler) for i in range(60)] + [(60, "rare pair met"), (61, "rare pair met"), (62, "pair rare met")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for training in (docs, F.col("doc_id") >= 0):
        got = {r.id: r for r in backoff_lm.score_texts(docs, training).collect()}
        assert len(got) == 63 and math.isclose(got[60].base_score, got[62].base_score)
        assert got[60].score > got[62].score + 0.1 > got[62].base_score


def test_automaton_is_a_distribution():
    """After any history, the chances of all words add up to one."""
    rng = np.random.default_rng(1)
    texts = [[*rng.integers(1, 4, rng.integers(0, 9)).tolist(), 0] for _ in range(40)]
    counts = Counter(tuple(t[i : i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    room = sum(map(len, texts)) + backoff_lm.ADDED * 5
    for history in ([], [1], [2], [1, 2], [3, 3], [9], [9, 1], [1, 9], [1, 2, 3]):
        total = 0.0
        for word in (0, 1, 2, 3, 9):  # 9 stands for all unseen words
            run = [*history, word]
            runs = [
                (np.array([counts[tuple(run[i : i + n])] for i in range(len(run) - n + 1)], dtype=float), np.arange(n - 1, len(run)))
                for n in (1, 2, 3)
            ]
            arcs, failures = backoff_arcs(runs, len(run), room)
            before = traverse(arcs[:, :-1], failures[:, :-1], [len(history)])[0]
            total += 10 ** (traverse(arcs, failures, [len(run)])[0] - before)
        assert math.isclose(total, 1, rel_tol=1e-9)


def test_scores_follow_the_automaton(spark, monkeypatch):
    """Scores equal those of the recursive definition, for texts inside and outside the training rows."""
    monkeypatch.setattr(backoff_lm, "PART_TOKENS", 300)
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefgh", weights=[9, 7, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 40))) for _ in range(120)]
    rows = [*enumerate([*texts, None, "", "A b\tC", "new words only"])]
    learnt = [[*words(t), None] for i, t in rows if i % 4]
    runs = Counter(tuple(t[i : i + n]) for t in learnt for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(map(len, learnt))
    room = total + 0.1 * (sum(len(r) == 1 for r in runs) + 1)

    def chance(history: tuple, word: str | None) -> float:
        if not history:
            return (runs[word,] + 0.1) / room
        worth = backoff_lm.PRIOR[len(history) - 1]
        return (runs[*history, word] + worth * chance(history[1:], word)) / (runs[history] + worth)

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: r.score for r in backoff_lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        tokens = [*words(text), None]
        want = sum(math.log10(chance(tuple(tokens[max(0, k - 2) : k]), t)) for k, t in enumerate(tokens))
        assert math.isclose(got[i], want, rel_tol=1e-9), (i, text)
