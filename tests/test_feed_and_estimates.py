"""Feed decoding against a plain-Python decoder, merge laws, sketch bounds,
and checks of the learned jobs (held-out accuracy, brute-force forecasts)."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from murmur.plans import approx, inputs, models, sentiment, trends
from murmur.sources.tables import read_table


def py_json(v):
    try:
        o = json.loads(v)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63


def first_arrivals(rows):
    best = {}
    for value, received in rows:
        o = py_json(value)
        if o is None or not isinstance(o.get("text"), str) or "text" not in o or not is_int(o.get("id")):
            continue
        key = (received, value)
        if o["id"] not in best or key < best[o["id"]][0]:
            best[o["id"]] = (key, o)
    return best


def hashtag_rows(spark, base):
    out = []
    for p in inputs.current_posts(spark, base).collect():
        if p["text"] is None:
            continue
        for t in re.split(r"[ \r\n]", p["text"]):
            if t.startswith("#") and len(t) >= 2:
                out.append((t.lower(), p["user_id"], p["created_at"]))
    return out


def test_tag_reach_approx_bounds(spark, small_dir):
    rows = hashtag_rows(spark, small_dir)
    users = defaultdict(set)
    mentions = Counter()
    for tag, user, _ in rows:
        users[tag].add(user)
        mentions[tag] += 1
    got = approx.tag_reach_approx(spark, small_dir).collect()
    assert len(got) == len(mentions)
    for r in got:
        assert r["mentions"] == mentions[r["tag"]]
        exact = len({u for u in users[r["tag"]] if u is not None})
        assert abs(r["users_est"] - exact) <= 0.05 * exact


def test_heavy_hitter_bounds(spark, small_dir):
    rows = hashtag_rows(spark, small_dir)
    counts = Counter(t for t, _, _ in rows)
    total = sum(counts.values())
    got = {r["tag"]: r["mentions_est"] for r in approx.heavy_hitter_tags_approx(spark, small_dir).collect()}
    for tag, n in counts.items():
        if n >= 0.001 * total:
            assert tag in got
        if n < 0.0005 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.0005 * total


def test_sentiment_quantiles_are_ranks(spark, small_dir):
    lines = sentiment.english_topic_lines(spark, small_dir).select("topic", "compound").collect()
    per = defaultdict(list)
    for r in lines:
        per[r["topic"]].append(r["compound"])
    for r in approx.sentiment_quantiles_approx(spark, small_dir).collect():
        values = sorted(per[r["topic"]])
        assert r["lines"] == len(values)
        for p, q in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(i - p * len(values)) for i in positions) <= 0.01 * len(values) + 1


def test_daily_distinct_users_bounds(spark, small_dir):
    per = defaultdict(set)
    posts_per = Counter()
    for p in inputs.current_posts(spark, small_dir).collect():
        if p["created_at"] is None:
            continue
        day = p["created_at"].date()
        posts_per[day] += 1
        if p["user_id"] is not None:
            per[day].add(p["user_id"])
    for r in approx.daily_distinct_users_approx(spark, small_dir).collect():
        assert r["posts"] == posts_per[r["day"]]
        assert abs(r["users_est"] - len(per[r["day"]])) <= 0.02 * len(per[r["day"]])


def test_classifier_beats_majority_where_words_tell_topics(spark):
    # Made-up lines: a third of each line's words belong to its topic, the rest to none.
    rng = random.Random(3)
    lines = []
    for post_id in range(900):
        topic = rng.choice(["Hoops", "Hoops", "Footy", "Sounds"])
        lines.append((post_id, topic, rng.choices([f"{topic}{i}" for i in range(40)], k=2) + rng.choices([f"w{i}" for i in range(200)], k=4)))
    lines = spark.createDataFrame(lines, "post_id long, topic string, words array<string>")
    found = models.predict_topics(models.fit_topics(lines.where("post_id >= 300")), lines.where("post_id < 300")).collect()
    share = sum(r["topic"] == "Hoops" for r in found) / len(found)
    assert sum(r["predicted"] == r["topic"] for r in found) / len(found) > share + 0.2


def test_classifier_is_no_worse_than_majority_where_they_do_not(spark, small_dir):
    # The words of the stored posts are independent of the topic once dictionary terms are left out.
    row = models.topic_classifier_accuracy(spark, small_dir).first()
    assert row["lines"] > 100
    assert row["accuracy"] >= row["baseline"] - 0.01


def test_classifier_predicts_unmatched_lines(spark, small_dir):
    out = models.topic_text_classifier(spark, small_dir)
    topics = {t for _, t, _ in inputs.topic_dictionary(spark, small_dir).topics}
    rows = out.collect()
    assert rows and all(r["topic"] in topics and 0 < r["probability"] <= 1 for r in rows)


def test_forecast_matches_brute_force(spark, small_dir):
    hist = [tuple(r) for r in trends.hashtag_count_history(spark, small_dir).collect()]
    last = max(h for _, h, _, _ in hist)
    day0 = dt.datetime(last.year, last.month, last.day)
    sums, counts = defaultdict(float), Counter()
    for tag, hour, n, _ in hist:
        if hour >= day0 - dt.timedelta(days=6):
            sums[(tag, hour.hour)] += n
            counts[(tag, hour.hour)] += 1
    want = {(tag, day0 + dt.timedelta(days=1, hours=h)): sums[(tag, h)] / counts[(tag, h)] for tag, h in counts}
    got = {(r["tag"], r["hour"]): r["forecast"] for r in models.mention_volume_forecast(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_lexicon_expansion_matches_brute_force(spark, small_dir):
    lex = {r["token"]: r["valence"] for r in read_table(spark, small_dir, "lexicon").collect()}
    mods = {r["token"] for r in read_table(spark, small_dir, "modifiers").collect()}
    words_of = sentiment.words
    lines = inputs.lines_of(inputs.english_posts(spark, small_dir)).select(
        F.array_distinct(words_of(sentiment.clean_text(F.col("line")))).alias("ws")
    ).collect()
    acc = defaultdict(list)
    for r in lines:
        known = [lex[w] for w in r["ws"] if w in lex]
        if not known:
            continue
        score = sum(known) / len(known)
        for w in r["ws"]:
            if w not in lex and w not in mods:
                acc[w].append(score)
    want = {w: sum(v) / len(v) for w, v in acc.items() if len(v) >= 20}
    got = {r["word"]: r["valence_est"] for r in models.lexicon_expansion(spark, small_dir).collect()}
    assert got.keys() == want.keys() and got
    for w, v in want.items():
        assert got[w] == pytest.approx(v)


def test_clusters_cover_posts(spark, tiny_dir):
    out = models.post_topic_clusters(spark, tiny_dir, k=4)
    rows = out.collect()
    assert len(rows) == len({r["post_id"] for r in rows}) > 0
    assert {r["cluster"] for r in rows} <= set(range(4))


def test_models_pick_the_current_posts_once(spark, tiny_dir):
    for model in (models.topic_text_classifier, models.post_topic_clusters):
        assert not [f for f in model(spark, tiny_dir).inputFiles() if "statuses" in f]


def test_sketches_of_rare_hashtags_are_small(spark, tiny_dir):
    plan = approx.tag_reach_approx(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
