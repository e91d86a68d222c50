"""Learned extensions of the dictionary and lexicon jobs.

* ``topic_text_classifier`` - multinomial logistic regression on the hashed
  words of lines the dictionary labels, predicting a topic for lines that
  match no term.  (A line's label is its first matching topic, and many
  lines carry terms of several topics; a discriminative model learns that
  order, where naive Bayes does not.)
* ``post_topic_clusters`` - k-means over TF-IDF word weights of cleaned posts.
* ``mention_volume_forecast`` - next-day hourly watchlist mentions from the
  same hour of the previous days.
* ``lexicon_expansion`` - valences for frequent unknown words from the scored
  words they appear with.

Training uses Spark MLlib estimators on DataFrames; model state is bounded by
the parameters (classes x hashed features, k centres), not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import clean_text, words
from murmur.plans.inputs import current_posts, english_posts, lines_of, topic_dictionary
from murmur.plans.trends import hashtag_count_history
from murmur.session import scratch_root
from murmur.sources.tables import read_table

HASHED_FEATURES = 1 << 14
HELD_OUT_SHARE = 0.2
SEED = 7
# Strengths of regularisation to choose from.  The strongest leaves little but the
# share of each topic, which is right where the words tell nothing about it.
REGULARISATION = (0.01, 1.0)


def _labelled_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """English lines with their dictionary topic (null when none) and their
    words outside dictionary terms.

    The lines to predict have no term, so the model must neither learn from
    terms nor be measured on them."""
    lines = lines_of(english_posts(spark, base_dir))
    dictionary = topic_dictionary(spark, base_dir)
    return dictionary.with_topic(lines, "line").select(
        "post_id", "line_no", "topic", words(clean_text(dictionary.without_terms(F.col("line")))).alias("words")
    ).where(F.size("words") > 0)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written once, for models that read their rows many times.

    Otherwise every pass would pick the current posts anew, which shuffles whole posts."""
    path = scratch_root(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _held_out(df: DataFrame) -> DataFrame:
    # Deterministic split by post id, so a post's lines stay on one side.
    return df.withColumn("held_out", F.pmod(F.xxhash64("post_id"), F.lit(1000)) < int(HELD_OUT_SHARE * 1000))


def fit_topic_classifier(spark: SparkSession, base_dir: str):
    """Fit on the training share of labelled lines.  Returns the fitted
    pipeline, the labelled lines (with ``held_out``) and the unlabelled lines."""
    lines = _stored(_held_out(_labelled_lines(spark, base_dir)), "topic-lines")
    labelled = lines.where(F.col("topic").isNotNull())
    model = fit_topics(labelled.where(~F.col("held_out")))
    return model, labelled, lines.where(F.col("topic").isNull())


def fit_topics(labelled: DataFrame) -> PipelineModel:
    """Fit topics to (post_id, words, topic), with the regularisation that does best on a fifth of the posts."""

    def fitted(rows: DataFrame, strength: float) -> PipelineModel:
        stages = [
            StringIndexer(inputCol="topic", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
            HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_FEATURES),
            LogisticRegression(family="multinomial", regParam=strength, elasticNetParam=0.0, maxIter=30),
        ]
        return Pipeline(stages=stages).fit(rows)

    rows = labelled.withColumn("tried", F.pmod(F.xxhash64("post_id", F.lit(SEED)), F.lit(5)) == 0).persist()
    try:
        trial, rest = rows.where("tried"), rows.where("not tried")
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        score = lambda strength: fitted(rest, strength).transform(trial).agg(right).first()[0] or 0.0
        return fitted(rows, max(REGULARISATION, key=score))
    finally:
        rows.unpersist()


def predict_topics(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the likeliest topic of its ``words`` as ``predicted``, and its probability."""
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    scored = model.transform(df)
    return scored.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1)).withColumn(
        "probability", F.array_max(vector_to_array(F.col("probability")))
    )


def topic_classifier_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier beside the majority-topic baseline."""
    model, labelled, _ = fit_topic_classifier(spark, base_dir)
    test = predict_topics(model, labelled.where(F.col("held_out")))
    majority = labelled.where(~F.col("held_out")).groupBy("topic").count().orderBy(F.desc("count"), "topic").first()["topic"]
    return test.agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg((F.col("predicted") == F.col("topic")).cast("double")).alias("accuracy"),
        F.avg((F.col("topic") == F.lit(majority)).cast("double")).alias("baseline"),
    )


def topic_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted topic and its probability for every English line with no term."""
    model, _, unlabelled = fit_topic_classifier(spark, base_dir)
    out = predict_topics(model, unlabelled)
    return out.select("post_id", "line_no", F.col("predicted").alias("topic"), "probability")


def post_topic_clusters(spark: SparkSession, base_dir: str, k: int = 8, features: int = 1 << 14) -> DataFrame:
    """Cluster of each post with cleaned words, by k-means on unit TF-IDF vectors."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    docs = posts.select("post_id", words(clean_text(F.col("text"))).alias("words")).where(F.size("words") > 0)
    docs = _stored(docs, "post-words")
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(k=k, seed=SEED, maxIter=30, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(docs)
    return model.transform(docs).select("post_id", F.col("cluster").cast("int").alias("cluster"))


def mention_volume_forecast(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Forecast of each watch tag's mentions for every hour of the day after
    the history ends: the mean of the same hour over the last ``days`` days."""
    hist = hashtag_count_history(spark, base_dir)
    last = hist.select(F.max("hour")).scalar()
    day_start = F.timestamp_seconds(F.unix_seconds(last) - F.pmod(F.unix_seconds(last), F.lit(86400)))
    recent = hist.where(F.col("hour") >= day_start - F.make_dt_interval(F.lit(days - 1)))
    hour_of_day = (F.pmod(F.unix_seconds("hour"), F.lit(86400)) / 3600).cast("int")
    per = recent.groupBy("tag", hour_of_day.alias("h")).agg(
        F.avg("mentions").alias("forecast"), F.count(F.lit(1)).cast("int").alias("basis_days")
    )
    target = day_start + F.make_dt_interval(F.lit(1)) + F.make_dt_interval(F.lit(0), F.col("h"))
    return per.select("tag", target.alias("hour"), "forecast", "basis_days")


def lexicon_expansion(spark: SparkSession, base_dir: str, min_lines: int = 20) -> DataFrame:
    """Estimated valence of frequent words missing from the lexicon.

    Each English line with lexicon words gets the mean valence of its
    distinct lexicon words; an unknown word (neither a lexicon nor a modifier
    word) seen in at least ``min_lines`` such lines gets the mean of their
    scores.  The lexicon is joined with the words, so it may have any size."""
    lexicon, modifiers = (read_table(spark, base_dir, name) for name in ("lexicon", "modifiers"))
    known = lexicon.groupBy("token").agg(F.max("valence").alias("valence"))
    known = known.join(modifiers.select("token").distinct(), "token", "full").select(F.col("token").alias("word"), "valence", F.lit(True).alias("known"))
    lines = lines_of(english_posts(spark, base_dir))
    distinct_words = F.explode(F.array_distinct(words(clean_text(F.col("line"))))).alias("word")
    of_line = lines.select("post_id", "line_no", distinct_words).join(known, "word", "left").groupBy("post_id", "line_no").agg(
        F.avg("valence").alias("score"), F.collect_list(F.when(F.col("known").isNull(), F.col("word"))).alias("unknown")
    )
    unknown = of_line.where(F.col("score").isNotNull()).select("score", F.explode("unknown").alias("word"))
    out = unknown.groupBy("word").agg(F.count(F.lit(1)).alias("lines"), F.avg("score").alias("valence_est"))
    return out.where(F.col("lines") >= min_lines)
