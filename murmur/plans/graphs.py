"""Graph jobs: central hashtags and accounts, repost groups, threads, cascades,
and topic labels spread over the hashtag co-occurrence graph."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import hashtags, mention_handles
from murmur.operators.graph import chain_roots, connected_components, pagerank
from murmur.plans.inputs import current_posts, topic_dictionary
from murmur.plans.trends import tag_cooccurrence_pairs

DAMPING = 0.85


def tag_graph_pagerank(spark: SparkSession, base_dir: str, damping: float = DAMPING) -> DataFrame:
    """PageRank of hashtags on the undirected co-occurrence graph."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    nodes = posts.select(F.explode(hashtags(F.col("text"))).alias("node")).distinct()
    pairs = tag_cooccurrence_pairs(spark, base_dir)
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("posts").alias("w")).unionByName(
        pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), F.col("posts").alias("w"))
    )
    ranks = pagerank(nodes, edges, damping=damping)
    return ranks.select(F.col("node").alias("tag"), "rank")


def mention_graph_pagerank(spark: SparkSession, base_dir: str, damping: float = DAMPING) -> DataFrame:
    """PageRank of handles on the directed author -> mentioned-handle graph."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    mentions = posts.select(
        F.lower("screen_name").alias("src"), F.explode(mention_handles(F.col("text"))).alias("dst")
    ).where(F.col("src") != F.col("dst"))
    edges = mentions.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    ranks = pagerank(nodes, edges, damping=damping)
    return ranks.select(F.col("node").alias("handle"), "rank")


def retweet_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of accounts linked by reposts, with their sizes."""
    posts = current_posts(spark, base_dir)
    authors = posts.select(F.col("post_id").alias("retweet_of"), F.col("user_id").alias("b"))
    edges = (
        posts.where(F.col("retweet_of").isNotNull())
        .select("retweet_of", F.col("user_id").alias("a"))
        .join(authors, "retweet_of")
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select("a", "b")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")


def _parent_links(posts: DataFrame, pointer: str) -> DataFrame:
    ids = posts.select(F.col("post_id").alias("parent"))
    links = posts.where(F.col(pointer).isNotNull()).select(F.col("post_id").alias("node"), F.col(pointer).alias("parent"))
    return links.join(ids, "parent", "left_semi")


def reply_thread_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per root post with replies: thread size (root included) and depth."""
    roots = chain_roots(_parent_links(current_posts(spark, base_dir), "reply_to"))
    out = roots.groupBy(F.col("root").alias("root_id")).agg(
        (F.count(F.lit(1)) + 1).cast("bigint").alias("posts"), F.max("dist").cast("int").alias("depth")
    )
    return out


def retweet_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per original with reposts: reposts reached through repost chains, longest chain."""
    roots = chain_roots(_parent_links(current_posts(spark, base_dir), "retweet_of"))
    return roots.groupBy(F.col("root").alias("root_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reposts"), F.max("dist").cast("int").alias("depth")
    )


def topic_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic labels for hashtags: dictionary matches first, then rounds of
    weighted votes from labelled co-occurring hashtags.

    A hashtag containing a dictionary term takes that term's topic (round 0).
    In each later round every unlabelled hashtag with labelled neighbours
    takes the topic with the largest total co-occurrence weight among them
    (ties to the earlier topic in dictionary order).  Labels never change once
    set, so the rounds stop when no hashtag gains a label.
    Columns: tag, topic, round, support (the winning weight; null in round 0)."""
    from murmur.operators.graph import _cut

    dictionary = topic_dictionary(spark, base_dir)
    order = {topic: i for i, (_, topic, _) in enumerate(dictionary.topics)}
    rank_of = F.create_map(*[x for t, i in order.items() for x in (F.lit(t), F.lit(i))]) if order else None
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    tags = posts.select(F.explode(hashtags(F.col("text"))).alias("tag")).distinct()
    seeded = tags.select("tag", dictionary.topic_of(F.col("tag")).alias("topic"))
    labels = _cut(
        seeded.where(F.col("topic").isNotNull()).select(
            "tag", "topic", F.lit(0).alias("round"), F.lit(None).cast("bigint").alias("support")
        )
    )
    pairs = tag_cooccurrence_pairs(spark, base_dir)
    edges = _cut(
        pairs.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("nbr"), F.col("posts").alias("w")).unionByName(
            pairs.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("nbr"), F.col("posts").alias("w"))
        )
    )
    for r in itertools.count(1):
        votes = (
            edges.join(labels.select(F.col("tag").alias("nbr"), "topic"), "nbr")
            .join(labels.select("tag"), "tag", "left_anti")
            .groupBy("tag", "topic")
            .agg(F.sum("w").alias("support"))
        )
        best = votes.groupBy("tag").agg(
            F.max(F.struct("support", (-F.element_at(rank_of, F.col("topic"))).alias("pref"), "topic")).alias("b")
        )
        new = best.select("tag", F.col("b.topic").alias("topic"), F.lit(r).alias("round"), F.col("b.support").alias("support"))
        new = _cut(new)
        if new.count() == 0:
            break
        labels = _cut(labels.unionByName(new))
    return labels
