"""The corpus operators applied to a whole ``documents`` table, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import (
    backoff_lm,
    contamination,
    exact,
    filter_audit,
    language,
    mixing,
    near,
    outliers,
    repeats,
    search,
    sentence_pieces,
    token_lists,
    toxicity,
)
from murmur.llm.tables import documents, in_fold
from murmur.session import scratch_root


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts: (doc_id, keep_id, group_size, kept, text_sha256)."""
    groups = exact.equal_text_groups(documents(spark, base_dir))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    drawn = mixing.draw_mix(documents(spark, base_dir))
    taken = F.col("size") * F.size("draws")
    return drawn.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "draws"
    )


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents to Parquet token lists, and describe each from the files."""
    path = scratch_root(spark, "token-lists")
    token_lists.write_token_lists(documents(spark, base_dir), path, _tokenizer_file("byte_bpe_50k.json"))
    return token_lists.token_list_digest(spark, path).withColumnRenamed("id", "doc_id")


def sentence_piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with the SentencePiece model.

    Returns (doc_id, n_tokens, ids_hash, n_chars, round_trip), the last telling
    whether the decoded text equals the document's."""
    model = _tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, model), model)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.xxhash64("token_ids").alias("ids_hash"),
        F.length("decoded").cast("long").alias("n_chars"),
        (F.col("decoded") == F.col("text")).alias("round_trip"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of every document and whether it is kept beside its language and source."""
    judged = outliers.judge_quality(documents(spark, base_dir)).withColumnRenamed("id", "doc_id")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = documents(spark, base_dir)
    model = language.train(docs.where(~in_fold("doc_id", 5)))
    found = language.predict_language(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", in_fold("doc_id", 5).alias("held_out"), "lang_pred", "score")


def near_equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-equal texts and its number of links in it."""
    return near.near_duplicate_groups(documents(spark, base_dir)).select(F.col("id").alias("doc_id"), "class_id", "n_links")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur elsewhere are removed."""
    cut = repeats.remove_repeats(documents(spark, base_dir)).withColumnRenamed("id", "doc_id")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic").where(~in_fold("doc_id", 5))
    sample = toxicity.sampled_labels(labels)
    model = toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    found = toxicity.score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", in_fold("doc_id", 5).alias("held_out"), "score", "predicted")


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = documents(spark, base_dir)
    scored = backoff_lm.score_texts(docs, ~in_fold("doc_id", 10)).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", in_fold("doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies in passages of ``benchmark`` items, and a digest of these items' ids."""
    found = contamination.find_contamination(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that rank highest for the text of every ``benchmark`` item."""
    found = search.search_documents(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def filter_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes per language, in every order of the filters."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    failures = filter_audit.count_failures(documents(spark, base_dir), labels)
    return filter_audit.audit_orders(failures, filter_audit.FILTERS, ("good", "toxic"))
