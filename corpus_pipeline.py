"""From raw documents to token ids: the corpus operators in the order of a training-data run.

``STAGES`` lists the steps; each takes (spark, docs, base_dir) and returns a
DataFrame.  All but the last return the columns of ``docs``.  ``run`` writes
each step's result to the shared checkpoint folder and starts the next from
there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import exact, mixing, near, outliers, sentence_pieces
from murmur.llm.tables import documents, stored, unused_names


def keep_regular(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or stand out from their language and source."""
    return outliers.drop_outliers(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_equal_texts(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return near.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw documents, some repeatedly and some not at all, so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text as ``token_ids``, and as ``round_trip`` whether they decode to that text.

    Where ``docs`` has such a column, the new one gets a number behind its name."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids, check = unused_names(docs, "token_ids", "round_trip")
    return sentence_pieces.encode_pieces(docs, model, ids_column=ids, check_column=check)


STAGES = [
    ("quality rules", keep_regular),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_version),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
