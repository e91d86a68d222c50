"""Token ids as Parquet list columns that can be read in part.

Each document is one row: its id, its number of ids, where they begin among all
ids of its shard, and the list itself.  Shards are ranges of ids in ascending
order.  Ids are dictionary-encoded and bit-packed (delta-encoded where a
dictionary would not pay), in row groups and pages of set sizes with a page
index, so a reader of a few documents or of the metadata fetches only those
pages.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm.piece_cache import ColumnPieceCache
from murmur.llm.wordstream import row_slices, text_bytes

BYTES_PER_CALL = 4 << 20


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encoder for the JSON text of a byte-level BPE tokenizer; the text of a special token gives that token.

    Kept between the tasks of a worker, with the words it has seen."""
    return ColumnPieceCache(Tokenizer.from_str(definition), "Ġ").encode_column


def _encoding(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The tasks fill the cores already; threads of the library would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, first = byte_level_encoder(definition), 0
        for batch in batches:
            for at, past in row_slices(text_bytes(batch.column(1))[1], BYTES_PER_CALL):
                rows = batch.slice(at, past - at)
                ids, bounds = encoder(rows.column(1))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds.astype(np.int64) + np.arange(len(bounds))
                sizes = np.diff(bounds)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), pa.array(first + bounds[:-1]), lists],
                    names=["id", "n_tokens", "first", "tokens"],
                )
                first += int(bounds[-1])

    return encode


def write_token_lists(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every text, append ``end_id`` and write the lists in ascending id order.

    Null is the empty text, which gives the end id alone.  Null ids come first;
    rows of one id are ordered by a hash of their text.  An id with very many
    rows may span shards."""
    order = ["id", "tie"]
    (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "text")
        .mapInArrow(
            _encoding(Path(tokenizer_file).read_text(encoding="utf-8"), end_id),
            f"id {docs.schema[id_column].dataType.simpleString()}, n_tokens long, first long, tokens array<int>",
        )
        .withColumn("shard", F.spark_partition_id())
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("compression", "zstd")
        .parquet(path)
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(0)
        bounds, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
        sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["id", "first", "shard", "n_tokens", "ids_crc32"],
        )


def read_token_lists(spark: SparkSession, path: str) -> DataFrame:
    """The rows as written: (id, n_tokens, first, tokens, shard)."""
    return spark.read.parquet(path)


def shard_offsets(lists: DataFrame) -> DataFrame:
    """Ids in all shards before each shard; one row per shard."""
    totals = lists.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))


def token_list_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: (id, start, n_tokens, ids_crc32), counted from the stored lists.

    ``start`` counts the ids of all documents before it."""
    lists = read_token_lists(spark, path)
    sums = lists.select("tokens", "id", "first", "shard").mapInArrow(
        _checksums,
        f"id {lists.schema['id'].dataType.simpleString()}, first long, shard int, n_tokens long, ids_crc32 long",
    )
    return sums.join(F.broadcast(shard_offsets(lists)), "shard").select(
        "id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
