"""Exact duplicates by composable polynomial fingerprints, confirmed on the texts.

A text is fingerprinted in chunks of ``CHUNK_BYTES``.  The fingerprint of a
joined text follows from those of its parts, ``h(xy) = h(x) * B^|y| + h(y)``
modulo a prime, so chunks of a huge document can be hashed anywhere and in any
order.  Two primes give 62 bits.  Rows with equal fingerprints and lengths are
then compared chunk by chunk: for every chunk number the smallest and the
largest chunk of the group must be the same bytes.  Both are partial
aggregates, so a group of any size meets as one row per task and chunk.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored, unused_names
from murmur.llm.wordstream import LOWER, text_bytes

CHUNK_BYTES = 1 << 16
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525007)


def _power_table(base: int, prime: int, n: int) -> np.ndarray:
    """base^(n-1), ..., base, 1 modulo the prime."""
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime), powers])
    return powers[-n:]


_TABLES = [_power_table(b, p, CHUNK_BYTES) for b, p in zip(BASES, PRIMES, strict=True)]


def chunk_fingerprint(chunk: np.ndarray) -> tuple[int, int]:
    """Fingerprint of at most ``CHUNK_BYTES`` bytes.  A byte counts as its value plus one, so zeros show."""
    values = chunk.astype(np.uint64) + np.uint64(1)
    return tuple(int(np.dot(values, t[CHUNK_BYTES - len(chunk) :])) % p for t, p in zip(_TABLES, PRIMES, strict=True))


def joined_fingerprint(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of two neighbouring pieces of a text from their own fingerprints."""
    return tuple(
        (a * pow(b, right_bytes, p) + c) % p for a, c, b, p in zip(left, right, BASES, PRIMES, strict=True)
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        prints, digests = np.zeros((len(batch), 2), dtype=np.int64), []
        for row in range(len(batch)):
            whole, digest = (0, 0), hashlib.sha256()
            for at in range(bounds[row], bounds[row + 1], CHUNK_BYTES):
                chunk = LOWER[data[at : min(at + CHUNK_BYTES, bounds[row + 1])]]
                digest.update(chunk)
                whole = joined_fingerprint(whole, chunk_fingerprint(chunk), len(chunk))
            prints[row] = whole
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(prints[:, 0] << 31 | prints[:, 1]), pa.array(np.diff(bounds)), pa.array(digests)],
            names=["id", "fingerprint", "n_bytes", "text_sha256"],
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        for row, (key, size) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            starts = range(bounds[row], bounds[row + 1], CHUNK_BYTES)
            chunks = [LOWER[data[at : min(at + CHUNK_BYTES, bounds[row + 1])]].tobytes() for at in starts]
            n = len(chunks)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * n, pa.int64()), pa.array([size] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(chunks, pa.binary())],
                names=["fingerprint", "n_bytes", "chunk", "bytes"],
            )


def equal_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when they are the same after lower-casing A-Z.  Null counts
    as the empty text; all empty texts are one group.  The row with the largest
    id stays; a null id is smaller than any other.  Rows that repeat id and text
    count singly in ``group_size`` and come back as often, one of them kept.
    Returns (id, keep_id, group_size, kept, text_sha256, fingerprint, n_bytes)."""
    texts = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = stored(
        texts.mapInArrow(
            _fingerprint_batches, f"id {id_type}, fingerprint long, n_bytes long, text_sha256 string"
        ).withColumn("row", F.monotonically_increasing_id()),
        "fingerprints",
    )
    key = ["fingerprint", "n_bytes"]
    groups = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    shared = prints.join(groups.where("rows > 1 and n_bytes > 0"), key).select("id", *key).distinct()
    members = texts.alias("t").join(shared.alias("s"), F.col("t.id").eqNullSafe(F.col("s.id"))).where(
        F.coalesce(F.octet_length("text"), F.lit(0)) == F.col("n_bytes")
    )
    refuted = (
        members.select("text", *key)
        .mapInArrow(_chunk_batches, "fingerprint long, n_bytes long, chunk int, bytes binary")
        .groupBy(*key, "chunk")
        .agg((F.min("bytes") != F.max("bytes")).alias("differs"))
        .where("differs")
        .select(*key, F.lit(True).alias("refuted"))
        .distinct()
    )
    # Unequal texts under one fingerprint are told apart by their digests.
    told = prints.join(refuted, key, "left").withColumn("apart", F.when(F.col("refuted"), F.col("text_sha256")).otherwise(""))
    key = [*key, "apart"]
    best = told.groupBy(*key).agg(
        F.max(F.struct(F.col("id"), F.col("row"))).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return told.join(best, key).select(
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "fingerprint",
        "n_bytes",
    )


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    key, = unused_names(docs, "row_key")
    kept = equal_text_groups(docs, id_column, text_column).where("kept")
    named = lambda digest, row_id: F.concat_ws(":", digest, row_id.cast("string"))
    plain = F.translate(F.coalesce(F.col(text_column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    marked = docs.withColumn(key, named(F.sha2(plain, 256), F.col(id_column)))
    kept = kept.select(named(F.col("text_sha256"), F.col("id")).alias(key))
    # Rows that repeat id and text share their key, and one of them stays.
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
