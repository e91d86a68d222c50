"""Texts that share most of their five-word runs, through a forest of MinHash tries.

A text's signature is cut into ``TREES`` labels of ``DEPTH`` minimum hashes.
Each tree holds its labels in sorted order, so texts under one prefix stand
together; prefixes are shortened from full length until a pair at the wanted
similarity meets in some tree with the wanted recall.  Texts that meet are
joined to candidate groups, and inside a group the Jaccard similarity of the
whole shingle sets is computed exactly.  Large groups are compared block
against block, so no task holds more than two blocks.  Equal texts are compared
once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored, unused_names
from murmur.llm.wordstream import mix, row_slices, text_bytes, window_hashes, word_hashes
from murmur.operators.graph import connected_components

SHINGLE_WORDS = 5
TREES = 16
DEPTH = 5
VALUE_BITS = 12
BLOCK_SHINGLES = 1 << 18

_MULTIPLIERS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix under which a pair at ``similarity`` shares a trie node in some tree with chance ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One label per row and tree: ``DEPTH`` minimum hashes of the row's shingles, first in the highest bits."""
    filled = bounds[:-1] < bounds[1:]
    labels = np.zeros((len(filled), TREES), dtype=np.uint64)
    if filled.any():
        starts = bounds[:-1][filled]
        for k, multiplier in enumerate(_MULTIPLIERS):
            least = mix(np.minimum.reduceat(shingles * multiplier, starts)) >> np.uint64(64 - VALUE_BITS)
            labels[filled, k // DEPTH] = labels[filled, k // DEPTH] << np.uint64(VALUE_BITS) | least
    return labels


def _sum_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        for first, past in row_slices(bounds):
            rows = bounds[first : past + 1]
            words, word_bounds = word_hashes(data[rows[0] : rows[-1]], rows - rows[0])
            shingles, shingle_bounds = window_hashes(words, word_bounds, SHINGLE_WORDS)
            # Words count with their place, so only equal word sequences share a key.
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(word_bounds[:-1], np.diff(word_bounds)).astype(np.uint64)
            keys = np.stack([_sum_rows(mix(words + mix(place + np.uint64(c))), word_bounds) for c in (1, 1 << 40)], axis=1)
            labels = signatures(shingles, shingle_bounds).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *[column.slice(first, past - first) for column in batch.columns[1:]],
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array(np.diff(word_bounds)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, labels.size + 1, TREES), pa.int32()), pa.array(labels.ravel())
                    ),
                ],
                names=["id", "text_hash", "text_key", "n_words", "labels"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            words, word_bounds = word_hashes(data[a:b], np.array([0, b - a]))
            sets.append(np.unique(window_hashes(words, word_bounds, SHINGLE_WORDS)[0]).tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], names=[*batch.schema.names[1:], "shingles"])


def similar_pairs(sets: list[np.ndarray], side: np.ndarray | None, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones at least this similar; where sides are given, only across them.

    Sets are compared in order of size, each with those that are large enough at most."""
    if side is not None and side.min() == side.max():
        return
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    _, members = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.zeros(len(members), dtype=np.int32)
    for i, n in enumerate(sizes):
        past = int(np.searchsorted(sizes, n / similarity + 1e-9, side="right"))
        if n and past > i + 1:
            inside[members[bounds[i] : bounds[i + 1]]] = 1
            shared = np.add.reduceat(inside[members[bounds[i + 1] : bounds[past]]], bounds[i + 1 : past] - bounds[i + 1])
            inside[members[bounds[i] : bounds[i + 1]]] = 0
            near = shared >= similarity * (n + sizes[i + 1 : past] - shared) - 1e-9
            found = order[i + 1 : past][near]
            yield int(order[i]), found if side is None else found[side[found] != side[order[i]]]


def _verify(similarity: float):
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """Links of every text of one block pair, and the smallest key it is joined to."""
        sets = [np.frombuffer(r[5], dtype=np.uint64) for r in rows]
        copies, root = np.array([r[4] for r in rows]), np.arange(len(rows))
        links = np.zeros(len(rows), dtype=np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        # The texts of one block are compared among themselves only where the block is paired with itself.
        _, low, high = rows[0][:3]
        for i, found in similar_pairs(sets, None if low == high else np.array([r[6] for r in rows]), similarity):
            links[i] += copies[found].sum()
            links[found] += copies[i]
            for j in found.tolist():
                root[top(j)] = top(i)
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][3] for i in linked], pa.binary()),
                pa.array(links[linked]),
                pa.array([rows[top(i)][3] for i in linked], pa.binary()),
            ],
            names=["text_key", "links", "joined_to"],
        )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group and block pair; one block pair is held at a time."""
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and held[0][:3] != row[:3]:
                    if len(held) > 1:
                        yield compare(held)
                    held = []
                held.append(row)
        if len(held) > 1:
            yield compare(held)

    return verify


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Every row of ``docs`` with its group of near-equal texts and its number of links.

    A link joins two rows whose sets of five-word runs (A-Z as a-z; a shorter
    text is one run) have a Jaccard similarity of at least ``similarity``; equal
    texts are linked too, texts without a word only with each other.  A group is
    what links connect.  Null counts as the empty text.  Returns (id, text_hash,
    class_id, n_links): ``class_id`` is the smallest non-null id of the group."""
    texts = docs.select(
        F.col(text_column).alias("text"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(_sign, f"id {id_type}, text_hash long, text_key binary, n_words long, labels array<long>"),
        "signatures",
    )
    unequal = stored(
        signed.where("n_words > 0").groupBy("text_key").agg(
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.first("labels").alias("labels"),
            F.first("n_words").alias("n_words"),
            F.count(F.lit(1)).alias("copies"),
        ),
        "unequal-texts",
    )
    cut = VALUE_BITS * (DEPTH - prefix_length(similarity, recall))
    leaves = unequal.select("text_key", F.posexplode("labels").alias("tree", "label"))
    leaves = leaves.select("text_key", "tree", F.shiftright("label", cut).alias("prefix"))
    nodes = leaves.groupBy("tree", "prefix").agg(F.min("text_key").alias("head"), F.count(F.lit(1)).alias("n"))
    met = leaves.join(nodes.where("n > 1"), ["tree", "prefix"]).where("text_key <> head")
    met = stored(met.select(F.col("text_key").alias("a"), F.col("head").alias("b")).distinct(), "candidates")
    groups = connected_components(met).withColumnRenamed("node", "text_key")

    members = unequal.drop("labels").join(groups, "text_key")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_words") / F.lit(float(BLOCK_SHINGLES))).alias("blocks"))
    members = members.join(blocks, "component").select("component", "text_key", "copies", "blocks", "first.*")
    same = texts["id"].eqNullSafe(members["id"]) & (texts["text_hash"] == members["text_hash"])
    sets = texts.join(members, same).dropDuplicates(["text_key"]).select("text", "component", "text_key", "copies", "blocks")
    sets = sets.mapInArrow(_shingle_sets, "component binary, text_key binary, copies long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("text_key"), "blocks")
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    pairs = pairs.select(
        "component",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        "text_key",
        "copies",
        "shingles",
        F.col("own").alias("side"),
    )
    compared = pairs.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    links = stored(compared.mapInArrow(_verify(similarity), "text_key binary, links long, joined_to binary"), "links")
    joined = connected_components(links.select(F.col("text_key").alias("a"), F.col("joined_to").alias("b")))
    links = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    groups = links.join(joined.withColumnRenamed("node", "text_key"), "text_key", "left")

    own = signed.groupBy("text_key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
    group = own.join(groups, "text_key", "left").withColumn("group", F.coalesce("component", "text_key"))
    least = group.groupBy("group").agg(F.min("least").alias("class_id"))
    group = group.join(least, "group").select(
        "text_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return signed.join(group, "text_key").select("id", "text_hash", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: object) -> DataFrame:
    """``docs`` with one row of each group of near-equal texts: the one with the smallest id."""
    key, = unused_names(docs, "row_key")
    groups = near_duplicate_groups(docs, id_column, text_column, **options)
    best = groups.groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("text_hash")).alias("lone")).agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("best")
    )
    named = lambda row_id, text_hash: F.concat_ws(":", text_hash.cast("string"), row_id.cast("string"))
    kept = best.select(named(F.col("best.id"), F.col("best.text_hash")).alias(key))
    marked = docs.withColumn(key, named(F.col(id_column), F.xxhash64(text_column)))
    return marked.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
