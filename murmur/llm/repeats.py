"""Removal of long strings that occur elsewhere, by bucket refinement of text positions.

All starts of ``LENGTH``-byte strings are sorted into buckets by a short gram
inside the string: the one with the smallest hash, its *anchor*.  Equal strings
have equal anchors at equal offsets, so only strings of one bucket can be equal,
and neighbouring starts mostly share an anchor and travel as one row.

A bucket with one row holds nothing that repeats.  The others are refined by the
identifiers of the longer strings around the anchor, which are put together from
those of their parts at later offsets: a row whose widest string recurs repeats
throughout; the rest is cut into ``FAN`` narrower rows, whose buckets are the
bytes that all their strings have in common, and goes round again, down to
single strings.  Buckets meet only as counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.tables import stored
from murmur.llm.wordstream import BYTE_CODE, POWERS, mix, row_slices, text_bytes

LENGTH = 400
FAN = 7
LEVELS = 3
WIDEST = FAN**LEVELS
GRAM = LENGTH - WIDEST + 1

_U = np.uint64
ROW = "bucket long, context long, anchor int, low int, high int, part int"


class Strings:
    """Identifiers of any substring of a piece of text, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        POWERS.grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODE[data] * POWERS.up[: len(data)], out=self.sums[1:])

    def name(self, start: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * POWERS.down[start] + _U(length))


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _rows(strings: Strings, begin: np.ndarray, end: np.ndarray, mark: np.ndarray, anchor: np.ndarray, part: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and context of the strings that start ``part * width`` to ``(part + 1) * width - 1`` bytes before an anchor.

    The bucket names what these strings share, the context all they cover.  A
    context that would leave the text is named after the text (``mark``) and place."""
    last = anchor - part * width
    first = last - width + 1
    bucket = mix(strings.name(last, LENGTH - width + 1) + part.astype(np.uint64))
    inside = (first >= begin) & (last + LENGTH <= end)
    context = mix(mark + mix((last - begin).astype(np.uint64)))
    context[inside] = strings.name(first[inside], LENGTH + width - 1)
    return bucket.astype(np.int64), context.astype(np.int64)


def _first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        marks = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint64)
        for first, past in row_slices(bounds):
            rows = bounds[first : past + 1] - bounds[first]
            piece = data[bounds[first] : bounds[past]]
            digests = [hashlib.sha256(piece[a:b]).hexdigest() for a, b in zip(rows[:-1], rows[1:], strict=True)]
            found = [np.zeros(0, dtype=np.int64)] * 5
            counts = np.zeros(past - first, dtype=np.int64)
            if len(piece) >= LENGTH:
                strings = Strings(piece)
                places = np.arange(len(piece) - GRAM + 1)
                # The hash in the high half, the place in the low one: ties go to the leftmost gram.
                keys = strings.name(places, GRAM) >> _U(32) << _U(32) | places.astype(np.uint64)
                anchors = (least_in_window(keys, WIDEST) & _U(0xFFFFFFFF)).astype(np.int64)
                text = np.repeat(np.arange(past - first), np.diff(rows))[: len(anchors)]
                starts = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= rows[text + 1])
                own = anchors[starts]
                new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (np.diff(starts) > 1)])[: len(own)])
                lowest, highest = starts[new], starts[np.concatenate([new[1:], [len(own)]])[: len(new)] - 1]
                anchor, text = own[new], text[lowest]
                begin, end = rows[text], rows[text + 1]
                part = np.zeros(len(anchor), dtype=np.int64)
                bucket, context = _rows(strings, begin, end, marks[first + text], anchor, part, WIDEST)
                found = [bucket, context, anchor - begin, anchor - highest, anchor - lowest]
                counts = np.bincount(text, minlength=past - first)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            columns = [pa.array(x).cast(kind) for x, kind in zip(found, kinds, strict=True)]
            columns.append(pa.array(np.zeros(len(found[0]), dtype=np.int32)))
            structs = pa.StructArray.from_arrays(columns, names=["bucket", "context", "anchor", "low", "high", "part"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), structs)
            yield pa.RecordBatch.from_arrays(
                [*[c.slice(first, past - first) for c in batch.columns[1:]], pa.array(np.diff(rows)), pa.array(digests), lists],
                names=["id", "text_hash", "n_bytes", "sha256", "rows"],
            )


def _narrower_rows(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, mark, text, rows in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                anchor, low, high, part = (
                    np.repeat(np.array([r[k] for r in rows], dtype=np.int64), FAN) for k in ("anchor", "low", "high", "part")
                )
                part = part * FAN + np.tile(np.arange(FAN), len(rows))
                used = (part * width <= high) & ((part + 1) * width > low)
                anchor, low, high, part = anchor[used], low[used], high[used], part[used]
                begin, end = np.zeros(len(part), dtype=np.int64), np.full(len(part), len(data))
                marks = np.full(len(part), mark).astype(np.uint64)
                bucket, context = _rows(Strings(data), begin, end, marks, anchor, part, width)
                columns = [pa.array(np.full(len(part), doc)), pa.array(bucket), pa.array(context)]
                columns += [pa.array(x.astype(np.int32)) for x in (anchor, low, high, part)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "bucket", "context", "anchor", "low", "high", "part"])

    return cut


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            data, cover = text.encode(), np.zeros(len(text.encode()) + 2, dtype=np.int32)
            np.add.at(cover, [max(s["begin"], 0) + 1 for s in spans], 1)
            np.add.at(cover, [min(s["end"], len(data)) + 1 for s in spans], -1)
            removed = np.cumsum(cover)[1:-1] > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~removed]
            n_spans = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + removed[0])
            out.append((doc, int(removed.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept.tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[i] for o in out], kind) for i, kind in enumerate(kinds)],
            names=["doc", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text without the bytes of ``LENGTH``-byte strings that also start anywhere else.

    Texts are UTF-8 bytes, null being empty; strings never cross texts, may
    overlap, and are judged on the input.  A repeated row repeats its text.
    Returns (id, n_bytes, n_removed, n_spans, kept_sha256, kept): ``kept`` holds
    the remaining bytes of texts that lost some, and is null for the others."""
    texts = docs.select(
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    first = texts.mapInArrow(
        _first_rows, f"id {id_type}, text_hash long, n_bytes long, sha256 string, rows array<struct<{ROW}>>"
    )
    first = stored(first.withColumn("doc", F.monotonically_increasing_id()), "anchors")
    rows, width, spans, sources = first.select("doc", F.inline("rows")), WIDEST, None, None
    while True:
        shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
        live = stored(rows.join(shared, "bucket"), "shared-buckets")
        contexts = live.groupBy("bucket", "context").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "anchor", "low", "high", "part")).alias("row")
        )
        contexts = stored(contexts, "contexts")
        again = live.join(contexts.where("n > 1").select("bucket", "context"), ["bucket", "context"])
        end = F.col("anchor") - F.col("part") * width + LENGTH
        begin = F.col("anchor") - (F.col("part") + 1) * width + 1
        found = again.select("doc", begin.alias("begin"), end.alias("end"))
        spans = found if spans is None else spans.unionByName(found)
        if width == 1:
            break
        # One row stands for all with its context; alone in its bucket, it has nothing left to meet.
        several = contexts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
        open_rows = contexts.join(several, "bucket").select("row.*")
        if sources is None:
            touched = live.select("doc").distinct().join(first.select("doc", "id", "text_hash"), "doc")
            same = texts["id"].eqNullSafe(touched["id"]) & (texts["text_hash"] == touched["text_hash"])
            sources = stored(
                texts.join(touched, same).select("doc", touched["text_hash"], "text").dropDuplicates(["doc"]), "shared-texts"
            )
        width //= FAN
        open_rows = open_rows.groupBy("doc").agg(F.collect_list(F.struct("anchor", "low", "high", "part")).alias("rows"))
        rows = stored(
            sources.join(open_rows, "doc").select("doc", "text_hash", "text", "rows").mapInArrow(_narrower_rows(width), f"doc long, {ROW}"),
            "narrower-rows",
        )
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    cut = sources.join(spans, "doc").select("doc", "text", "spans").mapInArrow(
        _without, "doc long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return first.drop("rows").join(cut, "doc", "left").select(
        "id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        "kept",
    )
