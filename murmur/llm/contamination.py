"""Documents that contain passages of benchmark items, by a prefix-filtered set join.

An item counts as found where ``WINDOW`` of its consecutive words occur in a
document.  Every such window is a set of shingles, runs of up to ``SHINGLE``
words.  A document can hold the window only if it holds all its shingles, so one
of them is enough to look for: the *prefix* of the window, its rarest shingle
among the documents.  The join pairs places of that shingle with its windows,
drops those where the window would not fit around the place, and compares the
words of what is left.

Documents first give up the runs of words that are made of item shingles alone,
told by a bitmap of fixed size; everything after that reads these runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.tables import stored
from murmur.llm.terms import TERMS, Words, words
from murmur.llm.wordstream import mix, row_slices, text_bytes

WINDOW = 10
SHINGLE = 5
PIECE = 64  # window starts per stored piece of a run
LEAST_BITS, MOST_BITS = 15, 28  # the bitmap takes at most 32 MB

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in lower-cased text, the words of terms.TERMS

_U = np.uint64
_FACTOR = _U(0xD6E8FEB86659FD93)


def _shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` words inside a row."""
    past = np.repeat(found.bounds[1:], np.diff(found.bounds))
    start = np.flatnonzero(np.arange(len(past)) + length <= past)
    total = np.full(len(start), length, dtype=np.uint64)
    for k in range(length):
        total = total * _FACTOR + found.hashes[start + k]
    return start, mix(total)


def _shingle_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of each text taken as one shingle, and its number of words."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        hashes, lengths = np.zeros(len(batch), dtype=np.uint64), np.zeros(len(batch), dtype=np.int32)
        for first, past in row_slices(bounds):
            found = words(data[bounds[first] : bounds[past]], bounds[first : past + 1] - bounds[first], TERMS)
            counts = np.diff(found.bounds)
            lengths[first:past] = counts
            for length in np.unique(counts):
                start, codes = _shingles(found, int(length))
                whole = np.isin(start, found.bounds[:-1][counts == length])
                hashes[first:past][counts == length] = codes[whole]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(lengths)], names=["code", "length"])


def _run_finder(bitmap: np.ndarray, bits: int, lengths: list[int]):
    """A function over Arrow batches that replaces texts by their words in runs of item shingles."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            n_words, pieces = [], []
            for first, past in row_slices(bounds):
                piece = data[bounds[first] : bounds[past]]
                found = words(piece, bounds[first : past + 1] - bounds[first], TERMS)
                n_words.append(np.diff(found.bounds))
                inside = np.zeros(len(found.hashes) + 1, dtype=np.int32)
                for length in lengths:
                    start, codes = _shingles(found, length)
                    slot = codes & _U((1 << bits) - 1)
                    start = start[bitmap[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8) & 1 == 1]
                    inside[start] += 1
                    inside[start + length] -= 1
                covered = np.cumsum(inside[:-1]) > 0
                new = covered.copy()
                new[1:] &= ~covered[:-1]
                edge = found.bounds[:-1][found.bounds[:-1] < len(covered)]
                new[edge] = covered[edge]
                last = covered.copy()
                last[:-1] &= ~covered[1:] | new[1:]
                runs = np.stack([np.flatnonzero(new), np.flatnonzero(last) + 1], axis=1)
                of_row = np.searchsorted(found.bounds, runs[:, 0], side="right") - 1
                rows: list[list[dict]] = [[] for _ in range(past - first)]
                for row, (begin, end) in zip(of_row.tolist(), runs.tolist(), strict=True):
                    for at in range(begin, end, PIECE):
                        stop = min(at + PIECE + WINDOW - 1, end)
                        spans = zip(found.first[at:stop].tolist(), found.past[at:stop].tolist(), strict=True)
                        text = b" ".join([piece[a:b].tobytes() for a, b in spans]).lower().decode()
                        rows[row].append({"at": at - int(found.bounds[row]), "text": text})
                pieces += rows
            kind = pa.list_(pa.struct([("at", pa.int64()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *n_words])), pa.array(pieces, kind), *batch.columns[1:]],
                names=["n_words", "pieces", *batch.schema.names[1:]],
            )

    return find


def _runs_of(parts: Column, length: Column) -> Column:
    """All runs of ``length`` words in an array of words, as (offset, text)."""
    starts = F.when(F.size(parts) >= length, F.sequence(F.lit(0), F.size(parts) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda at: F.struct(at.alias("offset"), F.array_join(F.slice(parts, at + 1, length), " ").alias("shingle"))
    )


def _bitmap(codes: DataFrame, bits: int) -> np.ndarray:
    """``2 ** bits`` bits, one set for each code."""
    slot = F.col("code").bitwiseAND((1 << bits) - 1)
    parts = codes.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(0x7FFF)).alias("set"))
    bitmap = np.zeros(1 << bits >> 3, dtype=np.uint8)
    for row in parts.collect():  # at most 2 ** (bits - 15) rows of 4 KB
        bitmap[row["part"] << 12 : (row["part"] + 1) << 12] = np.frombuffer(row["set"], dtype=np.uint8)
    return bitmap


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """What every row of ``docs`` shares with the texts of ``items``.

    Words are longest runs of ASCII letters, digits and characters beyond ASCII;
    A-Z count as a-z.  An item of fewer than ``WINDOW`` words, but not none, is a
    window of its own.  Null texts have no words.  Repeated documents are judged
    one by one; items that repeat an id count once, and items without an id hit
    words but are not listed.  Returns (id, n_words, n_hit, item_ids): ``n_hit``
    words lie inside an occurrence of a window, ``item_ids`` are the items with
    such a window, as a sorted array."""
    parts = F.regexp_extract_all(F.translate(F.col(item_text_column), CAPITALS, SMALL), F.lit(f"({WORD})"))
    worded = items.select(F.col(item_id_column).alias("item_id"), parts.alias("parts")).where(F.size("parts") > 0)
    of_items = worded.select("item_id", F.explode(_runs_of(F.col("parts"), F.least(F.size("parts"), F.lit(WINDOW)))["shingle"]).alias("window"))
    of_items = stored(of_items.distinct(), "item-windows")
    split_window = F.split("window", " ")
    windows = of_items.select("window").distinct().select("window", split_window.alias("parts"))
    shingles = windows.select(
        "window", F.inline(_runs_of(F.col("parts"), F.least(F.size("parts"), F.lit(SHINGLE))))
    )
    shingles = stored(shingles, "window-shingles")

    codes = stored(shingles.select("shingle").distinct().mapInArrow(_shingle_hashes, "code long, length int"), "shingle-codes")
    lengths = sorted(r[0] for r in codes.select("length").distinct().collect())
    bits = min(MOST_BITS, max(LEAST_BITS, (16 * codes.count()).bit_length()))
    texts = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(
        _run_finder(_bitmap(codes, bits), bits, lengths), f"n_words long, pieces array<struct<at long, text string>>, id {id_type}"
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "item-runs")

    pieces = found.select("row", F.inline("pieces")).select("row", "at", F.split("text", " ").alias("parts"))
    places = F.flatten(F.array(F.array().cast("array<struct<offset:int,shingle:string>>"), *[_runs_of(F.col("parts"), F.lit(n)) for n in lengths]))
    counts = pieces.select(F.explode(places["shingle"]).alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    # A window with a shingle that no document has cannot occur.
    rarity = shingles.join(counts, "shingle", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest")
    )
    prefixes = rarity.where("rarest.n > 0").select(
        F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("before"), "window", F.size(split_window).alias("length")
    )
    prefixes = stored(prefixes, "window-prefixes")
    begin = F.col("offset") - F.col("before")
    fits = (begin >= 0) & (begin + F.col("length") <= F.size("parts"))
    same = F.array_join(F.slice("parts", F.greatest(begin, F.lit(0)) + 1, F.col("length")), " ") == F.col("window")
    hits = pieces.select("row", "at", "parts", F.inline(places)).join(prefixes, "shingle").where(fits & same)
    hits = stored(hits.select("row", "window", (F.col("at") + begin).alias("begin"), "length").distinct(), "window-hits")

    order = Window.partitionBy("row").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("begin") + F.col("length")
    reached = F.greatest(F.col("begin"), F.coalesce(F.max("end").over(order), F.lit(0)))
    hit = hits.select("row", "begin", end.alias("end")).withColumn("reached", reached)
    hit = hit.groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("reached"), F.lit(0))).alias("n_hit"))
    named = hits.select("row", "window").distinct().join(of_items, "window").groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    item_ids = F.coalesce("item_ids", F.array().cast(named.schema["item_ids"].dataType)).alias("item_ids")
    return (
        found.select("row", "id", "n_words")
        .join(hit.join(named, "row", "left"), "row", "left")
        .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), item_ids)
    )
