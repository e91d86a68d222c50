"""Ranked search of documents by words, scoring documents that look alike to the items once.

Only words of the search items matter for a score, besides the text's length.
So each document shrinks to its *bag*, the item words it holds and how often, and
its length factor.  Documents with the same bag and factor form a class, and one
score serves them all.  Each task keeps the best classes of every item; only the
winners are looked up again to name their documents.

Items are dealt into blocks of bounded size, and every block is searched over all
documents.  Scores are integers throughout, so ties are real; they go to the
smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.contamination import CAPITALS, SMALL, WORD
from murmur.llm.tables import stored
from murmur.llm.terms import TERMS, words
from murmur.llm.wordstream import row_slices, text_bytes

BLOCK_TERMS = 1 << 20  # terms of all items of a block, about; every worker holds them
SCORED_AT_ONCE = 1 << 21  # products of classes and item terms in memory
HELD = 1 << 17  # candidates that a task holds before it drops all but the best of each item


def _term_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash that ``words`` gives each text, which must be a single word."""
    for batch in batches:
        found = words(*text_bytes(batch.column(0)), TERMS)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.hashes.view(np.int64))], names=["term", "code"])


def _bags(vocabulary: np.ndarray):
    """A function that replaces texts by their number of words and their bag over the sorted ``vocabulary`` of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            n_terms, sizes, terms, counts = ([np.zeros(0, dtype=np.int64)] for _ in range(4))
            for first, past in row_slices(bounds):
                found = words(data[bounds[first] : bounds[past]], bounds[first : past + 1] - bounds[first], TERMS)
                n_terms.append(np.diff(found.bounds))
                at = np.minimum(np.searchsorted(vocabulary, found.hashes), size - 1)
                known = vocabulary[at] == found.hashes
                row = np.repeat(np.arange(past - first), n_terms[-1])[known]
                entries, times = np.unique(row * size + at[known], return_counts=True)
                sizes.append(np.bincount(entries // size, minlength=past - first))
                terms.append(entries % size)
                counts.append(times)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
            listed = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(n_terms)), *listed, *batch.columns[1:]],
                names=["n_terms", "terms", "counts", *batch.schema.names[1:]],
            )

    return count


def _best(rows: pa.Table, limit: int) -> pa.Table:
    """The ``limit`` highest scores of every item, ties to the smaller first id."""
    keys = [("item", "ascending"), ("score", "descending"), ("first", "ascending"), ("class", "ascending")]
    rows = rows.take(pc.sort_indices(rows, sort_keys=keys))
    item = rows["item"].to_numpy()
    begin = np.searchsorted(item, item)
    return rows.filter(pa.array(np.arange(len(item)) - begin < limit))


def _score_classes(postings: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray, limit: int):
    """A function from classes (factor, terms, counts, first, class) to a task's best ones for every item.

    ``postings`` are (term, item, repeats), sorted by term; items are numbered from 0."""
    term, item, repeats = postings
    begin = np.searchsorted(term, np.arange(len(weights) + 1))
    n_items = int(item.max()) + 1
    step = max(1, SCORED_AT_ONCE // max(n_items, len(term)))

    def scores(factor: np.ndarray, terms: np.ndarray, counts: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
        value = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * factor[row]))
        spread = begin[terms + 1] - begin[terms]
        place = np.arange(spread.sum()) + np.repeat(begin[terms] - np.cumsum(spread) + spread, spread)
        products = np.repeat(value, spread) * repeats[place]
        cell = np.repeat(row, spread) * n_items + item[place]
        # In two halves, whose sums stay exact as floating-point numbers.
        high, low = (np.bincount(cell, x, n * n_items).astype(np.int64) for x in (products >> 24, products & 0xFFFFFF))
        return ((high << 24) + low).reshape(n, n_items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least, held = None, np.zeros(n_items, dtype=np.int64), 0
        for batch in batches:
            factor, terms, counts, first, klass = batch.columns
            factor, ends = factor.to_numpy(), terms.offsets.to_numpy()
            terms, counts = (x.values.to_numpy().astype(np.int64) for x in (terms, counts))
            for at in range(0, len(batch), step):
                stop = min(at + step, len(batch))
                part = slice(ends[at], ends[stop])
                row = np.repeat(np.arange(stop - at), np.diff(ends[at : stop + 1]))
                table = scores(factor[at:stop], terms[part], counts[part], row, stop - at)
                found, of = np.nonzero((table > 0) & (table >= least))
                rows = pa.table(
                    {"item": of, "score": table[found, of], "first": first.take(pa.array(found + at)), "class": klass.take(pa.array(found + at))}
                )
                best = rows if best is None else pa.concat_tables([best, rows])
                held += len(rows)
                if held > HELD:
                    best, held = _best(best, limit), 0
                    item_of, value = best["item"].to_numpy(), best["score"].to_numpy()
                    full = np.bincount(item_of, minlength=n_items) >= limit
                    lowest = np.full(n_items, np.iinfo(np.int64).max)
                    np.minimum.at(lowest, item_of, value)
                    least = np.where(full, lowest, 0)
        if best is not None:
            yield from _best(best, limit).combine_chunks().to_batches()

    return score


def _search_block(texts: DataFrame, postings: DataFrame, limit: int) -> DataFrame:
    """The best documents for the items of one block: (item, id, score)."""
    spark, id_type = texts.sparkSession, texts.schema["id"].dataType.simpleString()
    rows = postings.select("code", "item", "repeats").toArrow()
    vocabulary, term = np.unique(rows["code"].to_numpy().view(np.uint64), return_inverse=True)
    items, item = np.unique(rows["item"].to_numpy(), return_inverse=True)
    order = np.argsort(term, kind="stable")
    by_term = term[order], item[order], rows["repeats"].to_numpy()[order]

    bags = stored(texts.mapInArrow(_bags(vocabulary), f"n_terms long, terms array<int>, counts array<int>, id {id_type}"), "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
    holders[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)

    share = F.lit(25 * n_docs).cast("decimal(38,0)") * F.col("n_terms")
    factor = (75 + F.call_function("div", share, F.lit(max(n_terms, 1)).cast("decimal(38,0)"))).alias("factor")
    bags = bags.where(F.size("terms") > 0).select("id", factor, "terms", "counts")
    bags = bags.withColumn("bag_hash", F.xxhash64("factor", "terms", "counts"))
    # Grouping compares the bags themselves; the hash leads, so that unequal ones are told apart early.
    same = ["bag_hash", "factor", "terms", "counts"]
    classes = bags.groupBy(*same).agg(F.min("id").alias("first")).withColumn("class", F.monotonically_increasing_id())
    classes = stored(classes, "bag-classes")

    best = classes.select("factor", "terms", "counts", "first", "class").mapInArrow(
        _score_classes(by_term, weights, limit), f"item long, score long, first {id_type}, class long"
    )
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("first"), "class"))
    winners = stored(best.withColumn("place", place).where(F.col("place") <= limit).drop("place", "first"), "best-classes")
    wanted = stored(classes.join(winners.select("class").distinct(), "class").select("class", *same), "winning-bags")
    place = F.row_number().over(Window.partitionBy("class").orderBy(F.asc_nulls_last("id")))
    members = bags.join(wanted, same).select("class", "id").withColumn("place", place).where(F.col("place") <= limit)
    names = spark.createDataFrame(pa.table({"number": np.arange(len(items)), "item": items}))
    return winners.withColumnRenamed("item", "number").join(members.drop("place"), "class").join(names, "number").select("item", "id", "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    limit: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``limit`` best documents for every item: (item_id, rank, id, score).

    Terms are longest runs of ASCII letters, digits and characters beyond ASCII;
    A-Z count as a-z.  With N the documents that have a term, a term that df of
    them hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))).  A document with n
    terms has the length factor m = 75 + (25 n N) div L, L being all terms of all
    documents.  The score sums w ((10^9 tf) div (1000 tf + 12 m)) over the item's
    terms, repeats included, tf being the occurrences in the document.

    Documents with score 0 are left out, so an item may have fewer or no rows.
    Repeated rows rank one by one; equal scores by ascending id, null ids last.
    Rows of ``items`` that share an id form one item, exact copies counting once;
    null texts have no terms."""
    parts = F.regexp_extract_all(F.translate(F.col(item_text_column), CAPITALS, SMALL), F.lit(f"({WORD})"))
    worded = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column)).distinct()
    terms = worded.select("item_id", F.explode(parts).alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("repeats"))
    ids = stored(terms.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).withColumn("item", F.monotonically_increasing_id()), "items")
    codes = terms.select("term").distinct().mapInArrow(_term_hashes, "term string, code long")
    same = terms["item_id"].eqNullSafe(ids["item_id"])
    postings = stored(terms.join(ids, same).select("item", "term", "repeats").join(codes, "term"), "item-terms")

    texts = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    blocks = max(1, math.ceil(postings.count() / BLOCK_TERMS))
    found = None
    for block in range(blocks):
        mine = postings.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        if mine.isEmpty():
            continue
        part = _search_block(texts, mine, limit)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = texts.where("false").select(F.lit(0).cast("long").alias("item"), "id", F.lit(0).cast("long").alias("score"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= limit)
    return ranked.join(ids, "item").select("item_id", "rank", "id", "score")
