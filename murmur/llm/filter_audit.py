"""How text filters interact: what each removes in every order in which they could run.

Five filters, named by letters, fail a document for few words (A), few different
words (B), many capitals (C), marks of markup or tables (D) and a text that an
earlier document has too (E).  What a filter removes depends only on which
filters ran before it, so the orders of n filters are paths through the lattice
of their subsets: a path steps from a subset to one with a filter more.  Each of
the n * 2^(n-1) steps is counted once.  Counting paths forward to a step and
backward from it tells in how many orders it occurs, which weighs it in the
filter's Shapley total; the reports of single orders read the same steps.

Documents enter the lattice as counts per combination of failed filters.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.terms import SPACED, words
from murmur.llm.wordstream import row_slices, text_bytes

FILTERS = "ABCDE"
MIN_WORDS = 200
MARKS = b"#$%&*|"
MOST_FILTERS = 8  # 8 filters have 40,320 orders


def lattice_steps(n_filters: int) -> list[tuple[int, int, int]]:
    """(filters that ran, next filter, number of orders that take this step), both sets and filters as bits."""
    everything = (1 << n_filters) - 1
    bits = [1 << i for i in range(n_filters)]
    reaching, leaving = [0] * (everything + 1), [0] * (everything + 1)
    reaching[0] = leaving[everything] = 1
    for ran in range(everything + 1):
        for bit in bits:
            if not ran & bit:
                reaching[ran | bit] += reaching[ran]
    for ran in range(everything, -1, -1):
        for bit in bits:
            if not ran & bit:
                leaving[ran] += leaving[ran | bit]
    return [(ran, bit, reaching[ran] * leaving[ran | bit]) for ran in range(everything + 1) for bit in bits if not ran & bit]


def audit_orders(failures: DataFrame, filters: Sequence[str], outcomes: Sequence[str] = (), part: str = "part") -> DataFrame:
    """Every order of ``filters``, step by step, per value of the column ``part``.

    ``failures`` has (``part``, failed, n, one count per name in ``outcomes``):
    the number of documents that fail exactly the filters whose bits are set in
    ``failed`` (1 for the first filter, 2 for the second, 4, ...), and how many of
    them have each outcome.  Rows may repeat a combination.  At most
    ``MOST_FILTERS`` filters; each needs a name of one character.

    Returns one row per part, order and step: (part, filter_order, step, kept,
    removed, redundant, unique_fails, <outcome>_lost ..., shapley).  ``redundant``
    documents fail the step's filter but went earlier; ``unique_fails`` fail no
    other filter; ``shapley`` is what the filter removes, summed over all orders.
    A part without documents has no rows."""
    if len(filters) > MOST_FILTERS or any(len(f) != 1 for f in filters):
        raise ValueError(f"expected at most {MOST_FILTERS} filters, each named by one character")
    spark = failures.sparkSession
    steps = F.explode(F.array(*[F.struct(*map(F.lit, step)) for step in lattice_steps(len(filters))])).alias("at")
    ran, bit = F.col("at.col1"), F.col("at.col2")
    failed = F.col("failed")
    here, before = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(ran) != 0
    total = lambda where, count="n": F.coalesce(F.sum(F.when(where, F.col(count))), F.lit(0)).cast("long")
    combined = failures.groupBy(F.col(part).alias("part"), "failed").agg(*[F.sum(c).alias(c) for c in ("n", *outcomes)])
    counted = combined.select("*", steps).groupBy("part", ran.alias("ran"), bit.alias("bit"), F.col("at.col3").alias("orders")).agg(
        total(~here & ~before).alias("kept"),
        total(here & ~before).alias("removed"),
        total(here & before).alias("redundant"),
        total(failed == bit).alias("unique_fails"),
        *[total(here & ~before, name).alias(f"{name}_lost") for name in outcomes],
    )
    share = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")).cast("long")
    counted = counted.withColumn("shapley", share)
    orders = [
        ("".join(filters[i] for i in order), k + 1, sum(1 << i for i in order[:k]), 1 << order[k])
        for order in itertools.permutations(range(len(filters)))
        for k in range(len(order))
    ]
    orders = spark.createDataFrame(orders, "filter_order string, step int, ran int, bit int")
    return counted.join(F.broadcast(orders), ["ran", "bit"]).select(
        F.col("part").alias(part), "filter_order", "step", *[c for c in counted.columns if c not in ("part", "ran", "bit", "orders")]
    )


def _failed_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts in the first column by the filters A to D that they fail."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(0))
        failed = []
        for first, past in row_slices(bounds):
            rows = bounds[first : past + 1] - bounds[first]
            piece = data[bounds[first] : bounds[past]]
            found = words(piece, rows, SPACED)
            n_words = np.diff(found.bounds)
            row = np.repeat(np.arange(past - first), n_words)
            _, once = np.unique(found.hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
            different = np.bincount(row[once], minlength=past - first)
            count = lambda which: np.diff(np.concatenate([[0], np.cumsum(which)])[rows])
            capitals, characters = count((piece >= 65) & (piece <= 90)), count(piece & 0xC0 != 0x80)
            marks = count(np.isin(piece, np.frombuffer(MARKS, dtype=np.uint8)))
            fails = [n_words < MIN_WORDS, 100 * different < 50 * n_words, 100 * capitals > 3 * characters, marks > 0]
            failed.append(sum(f.astype(np.int32) << i for i, f in enumerate(fails)))
        failed = np.concatenate([np.zeros(0, dtype=np.int32), *failed]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(failed), *batch.columns[1:]], names=["failed", *batch.schema.names[1:]])


def count_failures(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang"
) -> DataFrame:
    """Documents per part and combination of failed filters: (part, failed, n, good, toxic).

    ``labels`` has (id, quality, toxic); documents with quality 1 are good, those
    with toxic 1 toxic, unlabelled ones neither.  A null text is empty, a null
    part the empty string.  Texts are equal if their SHA-256 is; of equal texts,
    those with the smallest id pass filter E, rows that repeat that id included,
    and so do rows without an id."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        text.alias("text"),
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    judged = rows.mapInArrow(_failed_by_text, f"failed int, id {id_type}, part string, text_key binary")
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    outcome = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    judged = judged.join(known, "id", "left").select("text_key", "id", "part", "failed", outcome("good"), outcome("toxic"))
    kinds = ["text_key", "part", "failed", "good", "toxic"]
    # Copies of one text meet as a few counts, however many there are.
    copies = judged.groupBy("id", *kinds).agg(F.count(F.lit(1)).alias("n")).groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("without_id"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
    )
    smallest = F.min("first.id").over(Window.partitionBy("text_key"))
    copies = copies.withColumn("smallest", smallest)
    passed = F.col("without_id") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    both = F.array(
        F.struct(F.col("failed"), passed.alias("n")),
        F.struct(F.col("failed").bitwiseOR(1 << FILTERS.index("E")).alias("failed"), (F.col("n") - passed).alias("n")),
    )
    split = copies.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
