"""How many lines each term of a dictionary matches, for dictionaries of any size.

A dictionary that grows with the data, such as one of account names, fits no
single worker.  It is dealt into blocks of bounded size, and the lines are
searched once for each block; only (term, count) rows are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.term_search import TermSearch

BLOCK_TERMS = 250_000  # about 100 MB in every worker


def matched_terms(lines: DataFrame, terms: DataFrame, line: str = "line", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """One row (term) for every line and term that occurs in it, in any case.

    ``lines`` may be a stream; ``terms(term)`` must be a table.  Null and empty
    terms match nothing, equal ones are one term."""
    lowered = terms.select(F.lower("term").alias("term")).where(F.col("term") != "").distinct()
    blocks = max(1, math.ceil(lowered.count() / block_terms))
    found = []
    for block in range(blocks):
        mine = lowered.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block).toArrow()["term"].to_pylist()
        search = TermSearch(dict.fromkeys(mine, ()))
        found.append(lines.select(F.explode(search.terms_in(F.lower(F.col(line)))).alias("term")))
    return reduce(DataFrame.unionByName, found)


def count_term_lines(lines: DataFrame, terms: DataFrame, line: str = "line", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(term, lines) for every lower-cased term: the lines that it occurs in, 0 when none.

    An empty term occurs in every line that is not null; a null one has no row."""
    counts = matched_terms(lines, terms, line, block_terms).groupBy("term").agg(F.count(F.lit(1)).alias("lines"))
    every = lines.where(F.col(line).isNotNull()).agg(F.count(F.lit(1)).alias("lines")).select(F.lit("").alias("term"), "lines")
    all_terms = terms.select(F.lower("term").alias("term")).where(F.col("term").isNotNull()).distinct()
    return all_terms.join(counts.unionByName(every), "term", "left").select("term", F.coalesce("lines", F.lit(0)).alias("lines"))
