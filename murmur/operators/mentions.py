"""Watchlist matching and token explosion.

A watchlist mention is a token whose lower-cased form equals a lower-cased
watchlist entry.  For the usual small watchlist the entries compile into a
hash-set membership test evaluated inside an array ``filter`` before any
row is exploded, so only matching tokens ever become rows: no join, no
shuffle, and it runs as-is on streams.  A watchlist beyond the literal bound
switches to exploding hashtag-like tokens and joining them with the list,
broadcast when its measured size allows, otherwise a shuffle join that
adaptive execution splits if a tag is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.config import MAX_LITERAL_ROWS, bounded_rows, fits_literal
from murmur.functions.text import tokens

# Largest join side that is broadcast to every task.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Watchlist:
    """Distinct lower-cased watch tags."""

    tags: tuple[str, ...]

    @classmethod
    def of(cls, tags) -> "Watchlist":
        return cls(tuple(sorted({t.lower() for t in tags if t is not None})))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Watchlist":
        rows = bounded_rows(df.select("tag"), what="watchlist")
        return cls.of(r["tag"] for r in rows)

    def matching(self, text: Column) -> Column:
        """Array of lower-cased tokens of ``text`` that are watch tags."""
        if not self.tags:
            return F.array().cast("array<string>")
        wanted = [F.lit(t) for t in self.tags]
        toks = tokens(text)
        prefixes = {t[:1] for t in self.tags}
        if len(prefixes) == 1 and not next(iter(prefixes)).isalpha():
            # Every tag starts with the same symbol (normally '#'), which
            # lower-casing leaves alone: drop other tokens before lower-casing.
            first = next(iter(prefixes))
            toks = F.filter(toks, lambda t: t.startswith(first))
        return F.filter(F.transform(toks, F.lower), lambda t: t.isin(*wanted))


def explode_watch_mentions(df: DataFrame, text: str, watch: DataFrame, out: str = "tag") -> DataFrame:
    """One row per watchlist mention in column ``text``, with ``out`` set to
    the lower-cased tag; the other columns of ``df`` are kept."""
    rows = watch.select("tag").limit(MAX_LITERAL_ROWS + 1).collect()
    if len(rows) <= MAX_LITERAL_ROWS:
        wl = Watchlist.of(r["tag"] for r in rows)
        return df.withColumn(out, F.explode(wl.matching(F.col(text))))
    tags = watch.select(F.lower("tag").alias(out)).where(F.col(out).isNotNull()).distinct()
    if fits_literal(tags, BROADCAST_ROWS):
        tags = F.broadcast(tags)
    exploded = df.withColumn(out, F.explode(F.transform(tokens(F.col(text)), F.lower)))
    return exploded.join(tags, out, "left_semi")
