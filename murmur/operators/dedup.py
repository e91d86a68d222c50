"""Keep one current copy per key.

Stored posts arrive more than once: exact repeats and later re-ingested
copies.  ``current_statuses`` keeps, per ``post_id``, the copy with the latest
``ingested_at``; ties go to the greatest ``text``, then ``full_text``, then
the remaining columns in table order, nulls lowest throughout.

The choice is a single ``groupBy(key)`` with ``max(struct(...))``: one
shuffle on the key, with a map-side partial aggregate that already collapses
exact repeats, so a key repeated very many times is cut down to one row per
task before the shuffle.  The struct puts the ordering columns first, so
struct comparison is exactly the tie-break order above.  (A ``row_number``
window gives the same rows but measured slower in the full jobs.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_COLUMNS = [
    "post_id",
    "created_at",
    "user_id",
    "screen_name",
    "lang",
    "text",
    "full_text",
    "retweet_of",
    "reply_to",
    "place",
    "source",
    "ingested_at",
]


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, then by the other
    columns in their table order (nulls lowest).  Output keeps ``df``'s
    column order."""
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*key).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col(c) if c in key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def current_statuses(statuses: DataFrame) -> DataFrame:
    """One current copy per post id, with all columns unchanged."""
    return latest_per_key(statuses.select(*STATUS_COLUMNS), ["post_id"], ["ingested_at", "text", "full_text"])
