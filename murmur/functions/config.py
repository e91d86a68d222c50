"""Bounded reads of the small configuration tables.

Watchlists, topic dictionaries and lexicons are compiled into literal
expressions (hash sets, ``CASE`` chains, literal maps) that run inside
whole-stage code generation with no join.  That is only sound while the table
is small, so every read here is size-checked: it fetches at most ``limit + 1``
rows and fails loudly beyond the bound instead of pulling an unbounded table
to the driver.  Callers that may see larger tables use the join-based
operators instead (see ``murmur.operators.mentions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# Largest configuration table compiled into an expression.
MAX_LITERAL_ROWS = 100_000


class ConfigTooLarge(ValueError):
    """A configuration table exceeds the bound for literal compilation."""


def bounded_rows(df: DataFrame, limit: int = MAX_LITERAL_ROWS, what: str = "table") -> list[Row]:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ConfigTooLarge(f"{what} has more than {limit} rows; use the join-based operator")
    return rows


def fits_literal(df: DataFrame, limit: int = MAX_LITERAL_ROWS) -> bool:
    """True when the table is small enough to compile into an expression."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else
    unchanged (the join then shuffles both sides)."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if fits_literal(df, limit) else df
