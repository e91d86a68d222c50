"""Lexicon sentiment score of a line, as a built-in Spark expression.

The score follows the rule-based model of Hutto and Gilbert (ICWSM 2014),
reduced to the rules the counting jobs use:

1. Clean the line (``clean_text``) and split it on spaces; one-letter words
   are dropped.
2. A word's valence ``v`` comes from the lexicon, else 0.
3. For each lexicon word and distance d = 1, 2, 3 in turn, the word d places
   back acts when it exists and is not itself a lexicon word: a booster adds
   ``sign(v) * weight * damping[d]`` and a negator multiplies ``v`` by its
   weight.
4. If the line has ``but``, valences before the first one are scaled by 0.5
   and those after it by 1.5.
5. With ``s`` the sum, ``compound = round(s / sqrt(s*s + alpha), 4)``.

Everything is evaluated per row with higher-order array functions over a
literal map compiled from the lexicon, so scoring needs no join, no shuffle
and no Python worker, and works unchanged on streams.  Large lexicons are
split into hash buckets of small maps so each lookup stays short.  A lexicon
beyond that is joined with the words instead (``murmur.operators.lexicon_join``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.config import bounded_rows
from murmur.functions.text import clean_text, words

# Damping of a booster's effect at distance 1, 2 and 3.
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
# Normalisation constant of the compound score.
ALPHA = 15.0
# Polarity thresholds; both are strict, so exactly +-0.2 is neutral.
POSITIVE_ABOVE = 0.2
NEGATIVE_BELOW = -0.2
# Entries per literal map bucket.
BUCKET_SIZE = 64


@dataclass
class Lexicon:
    """Valences plus booster and negator words, compiled to expressions."""

    valences: dict[str, float]
    modifiers: dict[str, tuple[str, float]] = field(default_factory=dict)
    damping: tuple[float, float, float] = BOOSTER_DAMPING
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    alpha: float = ALPHA

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifiers: DataFrame | None = None, **kw) -> "Lexicon":
        """Read the (size-checked) lexicon and modifier tables."""
        val = {r["token"]: float(r["valence"]) for r in bounded_rows(lexicon.select("token", "valence"), what="lexicon")}
        mods: dict[str, tuple[str, float]] = {}
        if modifiers is not None:
            for r in bounded_rows(modifiers.select("token", "kind", "weight"), what="modifiers"):
                mods[r["token"]] = (r["kind"], float(r["weight"]))
        return cls(val, mods, **kw)

    # -- lookup -----------------------------------------------------------
    def _entries(self) -> dict[str, tuple[float | None, str | None, float | None]]:
        out: dict[str, tuple[float | None, str | None, float | None]] = {}
        for tok, (kind, weight) in self.modifiers.items():
            out[tok] = (None, kind, weight)
        for tok, v in self.valences.items():
            _, kind, weight = out.get(tok, (None, None, None))
            out[tok] = (v, kind, weight)
        return out

    def _map_sql(self, items: list[tuple[str, tuple]]) -> str:
        """SQL text of one literal map: word -> struct(v, k, w)."""
        keys = ", ".join(_sql_str(t) for t, _ in items)
        values = ", ".join(
            f"named_struct('v', {_sql_num(v)}, 'k', {_sql_str(k)}, 'w', {_sql_num(w)})" for _, (v, k, w) in items
        )
        return f"map_from_arrays(array({keys}), array({values}))"

    def lookup(self, token: Column) -> Column:
        """struct(v, k, w) for a known word, else null.

        The lexicon is compiled into literal maps, written as one SQL
        expression.  A lookup in a literal map scans its keys, so a large
        lexicon is split into buckets of about ``BUCKET_SIZE`` words chosen
        by a cheap hash of the word."""
        entries = self._entries()
        if not entries:
            return F.lit(None).cast("struct<v:double,k:string,w:double>")
        n_buckets = max(1, math.ceil(len(entries) / BUCKET_SIZE))
        buckets: list[list[tuple[str, tuple]]] = [[] for _ in range(n_buckets)]
        for tok, info in sorted(entries.items()):
            buckets[_bucket_of(tok, n_buckets)].append((tok, info))
        maps = [self._map_sql(items or [("", (None, None, None))]) for items in buckets]
        if n_buckets == 1:
            return F.try_element_at(F.expr(maps[0]), token)
        bucket_maps = F.expr(f"array({', '.join(maps)})")
        index = _bucket_expr(token, n_buckets) + F.lit(1)
        return F.try_element_at(F.element_at(bucket_maps, index), token)

    # -- scoring ----------------------------------------------------------
    def _adjusted(self, info: Column) -> Column:
        """Per-word valences after the booster and negator rules.

        ``info`` must be a bound value (a column or a lambda variable): it is
        read inside the per-word lambda.
        """
        damping = F.array(*[F.lit(d) for d in self.damping])

        def adjust(x: Column, i: Column) -> Column:
            def step(acc: Column, d: Column) -> Column:
                prev = F.get(info, i - d)
                return (
                    F.when(prev.isNull() | prev["v"].isNotNull(), acc)
                    .when(prev["k"] == "booster", acc + F.signum(acc) * prev["w"] * F.element_at(damping, d))
                    .when(prev["k"] == "negator", acc * prev["w"])
                    .otherwise(acc)
                )

            return F.when(x.isNull() | x["v"].isNull(), F.lit(0.0)).otherwise(
                F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), x["v"], step)
            )

        return F.transform(info, adjust)

    def _scaled(self, adjusted: Column, first_contrast: Column) -> Column:
        """Valences with the contrast-word scaling, ``first_contrast`` being
        the 1-based position of the first contrast word (0 if none)."""
        def factor_at(i: Column, fc: Column) -> Column:
            return (
                F.when(i + 1 < fc, F.lit(self.before_contrast))
                .when(i + 1 > fc, F.lit(self.after_contrast))
                .otherwise(F.lit(1.0))
            )

        return let(
            first_contrast,
            lambda fc: F.transform(adjusted, lambda v, i: v * F.when(fc == 0, F.lit(1.0)).otherwise(factor_at(i, fc))),
        )

    def contributions_of(self, info: Column, first_contrast: Column) -> Column:
        """What each word of a line adds to its sum of valences, in order; arguments as in ``compound_of``."""
        return let(info, lambda known: self._scaled(self._adjusted(known), first_contrast))

    def compound_of(self, info: Column, first_contrast: Column) -> Column:
        """Compound score from the lookups of a line's words, in order, and the
        1-based place of its first contrast word (0 if none)."""
        return let(
            info,
            lambda known: let(
                F.aggregate(self._scaled(self._adjusted(known), first_contrast), F.lit(0.0), lambda acc, v: acc + v),
                lambda s: F.round(s / F.sqrt(s * s + F.lit(self.alpha)), 4),
            ),
        )

    def score(self, line: Column, clean: bool = True) -> Column:
        """Compound score of ``line`` as a single expression.

        Intermediate values (the words, their lookups, the contrast
        position, the sum) are bound with :func:`let`, so each is computed
        once per row however often the rules read it."""
        text = clean_text(line) if clean else line
        return let(
            words(text),
            lambda ws: self.compound_of(F.transform(ws, self.lookup), F.array_position(ws, self.contrast_word)),
        )

    def with_compound(self, df: DataFrame, line: str, out: str = "compound", clean: bool = True) -> DataFrame:
        """Add the compound score of column ``line`` (raw text, or cleaned
        text when ``clean=False``); a null line scores null.

        The score is produced by a one-row generator, so it is a plain column
        afterwards: filters and projections on it never copy the scoring
        expression into their own predicates."""
        once = F.array(F.struct(self.score(F.col(line), clean).alias(out)))
        return df.select("*", F.inline(once))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once: a one-element array
    mapped by a lambda, whose variable is bound to the computed value."""
    return F.element_at(F.transform(F.array(value), body), 1)


def polarity(compound: Column) -> Column:
    """positive above 0.2, negative below -0.2, else neutral; null stays null."""
    return (
        F.when(compound > POSITIVE_ABOVE, "positive")
        .when(compound < NEGATIVE_BELOW, "negative")
        .when(compound.isNotNull(), "neutral")
    )


def _bucket_of(token: str, n: int) -> int:
    # Must agree with _bucket_expr: first code point * 31 + length, modulo n.
    return ((ord(token[0]) if token else 0) * 31 + len(token)) % n


def _bucket_expr(token: Column, n: int) -> Column:
    return F.pmod(F.ascii(token) * F.lit(31) + F.char_length(token), F.lit(n))


def _sql_str(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_num(value: float | None) -> str:
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(value)!r} AS DOUBLE)"
