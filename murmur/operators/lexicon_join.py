"""Sentiment scores with a lexicon of any size.

``murmur.functions.sentiment.Lexicon`` compiles the lexicon into the scoring
expression.  ``JoinedLexicon`` keeps it as a table: every distinct cleaned text
gives up its words with their places, the words are joined with the lexicon, and
the places put the findings back in order for the same scoring rules.  A stream
cannot regroup its words before it counts, so there the workers look words up in
a dictionary of their own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.config import MAX_LITERAL_ROWS, fits_literal
from murmur.functions.sentiment import Lexicon
from murmur.functions.text import clean_text, words

FOUND = "struct<v:double,k:string,w:double>"


def effective_words(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """(token, valence) of the lexicon words that can change a score.

    A word of valence 0 adds nothing, and only keeps a word of the same spelling
    from acting as a modifier; without such a modifier it is as good as unknown.
    A token that occurs more than once keeps its greatest valence."""
    once = lexicon.where(F.col("token").isNotNull() & F.col("valence").isNotNull())
    once = once.groupBy("token").agg(F.max(F.col("valence").cast("double")).alias("valence"))
    modifying = modifiers.select("token", F.lit(True).alias("modifies")).distinct()
    return once.join(modifying, "token", "left").where("valence <> 0 or modifies").select("token", "valence")


def read_lexicon(lexicon: DataFrame, modifiers: DataFrame) -> "Lexicon | JoinedLexicon":
    """The lexicon in the form that suits its number of effective words."""
    effective = effective_words(lexicon, modifiers)
    if fits_literal(effective, MAX_LITERAL_ROWS):
        return Lexicon.from_tables(effective, modifiers)
    return JoinedLexicon(effective, modifiers)


class JoinedLexicon:
    """Scores lines like ``Lexicon``, with (token, valence) and (token, kind, weight) kept as tables."""

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame, **rules: object) -> None:
        valence = lexicon.select("token", F.col("valence").cast("double").alias("v"))
        kinds = modifiers.select("token", F.col("kind").alias("k"), F.col("weight").cast("double").alias("w"))
        self.entries = valence.join(kinds, "token", "full")
        self.rules = Lexicon({}, **rules)

    def with_compound(self, df: DataFrame, line: str, out: str = "compound", clean: bool = True) -> DataFrame:
        """Add the compound score of column ``line`` (raw text, or cleaned text
        when ``clean=False``); a null line scores null."""
        text = clean_text(F.col(line)) if clean else F.col(line)
        if df.isStreaming:
            return self._with_looked_up_words(df.withColumn("__words", words(text)), out)
        keyed = df.withColumn("__clean", text).withColumn("__text", F.unhex(F.sha2(F.col("__clean"), 256)))
        scored = self._found(keyed, "at", "v", "k", "w").select("__text", self.rules.compound_of(F.col("info"), F.col("contrast")).alias("__compound"))
        compound = F.when(F.col("__text").isNotNull(), F.coalesce("__compound", F.lit(0.0)))  # a text without words scores 0
        return keyed.join(scored, "__text", "left").select(*df.columns, compound.alias(out))

    def _found(self, keyed: DataFrame, *fields: str) -> DataFrame:
        """The words of every distinct text, in order and with their entries, and the place of its first contrast word."""
        texts = keyed.where(F.col("__text").isNotNull()).select("__text", "__clean").dropDuplicates(["__text"])
        placed = texts.select("__text", F.posexplode(words(F.col("__clean"))).alias("at", "token"))
        return placed.join(self.entries, "token", "left").groupBy("__text").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("info"),
            F.coalesce(F.min(F.when(F.col("token") == self.rules.contrast_word, F.col("at") + 1)), F.lit(0)).alias("contrast"),
        )

    def word_effects(self, df: DataFrame, line: str, group: str) -> DataFrame:
        """What each lexicon word does to the lines of each ``group``: (group, word, occurrences, raised, lowered).

        ``raised`` and ``lowered`` sum the word's positive and negative contributions, after the
        scoring rules, so a negated positive word lowers.  Equal lines of a group are scored once."""
        keyed = df.select(group, clean_text(F.col(line)).alias("__clean"))
        keyed = keyed.withColumn("__text", F.unhex(F.sha2(F.col("__clean"), 256)))
        lines = keyed.groupBy(group, "__text").agg(F.count(F.lit(1)).alias("n"))
        found = self._found(keyed, "at", "v", "k", "w", "token")
        effects = F.arrays_zip(F.col("info.token").alias("word"), F.col("info.v").alias("v"), F.col("effects"))
        found = found.withColumn("effects", self.rules.contributions_of(F.col("info"), F.col("contrast")))
        found = found.select("__text", F.filter(effects, lambda e: e["v"].isNotNull()).alias("known"))
        each = lines.join(found, "__text").select(group, "n", F.inline("known"))
        effect, n = F.col("effects"), F.col("n")
        return each.groupBy(group, "word").agg(
            F.sum("n").alias("occurrences"),
            F.sum(n * F.greatest(effect, F.lit(0.0))).alias("raised"),
            F.sum(n * F.least(effect, F.lit(0.0))).alias("lowered"),
        )

    def _with_looked_up_words(self, df: DataFrame, out: str) -> DataFrame:
        rows = self.entries.toArrow()
        known = {r["token"]: {"v": r["v"], "k": r["k"], "w": r["w"]} for r in rows.to_pylist()}

        @F.pandas_udf(f"array<{FOUND}>")
        def look_up(lines: pd.Series) -> pd.Series:
            return pd.Series([None if line is None else [known.get(word) for word in line] for line in lines], dtype=object)

        contrast = F.array_position("__words", self.rules.contrast_word)
        found = df.withColumn("__info", look_up("__words")).withColumn(out, self.rules.compound_of(F.col("__info"), contrast))
        return found.drop("__words", "__info")
