"""Topic dictionary: ordered topics, each with hashtag-like terms.

A line belongs to the topic of the smallest priority (then smallest topic
name) that has a term occurring as a substring of the lower-cased line.  A
dictionary of up to ``CHAINED_TERMS`` terms is compiled into one
``CASE WHEN contains(...) OR ...`` chain, a codegen-friendly expression that
short-circuits at the first matching topic.  A larger one is searched with
``TermSearch``, whose time per line does not depend on the number of terms.  Both
give the same columns, for tables and streams alike.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.term_search import TermSearch

# Most terms tested one after the other by generated code.
CHAINED_TERMS = 100

_BOUNDARY = ("(^|[^A-Za-z0-9_])", "($|[^A-Za-z0-9_])")


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """True when one of ``terms`` is a substring of ``text``; null for a null text."""
    cond = F.lit(False)
    for term in terms:
        cond = cond | text.contains(term)
    return cond


def _regex_escape(term: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in term)


@dataclass(frozen=True)
class TopicDictionary:
    """Topics in match order, each with its distinct lower-cased terms."""

    topics: tuple[tuple[int, str, tuple[str, ...]], ...]

    @classmethod
    def from_rows(cls, rows) -> "TopicDictionary":
        grouped: dict[tuple[int, str], set[str]] = {}
        for priority, topic, term in rows:
            if priority is not None and topic is not None and term is not None:
                grouped.setdefault((int(priority), topic), set()).add(term.lower())
        return cls(tuple((p, t, tuple(sorted(grouped[p, t]))) for p, t in sorted(grouped)))

    @classmethod
    def from_table(cls, df: DataFrame) -> "TopicDictionary":
        """Read (priority, topic, term) rows; the workers hold them all, however many there are."""
        rows = df.select("priority", "topic", F.lower("term").alias("term")).distinct().toArrow()
        return cls.from_rows(zip(*(rows[c].to_pylist() for c in ("priority", "topic", "term")), strict=True))

    @cached_property
    def terms(self) -> list[str]:
        return sorted({t for _, _, ts in self.topics for t in ts})

    @property
    def chained(self) -> bool:
        """Whether the dictionary is small enough to be compiled into an expression."""
        return len(self.terms) <= CHAINED_TERMS

    @cached_property
    def _search(self) -> TermSearch:
        """All terms, labelled with the places of their topics in match order."""
        places: dict[str, list[int]] = {}
        for place, (_, _, terms) in enumerate(self.topics):
            for term in terms:
                places.setdefault(term, []).append(place)
        return TermSearch(places)

    def _first_match(self, lowered: Column, answers: Sequence[str | int], kind: str) -> Column:
        """The answer of the first topic with a term in ``lowered``, else null."""
        if not self.chained:
            listed = F.from_json(F.lit(json.dumps(list(answers))), f"array<{kind}>")
            return F.get(listed, F.get(self._search.labels_in(lowered), F.lit(0)))
        expr = F
        for (_, _, terms), answer in zip(self.topics, answers, strict=True):
            expr = expr.when(contains_any(lowered, terms), F.lit(answer))
        return (F.lit(None) if expr is F else expr).cast(kind)

    def without_terms(self, line: Column) -> Column:
        """The lower-cased line with every hashtag or other token that holds a term left out."""
        if not self.chained:
            return self._search.without_matching_tokens(F.lower(line))
        tokens = F.split(F.lower(line), r"\s+")
        return F.array_join(F.filter(tokens, lambda token: ~contains_any(token, self.terms)), " ")

    def topic_of(self, line: Column) -> Column:
        """Topic of a raw line, or null when no term occurs in it."""
        return self.topic_of_lowered(F.lower(line))

    def topic_of_lowered(self, lowered: Column) -> Column:
        """Topic of an already lower-cased line."""
        return self._first_match(lowered, [topic for _, topic, _ in self.topics], "string")

    def with_topic(self, df: DataFrame, line: str, out: str = "topic") -> DataFrame:
        """Add the topic of column ``line``.

        The lower-cased line and then the topic of a compiled dictionary come
        out of one-row generators, so each is computed once per line: a later
        filter on the topic is not pushed below them, where it would repeat the
        term tests and the lower-casing for every term."""
        if not self.chained:
            return df.withColumn(out, self.topic_of(F.col(line)))
        low = df.select("*", F.inline(F.array(F.struct(F.lower(F.col(line)).alias("__low")))))
        tagged = low.select("*", F.inline(F.array(F.struct(self.topic_of_lowered(F.col("__low")).alias(out)))))
        return tagged.drop("__low")

    def mentions_any(self, line: Column) -> Column:
        """True when any dictionary term occurs in the lower-cased line (the
        keyword filter in front of topic assignment)."""
        if not self.chained:
            return F.size(self._search.labels_in(F.lower(line))) > 0
        return contains_any(F.lower(line), self.terms)

    def priority_of(self, line: Column) -> Column:
        """Priority of the line's topic, or null when no term occurs in it."""
        return self._first_match(F.lower(line), [priority for priority, _, _ in self.topics], "int")

    def whole_term_priority(self, text: Column) -> Column:
        """Lowest priority among the terms that stand in the text on their own,
        with no ASCII letter, digit or underscore right before or after; else null."""
        lowered = F.lower(text)
        priorities = [priority for priority, _, _ in self.topics]
        if not self.chained:
            places = self._search.labels_in(lowered, whole=True)
            return F.get(F.from_json(F.lit(json.dumps(priorities)), "array<int>"), F.get(places, F.lit(0)))
        expr = F
        for priority in sorted(set(priorities)):
            terms = sorted({t for p, _, ts in self.topics if p == priority for t in ts})
            pattern = "|".join(map(_regex_escape, terms))
            expr = expr.when(lowered.rlike(f"{_BOUNDARY[0]}({pattern}){_BOUNDARY[1]}"), F.lit(priority))
        return (F.lit(None) if expr is F else expr).cast("int")

    def all_topics_of(self, line: Column) -> Column:
        """Distinct names of every topic with a term in the line, in match
        order; the first one is the line's topic."""
        lowered = F.lower(line)
        if not self.chained:
            names = F.from_json(F.lit(json.dumps([topic for _, topic, _ in self.topics])), "array<string>")
            places = F.coalesce(self._search.labels_in(lowered), F.array().cast("array<int>"))
            return F.array_distinct(F.transform(places, lambda place: F.get(names, place)))
        flags = [F.when(contains_any(lowered, terms), F.lit(t)) for _, t, terms in self.topics]
        if not flags:
            return F.array().cast("array<string>")
        return F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull()))
