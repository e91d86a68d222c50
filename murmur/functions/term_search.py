"""Search of texts for many terms at once.

A chain of ``contains`` tests reads the text once per term.  The automaton of
Aho and Corasick reads it once for all of them, however many there are and
however they overlap.  It runs in Python workers over Arrow batches, and works on
streams as on tables.  Every worker builds it once and keeps it; it takes about
400 bytes for each term of ten characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTERS = frozenset("0123456789_abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_BETWEEN_WORDS = re.compile(r"(?<![A-Za-z0-9_])(?![A-Za-z0-9_])")
_WHITE_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")

# The automata that this process built last, by their terms.
_BUILT: dict[str, object] = {}
_KEPT_AUTOMATA = 2


def _automaton(key: str, entries: list[tuple[str, tuple[int, ...]]]):
    import ahocorasick

    if key not in _BUILT:
        while len(_BUILT) >= _KEPT_AUTOMATA:
            _BUILT.pop(next(iter(_BUILT)))
        built = ahocorasick.Automaton()
        for term, labels in entries:
            built.add_word(term, (len(term), labels))
        if entries:
            built.make_automaton()
        _BUILT[key] = built
    return _BUILT[key]


class TermSearch:
    """Terms with integer labels, to be found as substrings; case matters.

    An empty term occurs in every text."""

    def __init__(self, labels: Mapping[str, Iterable[int]]) -> None:
        self.everywhere = tuple(labels.get("", ()))
        self.entries = sorted((term, tuple(found)) for term, found in labels.items() if term)
        self.key = hashlib.blake2b(repr(self.entries).encode()).hexdigest()

    def _per_text(self, answer: Callable, returns: str) -> Callable[[Column], Column]:
        """A column function that hands each text and the automaton to ``answer``; null stays null."""
        key, entries = self.key, self.entries

        def found(texts: pd.Series) -> pd.Series:
            automaton = _automaton(key, entries)
            return pd.Series([None if text is None else answer(automaton, text) for text in texts], dtype=object)

        # Not deterministic on paper only: filters on the result must not repeat the search.
        return F.pandas_udf(found, returns).asNondeterministic()

    def labels_in(self, text: Column, whole: bool = False) -> Column:
        """Sorted distinct labels of the terms that occur in ``text``.

        ``whole`` asks for an occurrence without an ASCII letter, digit or
        underscore right before or after it."""
        everywhere, any_term = self.everywhere, bool(self.entries)

        def answer(automaton, text: str) -> list[int]:
            labels = set(everywhere if not whole or _BETWEEN_WORDS.search(text) else ())
            for end, (length, found) in automaton.iter(text) if any_term else ():
                if whole:
                    first = end - length
                    if first >= 0 and text[first] in WORD_CHARACTERS or text[end + 1 : end + 2] in WORD_CHARACTERS:
                        continue
                labels.update(found)
            return sorted(labels)

        return self._per_text(answer, "array<int>")(text)

    def terms_in(self, text: Column) -> Column:
        """Sorted distinct terms that occur in ``text``, the empty one aside."""
        any_term = bool(self.entries)

        def answer(automaton, text: str) -> list[str]:
            return sorted({text[end + 1 - length : end + 1] for end, (length, _) in automaton.iter(text)}) if any_term else []

        return self._per_text(answer, "array<string>")(text)

    def without_matching_tokens(self, text: Column) -> Column:
        """``text`` without the pieces between white space in which a term occurs, joined by single spaces."""
        everywhere, any_term = self.everywhere, bool(self.entries)

        def answer(automaton, text: str) -> str:
            free = lambda token: not everywhere and not (any_term and next(automaton.iter(token), None))
            return " ".join(filter(free, _WHITE_SPACE.split(text)))

        return self._per_text(answer, "string")(text)
