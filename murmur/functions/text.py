"""Text expressions: lines, tokens, hashtags, mentions and cleaning.

All functions map columns to columns and stay inside Spark's built-in
expressions, so they fuse into whole-stage code generation (the array
``filter`` lambdas are the only interpreted part).

Conventions shared by every job:

* A post is split into lines at every CRLF, CR or LF; blank lines count.
* Tokens are the pieces of a line between single space characters (U+0020);
  empty pieces are dropped and punctuation or tabs stay attached, so
  ``#tag,`` and ``#a#b`` are tokens of their own.
* A hashtag is a token that starts with ``#`` and has one more character at
  least, lower-cased and otherwise unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CRLF first so it counts as one break.
LINE_BREAK = r"\r\n|\r|\n"

# Separators between tokens of a whole post.  Splitting on any line break
# character or the space gives the same non-empty pieces as splitting into
# lines first and then on spaces.
TOKEN_SEPARATOR = r"[ \r\n]"

# Cleaning pattern applied in one left-to-right pass, earlier forms first:
# a mention ('@' plus ASCII letters or digits), one character other than an
# ASCII letter, digit, space or tab, or a link (word characters, '://', and
# everything up to white space, which in some scripts is wider than ASCII).
CLEAN_PATTERN = r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|(\w+://[^\s\p{Z}\x{1C}-\x{1F}\x{85}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: Column | str) -> Column:
    """Array of the lines of ``text``, blank lines included."""
    return F.split(_col(text), LINE_BREAK)


def join_lines(text: Column | str) -> Column:
    """Replace each line break by one space, giving the post as one line."""
    return F.regexp_replace(_col(text), LINE_BREAK, " ")


def tokens(text: Column | str) -> Column:
    """Array of the non-empty space-separated tokens of a line or post."""
    return F.filter(F.split(_col(text), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def is_hashtag(token: Column) -> Column:
    return token.startswith("#") & (F.char_length(token) >= 2)


def hashtags(text: Column | str) -> Column:
    """Array of the lower-cased hashtags of a line or post, repeats kept."""
    return F.transform(F.filter(tokens(text), is_hashtag), F.lower)


def hash_tokens(text: Column | str) -> Column:
    """Array of lower-cased tokens containing ``#`` anywhere, repeats kept."""
    return F.transform(F.filter(tokens(text), lambda t: t.contains("#")), F.lower)


def mention_handles(text: Column | str) -> Column:
    """Lower-cased handles of the ``@`` tokens of a post, repeats kept.

    The handle is the longest run of ASCII letters, digits and underscores
    right after the ``@``; tokens with an empty run are dropped.
    """
    handles = F.transform(
        F.filter(tokens(text), lambda t: t.startswith("@")),
        lambda t: F.lower(F.regexp_extract(t, r"^@([A-Za-z0-9_]*)", 1)),
    )
    return F.filter(handles, lambda h: h != F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Lower-case, strip mentions, links and symbols, collapse white space.

    Null stays null.  The result holds only ``a-z``, ``0-9`` and single
    spaces, with no leading or trailing space.
    """
    replaced = F.regexp_replace(F.lower(_col(text)), CLEAN_PATTERN, " ")
    return F.trim(F.regexp_replace(replaced, r"[ \t]+", " "))


def words(clean: Column | str) -> Column:
    """Scoring tokens of cleaned text: split on spaces, one-letter words dropped."""
    return F.filter(F.split(_col(clean), " "), lambda w: F.char_length(w) > 1)
