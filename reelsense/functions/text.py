"""Tokenising expressions. All run inside the JVM as built-in column functions.

Tokens are the maximal runs of ASCII letters, digits and ``_`` of the
lower-cased text, after markup is removed. Java regular expressions are ASCII
by default, so accented letters split words ("Café" gives "caf").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsense.functions.stopwords import ENGLISH_STOP_WORDS

WORD_PATTERN = "[A-Za-z0-9_]+"
# One tag at a time: a '<' up to the next '>' with no '<' or '>' inside.
TAG_PATTERN = "<[^<>]*>"
# Literal greedy rule: within a line, from the first '<' to the last '>' after it.
# Java's '.' stops at \n, \r, U+0085, U+2028 and U+2029, which are the line breaks.
GREEDY_PATTERN = "<.*>"

MARKUP_MODES = ("tag", "greedy")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip_markup(text, markup: str = "tag") -> Column:
    """Replace markup spans by a space, one tag at a time or greedily per line."""
    if markup not in MARKUP_MODES:
        raise ValueError(f"markup must be one of {MARKUP_MODES}, got {markup!r}")
    pattern = TAG_PATTERN if markup == "tag" else GREEDY_PATTERN
    return F.regexp_replace(_col(text), pattern, " ")


def tokenize(text, markup: str = "tag") -> Column:
    """Lower-case word tokens of a text column; null or token-free text gives []."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(strip_markup(lowered, markup), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, keeping order and repeats (unlike array_except)."""
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def is_stop_word(term, stop_words=ENGLISH_STOP_WORDS) -> Column:
    return _col(term).isin(list(stop_words))


def bigrams(terms) -> Column:
    """Space-joined pairs of consecutive terms; empty below two terms."""
    arr = _col(terms)
    n = F.size(arr)
    pairs = F.zip_with(F.slice(arr, 1, n - 1), F.slice(arr, 2, n - 1),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def file_name(path) -> Column:
    """Last path component."""
    return F.substring_index(_col(path), "/", -1)
