"""Column expressions for text: the feature tokenizer, abstract cleaning and blank tests.

Everything here is a native Spark expression, so it runs inside whole-stage code
generation (or the interpreted higher-order-function path) without a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters the tokenizer splits on: space, tab, newline, vertical tab,
# form feed and carriage return. This is Java's ASCII-only \s, written out so the
# rule does not depend on regex flags. No-break and other Unicode spaces are not in it.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# The same characters as they are, for trimming.
SEPARATORS = " \t\n\x0b\x0c\r"

# A word of a cleaned abstract: a maximal run of Unicode letters, digits and dashes.
WORD_PATTERN = "[\\p{L}\\p{N}-]+"


def tokenize(text: Column | str) -> Column:
    """Lowercase ``text`` and split it at every single separator character.

    The rule the pair features use: trailing separators are removed first, so a
    run of k separators inside the text gives k-1 empty tokens and leading white
    space gives one leading empty token. The empty string gives ``[""]``; text made
    only of separators gives ``[]``; null gives ``[]``. Punctuation stays attached.

    Splitting at a class of characters is much faster than first mapping them all to spaces.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(F.lower(c), F.lit(SEPARATORS))
    empty = F.array().cast("array<string>")
    return (
        F.when(c.isNull(), empty)
        .when((trimmed == F.lit("")) & (c != F.lit("")), empty)
        .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1))
    )


def normalize_text(text: Column | str, stopwords: Iterable[str]) -> Column:
    """Clean raw text to lowercase words without stopwords or punctuation.

    Words are the maximal runs of Unicode letters, digits and dashes of the
    lowercased text; dashes at either end of a word are removed and a word left
    empty is dropped, as is any word equal to a (lowercased) stopword. The kept
    words are joined with single spaces. Null stays null; text without words
    becomes ``""``. ``stopwords`` must be a small, bounded list: it is inlined
    into the expression.
    """
    c = F.col(text) if isinstance(text, str) else text
    stop = F.array(*[F.lit(w.lower()) for w in sorted(set(stopwords))]).cast("array<string>")
    words = F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)
    trimmed = F.transform(words, lambda w: F.regexp_replace(w, "^-+|-+$", ""))
    kept = F.filter(trimmed, lambda w: (w != F.lit("")) & ~F.array_contains(stop, w))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(kept, " "))


def is_blank(text: Column | str) -> Column:
    """True when text is null, empty, or only white space of any Unicode kind."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNull() | c.rlike("^\\p{IsWhite_Space}*$")


def default_stopwords() -> list[str]:
    """Spark's built-in English stopword list, for cleaning text when no list is given."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))
