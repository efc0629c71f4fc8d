"""Clean, truncate and tokenise OCR text."""

from collections.abc import Collection
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# Unicode whitespace plus the four ASCII separators. Spark's `trim` only removes spaces, but OCR
# output ends in a form feed.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A token is a sequence of two or more letters, numbers or underscores, in any Unicode script.
# `Tokens.java` produces the same tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Matches token characters and the spaces between them, giving far fewer matches per page.
# Java uses a lookup table for explicitly listed characters, which is much faster than matching
# by Unicode category.
PHRASE_PATTERN = rf"(?>[{ascii_lowercase}{digits}_ ]+|[\p{{L}}\p{{N}}]+)++"


def strip_text(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character. Return false for null."""
    return text.isNotNull() & text.rlike(f"[^{WHITE_SPACE}]")


def clean_ocr_text(text: Column) -> Column:
    """Trim `text` and replace each newline with a space, preserving repeated spaces."""
    return replace(strip_text(text), lit("\n"), lit(" "))


def text_snippet(text: Column, length: int, always_mark: bool = False) -> Column:
    """Return the first `length` characters, adding '...' if truncated or `always_mark` is set."""
    snippet = concat(substring(text, 1, length), lit("..."))
    return (
        snippet
        if always_mark
        else when(F.length(text) > length, snippet).otherwise(text)
    )


def lower_text(text: Column) -> Column:
    """Lowercase `text` for tokenisation, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def tokenize(text: Column) -> Column:
    """Extract lowercase tokens, preserving order and duplicates. Return an empty array for null."""
    return regexp_extract_all(lower_text(text), lit(TOKEN_PATTERN), 0)


def normalize_for_tokenization(text: Column) -> Column:
    """Normalise `text` to space-separated lowercase tokens. Single characters may remain."""
    return concat_ws(" ", regexp_extract_all(lower_text(text), lit(PHRASE_PATTERN), 0))


def is_stop_word(token: Column, stop_words: Collection[str]) -> Column:
    """Check whether `token` is in `stop_words`."""
    return token.isin(sorted(stop_words)) if stop_words else lit(False)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from `tokens`, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~is_stop_word(token, stop_words))
