"""Text normalization, tokenization and n-gram extraction for models and reports."""

from __future__ import annotations

import sys
import unicodedata
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    get,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"


def has_text(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def _build_combining_mark_pattern() -> str:
    """Build a regex for marks with a non-zero combining class, which excludes vowel signs and variation selectors."""
    code_points = [
        ord(mark)
        for mark in filter(unicodedata.combining, map(chr, range(sys.maxunicode)))
    ]
    runs = (
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    # Check the Unicode category first; it is much faster than scanning the ranges.
    return (
        r"(?=\p{M})["
        + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
        + "]"
    )


_COMBINING_MARK_PATTERN = _build_combining_mark_pattern()


def normalize(text: Column) -> Column:
    """Lowercase the text, apply NFKD decomposition and strip combining marks.

    Spark has no function for Unicode normalization, but it bundles ICU, whose static method keeps the
    work in the JVM. ASCII-only text skips the call. Spark allows such calls in projections and
    filters only, so select the result as a column before grouping or joining on it.
    """
    lower_text = lower(text)
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), lower_text, lit(True)
    )
    has_non_ascii = octet_length(text) > length(text)
    return when(
        has_non_ascii, regexp_replace(decomposed, _COMBINING_MARK_PATTERN, "")
    ).otherwise(lower_text)


def extract_words(text: Column) -> Column:
    """Extract all maximal runs of two or more Unicode letters, numbers or underscores, in order."""
    return regexp_extract_all(text, lit(WORD_CHARACTER + "{2,}"), 0)


def tokens(text: Column) -> Column:
    """Tokenize text for the models: lowercase words with accents stripped."""
    return extract_words(normalize(text))


def words(text: Column) -> Column:
    """Tokenize text for reports: lowercase words with accents preserved."""
    return extract_words(lower(text))


def bigrams(unigrams: Column) -> Column:
    """Join each pair of adjacent tokens in an array column with a space."""
    next_tokens = F.slice(unigrams, 2, array_size(unigrams))
    return transform(
        next_tokens, lambda token, index: concat(get(unigrams, index), lit(" "), token)
    )


def terms(unigrams: Column, max_ngram: int = 2) -> Column:
    """Return the tokens of an array column, followed by their bigrams if `max_ngram` is 2."""
    if max_ngram not in (1, 2):
        raise ValueError(f"max_ngram must be 1 or 2, not {max_ngram}")
    return unigrams if max_ngram == 1 else concat(unigrams, bigrams(unigrams))


def preview(text: Column, max_chars: int) -> Column:
    """Truncate text to `max_chars` characters for display alongside a result."""
    return substring(text, 1, max_chars)
