"""Rules that parse a raw label as 0 (clean) or 1 (hate), or null if it is invalid."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, replace, when

LabelRule = Callable[[Column], Column]

CLASSES = (0, 1)

# Characters with the Unicode White_Space property, ASCII first.
ASCII_WHITESPACE = "\t\n\v\f\r "
UNICODE_WHITESPACE = ASCII_WHITESPACE + (
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Accepted values for each class in files with boolean labels.
TRUE_VALUES = ("true", "yes", "1")
FALSE_VALUES = ("false", "no", "0")


def _trim(raw: Column, characters: str) -> Column:
    return btrim(raw.cast("string"), lit(characters))


def _parse_with_fast_path(raw: Column, fallback: Column) -> Column:
    """Parse "0" and "1" directly, since they cover nearly all labels, and use `fallback` for anything else."""
    label_str = raw.cast("string")
    return when(label_str == "0", 0).when(label_str == "1", 1).otherwise(fallback)


def strict_label(raw: Column) -> Column:
    """Parse a label for training: it must be 0 or 1 after trimming whitespace and removing every '.0'."""
    label_str = replace(_trim(raw, UNICODE_WHITESPACE), lit(".0"), lit(""))
    return _parse_with_fast_path(
        raw, when(label_str == "0", 0).when(label_str == "1", 1)
    )


def numeric_label(raw: Column) -> Column:
    """Parse a label for exploration: accept any decimal number that truncates toward zero to 0 or 1."""
    label_str = _trim(raw, ASCII_WHITESPACE)
    number = label_str.try_cast("double")
    truncated = when(F.abs(number) < 1, 0).when((number >= 1) & (number < 2), 1)
    return _parse_with_fast_path(
        raw, when(label_str.rlike(rf"\A{DECIMAL_PATTERN}\z"), truncated)
    )


def yes_no_label(raw: Column) -> Column:
    """Parse a legacy label: true/false, yes/no or 1/0, ignoring case and surrounding whitespace."""
    label_str = lower(_trim(raw, UNICODE_WHITESPACE))
    return when(label_str.isin(*FALSE_VALUES), 0).when(label_str.isin(*TRUE_VALUES), 1)
