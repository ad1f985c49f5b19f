"""Keyword and pattern rules that scale the models' hate probability up or down."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, lit, lower, when

from flagstone.functions.numbers import clip
from flagstone.functions.text import NON_WORD_CHARACTER, WORD_CHARACTER

FLAGS = (
    "in_quotes",
    "has_reporting_verb",
    "has_condemn_verb",
    "has_disclaimer",
    "has_dogwhistle",
    "has_negation",
)


@dataclass(frozen=True)
class RuleSet:
    """Rule patterns and their scaling factors. Extend a list or tune a factor with `dataclasses.replace`."""

    # Patterns must be lowercase. Dogwhistles are regular expressions; all others are literals.
    quote_marks: str = "\"'“”"
    reporting_verbs: tuple[str, ...] = (
        "said",
        "stated",
        "reported",
        "claimed",
        "wrote",
        "tweeted",
        "noted",
        "added",
        "commented",
        "explained",
        "replied",
    )
    condemn_verbs: tuple[str, ...] = (
        "condemn",
        "condemned",
        "denounced",
        "criticized",
        "criticise",
    )
    disclaimers: tuple[str, ...] = (
        "i'm not racist",
        "not racist but",
        "not to be racist",
        "i'm not saying",
        "just asking",
        "honest question",
    )
    dogwhistles: tuple[str, ...] = (
        "they (don't|dont) belong",
        "(our|my) country was better",
        "(keep|preserve) (our|the) (culture|country|heritage|purity)",
        "replace them",
        "go back to where they came",
    )
    negations: tuple[str, ...] = ("no", "not", "never", "n't")

    # The factor each matching rule applies to the probability, and the bounds on their product.
    reported_speech_factor: float = 0.5
    condemnation_factor: float = 0.6
    disclaimer_factor: float = 1.15
    dogwhistle_factor: float = 1.25
    negation_factor: float = 0.8
    min_multiplier: float = 0.4
    max_multiplier: float = 1.6

    def flags(self, text: Column) -> dict[str, Column]:
        """Return one boolean column per name in `FLAGS`. All flags are false for null text."""
        lower_text = lower(coalesce(text, lit("")))
        return {
            "in_quotes": _has_mark_pair_on_line(lower_text, self.quote_marks),
            "has_reporting_verb": _has_word(lower_text, self.reporting_verbs),
            "has_condemn_verb": _has_word(lower_text, self.condemn_verbs),
            "has_disclaimer": _contains_any(lower_text, self.disclaimers),
            "has_dogwhistle": _matches_whole_word(lower_text, self.dogwhistles),
            "has_negation": _has_word(lower_text, self.negations),
        }

    def multiplier(self) -> Column:
        """Return the clipped product of the factors of all matching rules. Requires the `FLAGS` columns."""
        factors = {
            "in_quotes AND has_reporting_verb": self.reported_speech_factor,
            "has_condemn_verb AND has_reporting_verb": self.condemnation_factor,
            "has_disclaimer": self.disclaimer_factor,
            "has_dogwhistle": self.dogwhistle_factor,
            "has_negation AND NOT has_dogwhistle": self.negation_factor,
        }
        product = lit(1.0)
        for condition, factor in factors.items():
            product = product * when(expr(condition), factor).otherwise(1.0)
        return clip(product, self.min_multiplier, self.max_multiplier)


def _contains_any(text: Column, phrases: Sequence[str]) -> Column:
    return reduce(operator.or_, map(text.contains, phrases), lit(False))


def _matches_whole_word(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether any pattern matches between Unicode-aware word boundaries."""
    if not patterns:
        return lit(False)
    return concat(lit(" "), text).rlike(
        f"{NON_WORD_CHARACTER}(?:{'|'.join(patterns)})(?!{WORD_CHARACTER})"
    )


def _has_word(text: Column, words: Sequence[str]) -> Column:
    # Prefilter by substring: it is several times cheaper than the regex and rules out most texts.
    return _contains_any(text, words) & _matches_whole_word(
        text, [re.escape(word) for word in words]
    )


def _has_mark_pair_on_line(text: Column, marks: str) -> Column:
    if not marks:
        return lit(False)
    escaped_marks = re.escape(marks)
    return _contains_any(text, marks) & text.rlike(
        f"[{escaped_marks}][^{escaped_marks}\\n]*[{escaped_marks}]"
    )
