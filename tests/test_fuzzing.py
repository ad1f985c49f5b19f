"""Batched fuzz tests against pure Python reference implementations. All texts and malformed lines are synthetic."""

import json
import random
import re
from decimal import Decimal, InvalidOperation

from pyspark.sql.functions import col

from flagstone.functions.labels import numeric_label, strict_label
from flagstone.functions.rules import RuleSet
from flagstone.operators.service_lines import parse_results
from flagstone.sources.tables import create_small_df
from tests.odd_rows import HARMLESS_RESULT, HATEFUL_RESULT, result_line


def random_strings(fragments, max_fragments: int, count: int = 4_000) -> list[str]:
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
            for _ in range(count)
        }
    )


def make_string_df(spark, values, column="value"):
    return create_small_df(
        spark, [{column: value} for value in values], f"{column} string"
    )


def test_label_rules(spark):
    def parse_numeric(label):
        stripped = label.strip(" \t\n")
        try:
            number = (
                Decimal(stripped) if re.fullmatch(r"[0-9.e+-]+", stripped) else None
            )
        except InvalidOperation:
            return None
        return int(number) if number is not None and -1 < number < 2 else None

    raw_col = col("value")
    labels_df = make_string_df(
        spark, random_strings("00011..2e+-df \t\n" + chr(0xA0), 5)
    )
    for label, strict, numeric in labels_df.select(
        raw_col, strict_label(raw_col), numeric_label(raw_col)
    ).collect():
        assert (strict, numeric) == (
            {"0": 0, "1": 1}.get(label.strip().replace(".0", "")),
            parse_numeric(label),
        ), label


def test_rule_flags(spark):
    rules = RuleSet()
    cues = [
        "Said",
        "condemn",
        "ed",
        "no",
        "t",
        "n't",
        "just asking",
        "keep our purity",
        "replace them",
    ]
    texts_df = make_string_df(
        spark, random_strings([*cues, *"   \n\r'\"“”’_-2²é😀𐐨", chr(0x301)], 7)
    )

    def matches_whole_word(patterns, text):
        return any(
            re.search(rf"(?<!\w){pattern}(?!\w)", text.lower()) for pattern in patterns
        )

    for text, *flags in texts_df.select(
        "value", *rules.flags(col("value")).values()
    ).collect():
        assert flags == [
            any(
                sum(map(line.count, rules.quote_marks)) > 1 for line in text.split("\n")
            ),
            matches_whole_word(rules.reporting_verbs, text),
            matches_whole_word(rules.condemn_verbs, text),
            any(phrase in text.lower() for phrase in rules.disclaimers),
            matches_whole_word(rules.dogwhistles, text),
            matches_whole_word(rules.negations, text),
        ], text


def test_line_is_readable_iff_it_is_a_single_json_object(spark):
    valid_line = result_line(
        'a"}', HATEFUL_RESULT, HARMLESS_RESULT, extra={"list": [1, {"deep": None}]}
    )
    truncated = [valid_line[:end] for end in range(len(valid_line) + 1)]
    suffixed = [
        prefix + suffix
        for prefix in (valid_line, valid_line[:-1], "")
        for suffix in random_strings([*'{}[],:" 1', "null"], 4, 900)
    ]

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    for with_categories in (False, True):
        for row in parse_results(
            make_string_df(spark, truncated + suffixed, "line"), with_categories
        ).collect():
            assert (row.status != "unreadable") == is_json_object(row.line), row.line
