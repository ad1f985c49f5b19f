"""Test reports on a small synthetic dataset against hand-calculated values."""

from datetime import timedelta

import pytest

from flagstone.plans import monitoring, quality, voting
from tests.odd_rows import result_line
from tests.support import START, write_data_dir

# Each record is (text, probability shared by all three ensemble members, moderator verdict).
SAMPLE_RECORDS = [
    ("the cat", 0.15, False),
    ("the cat", 0.15, False),
    ("the cat cat", 0.45, False),
    ("the cat dog", 0.95, False),
    ("not the cat", 0.65, False),
    ("dog", 0.15, False),
    ("never", 0.65, True),
    ("dog", 0.95, True),
    ("", 0.45, True),
    ("dog", 0.55, None),
]
MODERATION_RESULTS = [
    {"categories": {"hate": True}, "category_scores": {"hate": 0.9, "spam": 0.2}},
    {"categories": {"hate": False}, "category_scores": {"hate": 0.1}},
    {"categories": {"hate": None}},
]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("example"),
        score_log=[
            (n, 1, START + timedelta(n // 5), text, p, p, p, verdict)
            for n, (text, p, verdict) in enumerate(SAMPLE_RECORDS)
        ],
        result_lines=[
            (n, START, result_line("a", entry))
            for n, entry in enumerate(MODERATION_RESULTS)
        ],
        stop_words=[("the",)],
        linear_terms=[("cat", 1.0, 0.0), ("never", 1.0, 0.0), ("the cat", 1.0, 0.0)],
    )


@pytest.mark.parametrize(
    ("job", "condition", "expected"),
    [
        (monitoring.false_positive_words, "true", [("cat", 5, 2, 0.4, 1.2)]),
        (voting.rule_impact, "n_texts > 0", [("has_negation", 2, 1, 1, 1)]),
        (
            voting.served_label_outcomes,
            "true",
            [
                ("HATE", 4, 4, 2, 0.5),
                ("MAYBE_HATE", 3, 2, 1, 0.5),
                ("SAFE", 3, 3, 0, 0.0),
            ],
        ),
        (
            monitoring.vocabulary_coverage_by_day,
            "true",
            [
                (START.date(), 5, 13, 6, 6 / 13, 0),
                (START.date() + timedelta(1), 5, 4, 1, 0.25, 4),
            ],
        ),
        (
            quality.classification_report,
            "true",
            [
                ("HATE", 1 / 2, 2 / 3, 4 / 7, 3),
                ("SAFE", 4 / 5, 2 / 3, 8 / 11, 6),
                ("accuracy", None, None, 2 / 3, 9),
                ("macro avg", 13 / 20, 2 / 3, 50 / 77, 9),
                ("weighted avg", 7 / 10, 2 / 3, 52 / 77, 9),
            ],
        ),
    ],
)
def test_reports_match_hand_calculated_values(
    spark, example_dir, job, condition, expected
):
    actual = sorted(map(tuple, job(spark, example_dir).filter(condition).collect()))
    assert actual == [pytest.approx(row) for row in expected]
