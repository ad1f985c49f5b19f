"""A small dataset of edge cases. All texts and malformed lines are synthetic."""

import json
from datetime import timedelta
from itertools import cycle, product

from tests.support import START

NAN, INFINITY = float("nan"), float("inf")

TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "good good good good",
    "bad apple bad apple",
    "GOOD day, the café is open",
    "the cafe\u0301 is ｇｏｏｄ and ﬁne²",
    "bad\u00a0apple\r\nthe end\r",
    'He said "bad apple" and condemned it',
    "I'm not racist but the apple is bad",
    "honest question: replace them, not us",
    "we don't and it's a good-day",
    'one "quote\nanother" line \\ backslash\\',
    "#null",
    "null",
    "Змей 😀 λόγε ヌモ under_score 42",
    "up down",
    "the bad " * 400 + "good apple",
]

RAW_LABELS = [
    "0",
    "1",
    "0",
    "1",
    "0",
    " 1",
    "1.0",
    "0.0",
    ".01",
    "1.00",
    "01",
    "+1",
    "0.7",
    "-0.4",
    "1.9",
    "-1",
    "1e0",
    "1e30",
    "1f",
    "0d",
    "0,0",
    "nan",
    "inf",
    "1.",
    ".5",
    "0\t",
    "\u00a01",
    "1.0\r",
    "0\n",
    "1..00",
    "１",
    "2",
    "hate",
    "",
    " ",
    None,
]
YES_NO_LABELS = [
    "true",
    "FALSE",
    " Yes ",
    "no\t",
    "\u2003no",
    "1",
    "0",
    "1.0",
    "y",
    "maybe",
    "",
    None,
]


def result_line(custom_id, *results, **extra_fields) -> str:
    return json.dumps(
        {
            "custom_id": custom_id,
            "response": {"body": {"results": list(results)}},
            **extra_fields,
        }
    )


def error_line(custom_id) -> str:
    return json.dumps(
        {"custom_id": custom_id, "error": {"code": "timeout", "message": "gave up"}}
    )


HATEFUL_RESULT = {
    "flagged": True,
    "categories": {"hate": True, "a/b.c-d": False},
    "category_scores": {"hate": 1, "x": 2e-7},
}
HARMLESS_RESULT = {
    "flagged": False,
    "categories": {"hate": False, "unsure": None},
    "category_scores": None,
}

MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "[]",
    "42",
    "plain text",
    '"a string"',
    f"[{result_line('a', HATEFUL_RESULT)}]",
    result_line("a", HATEFUL_RESULT)[:-1],
    result_line("a", HATEFUL_RESULT)[:70],
    result_line("a", HATEFUL_RESULT) + " trailing",
    result_line("a", HATEFUL_RESULT) + "}",
    result_line("a", HATEFUL_RESULT) + "]}",
    result_line("a", HATEFUL_RESULT) + '],"more":[{"k":1}',
    result_line("a", HATEFUL_RESULT) + ',{}],"more":[{"k":1}',
    result_line("a", HATEFUL_RESULT) + '],"complete":true}',
    result_line("a", HATEFUL_RESULT) * 2,
    result_line("a", HATEFUL_RESULT) + "," + result_line("b", HATEFUL_RESULT),
    "{'custom_id': 'a'}",
]
RESULT_LINES = [
    result_line("a", HATEFUL_RESULT),
    result_line("a", HATEFUL_RESULT),
    result_line("a", HARMLESS_RESULT, HATEFUL_RESULT),
    result_line("b", HARMLESS_RESULT, extra=[{"custom_id": "a"}]),
    result_line("B", HATEFUL_RESULT),
    result_line("b ", HATEFUL_RESULT),
    result_line("c"),
    result_line("d", {"flagged": None, "category_scores": {"only_here": None}}),
    result_line("e", None, HATEFUL_RESULT),
    result_line("failed", HATEFUL_RESULT),
    result_line("blank", HARMLESS_RESULT),
    result_line("unknown", {"flagged": True, "categories": {"unmatched": True}}),
    result_line(None, HATEFUL_RESULT),
    ' { "response" : null , "custom_id" : "c" } \r',
    '{"custom_id": "c", "response": {"body": {}}}',
    "{}",
    *MALFORMED_LINES,
]
ERROR_LINES = [
    *map(error_line, ["failed", "failed", "lost", "unknown", None]),
    "{}",
    error_line("a")[:-3],
    "",
]

_PROBABILITIES = [0.0, -0.0, 0.3, 0.4, 0.5, 0.55, 0.59996, 0.6, 1.0, None, NAN, 1.5]
_SCORES = list(product(_PROBABILITIES, [0.4, 0.55, 0.9, None], _PROBABILITIES))


def _make_line_rows(lines: list[str]) -> list[tuple]:
    return [
        (index, START + timedelta(hours=index % 2), line)
        for index, line in enumerate(lines)
    ]


def _make_post_rows(labels: list) -> list[tuple]:
    return [(3 * index - 5, *pair) for index, pair in enumerate(product(TEXTS, labels))]


_REQUESTS = [
    (1, 7, START, None, TEXTS[1:]),
    (2, None, START, 1, ["good", "good", ""]),
    (3, 7, START, 0, ["bad apple"]),
    (4, 7, START, 1001, ["bad apple"]),
    (5, 7, START, 1000, []),
    (6, 7, START, None, None),
    (7, 7, START, -3, ["good", None]),
    (8, 8, START, 7, ["good"] * 500),
    (9, 8, START, None, ["bad"] * 501),
    (10, 8, START, None, ["bad", "good day"] * 500),
    (11, 8, START, 1000, ["apple"] * 1001),
]

DATA_TABLES = {
    "labelled_posts": _make_post_rows(RAW_LABELS),
    "holdout_posts": _make_post_rows(["0", "1", "1.0", None])[::3],
    "legacy_posts": _make_post_rows(YES_NO_LABELS),
    "text_map": [
        *[("a", TEXTS[9])] * 2,
        ("a", TEXTS[8]),
        ("b", " "),
        *(
            (custom_id, f"text {custom_id}")
            for custom_id in ["c", "d", "e", "failed", "lost", "silent", ""]
        ),
        ("blank", ""),
        ("blank", None),
    ],
    "result_lines": _make_line_rows(RESULT_LINES),
    "error_lines": _make_line_rows(ERROR_LINES),
    "predict_requests": _REQUESTS + _REQUESTS[::2],
    "score_log": [
        (
            1000 - index,
            client_id,
            START + timedelta(minutes=20 * index),
            text,
            *scores,
            flagged,
        )
        for index, (scores, client_id, text, flagged) in enumerate(
            zip(
                _SCORES,
                cycle([1, 1, 2, None, 1, 3, 1]),
                cycle(TEXTS),
                cycle([True, False, None, False, None]),
            )
        )
    ],
    "embeddings": list(
        enumerate(
            [
                [3.0, 4.0],
                [0.0, 0.0],
                [],
                None,
                [1.0, None],
                [1.0, NAN],
                [-INFINITY],
                [-2.0],
                [1e30, 1e30, 0.0],
            ]
        )
    ),
}


def _make_tree_rows(
    model: str, tree_id: int, base_id: int, root: tuple, inner: tuple, leaves: tuple
) -> list[tuple]:
    """Build a tree whose root has a split node on the left and a leaf on the right. Node IDs are not in tree order."""
    return [
        (
            base_id + 4,
            model,
            tree_id,
            True,
            False,
            *root,
            base_id + 3,
            base_id + 2,
            0.0,
        ),
        (base_id + 3, model, tree_id, False, False, *inner, base_id, base_id + 1, 0.0),
        *(
            (node, model, tree_id, False, True, "", -1, 0.0, node, node, leaf)
            for node, leaf in enumerate(leaves, base_id)
        ),
    ]


MODEL_TABLES = {
    "stop_words": [("the",), ("is",), ("and",)],
    "token_vectors": [
        ("good", [1.0, 0.0, 0.25]),
        ("bad", [-1.0, 0.5, 0.0]),
        ("apple", [0.0, 1.0, -0.5]),
        ("cafe", [0.5, 0.5, 0.5]),
        ("up", [0.0, 0.0, 1.0]),
        ("down", [0.0, 0.0, -1.0]),
    ],
    "linear_terms": [
        ("(intercept)", 1.0, -0.25),
        ("good", 1.5, -2.0),
        ("bad", 2.0, 3.0),
        ("bad apple", 3.0, 1.0),
        ("good good", 4.0, -0.5),
        ("cafe", 2.5, 0.25),
        ("fine2", 5.0, -1.0),
    ],
    "tree_nodes": [
        *_make_tree_rows(
            "boost_tfidf",
            2,
            10,
            ("not in vocabulary", -1, 0.1),
            ("good", -1, 1.0),
            (0.1, -0.7, 9.0),
        ),
        *_make_tree_rows(
            "boost_tfidf", 1, 20, ("bad", -1, 0.3), ("cafe", -1, 0.0), (9.0, -0.4, 1.2)
        ),
        (30, "boost_tfidf", 3, True, True, "", -1, 0.0, 30, 30, 0.05),
        *_make_tree_rows(
            "boost_semantic", 1, 40, ("", 0, 0.0), ("", 1, 0.6), (0.8, 1.5, -0.6)
        ),
        *_make_tree_rows(
            "boost_semantic", 2, 50, ("", 2, 0.1), ("", 1, 0.2), (0.3, 0.2, -0.9)
        ),
    ],
}
