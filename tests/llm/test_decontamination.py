import pytest

from flagstone.llm.blocks import DocumentBlocks
from flagstone.llm.decontamination import _find_items_by_block, find_benchmark_overlap
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_rows,
    make_docs_df,
    generate_text,
    make_edge_case_corpus,
)
from tests.support import physical_plan

QUESTION = generate_text("question", 40, "south").split()
SHORT_ITEMS = [generate_text(("short", count), count, "east") for count in range(1, 11)]
BENCHMARK_ITEMS = [
    *enumerate(
        [
            " ".join(QUESTION),
            " ".join(QUESTION[20:]),
            generate_text(("passage", 75), 75),
            *SHORT_ITEMS,
            *EDGE_CASE_TEXTS,
        ]
    ),
    (1, generate_text(("passage", 12), 12)),
    (1, generate_text(("passage", 12), 12)),
    (None, generate_text("twice", 15)),
]


@pytest.mark.parametrize(
    "settings",
    [{}, {"max_broadcast_bytes": -1, "block_bytes": 90_000}],
    ids=["broadcast", "joined"],
)
@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["items", "no items"])
def test_benchmark_overlap_matches_reference(spark, settings, items):
    quotes = [
        ", ".join(QUESTION[start : start + count]).title()
        for start in range(31)
        for count in (9, 10)
    ]
    injected_texts = [
        *quotes,
        " ".join(QUESTION[:5]),
        " ".join(QUESTION[5:10]),
        *SHORT_ITEMS,
        "_".join(SHORT_ITEMS),
    ]
    rows = [
        *make_edge_case_corpus(),
        *enumerate(injected_texts, start=900),
        (2_000, f"{generate_text('long', 90_000)} {SHORT_ITEMS[-1]}"),
    ]
    overlap_df = find_benchmark_overlap(
        make_docs_df(spark, rows), make_docs_df(spark, items, "item_id"), **settings
    )
    assert settings or "Exchange" not in physical_plan(overlap_df)
    assert_rows(
        overlap_df.drop("text"),
        [
            (
                doc_id,
                n_words,
                sum(end - start for start, end in spans),
                spans,
                item_ids,
                bool(spans),
            )
            for (doc_id, _), (n_words, spans, item_ids) in zip(
                rows, plain.benchmark_overlap(rows, items)
            )
        ],
    )


def test_short_common_phrases_do_not_produce_candidate_items(spark):
    # Use enough nine-word phrases that some are selected as fingerprints in both items and documents.
    phrases = [generate_text(("stock", i), 9, "south") for i in range(10)]
    items = [(item_id, f" item{item_id} ".join(phrases)) for item_id in range(100)]
    rows = [
        *((doc_id, f" doc{doc_id} ".join(phrases)) for doc_id in range(100)),
        (100, items[7][1]),
    ]
    blocks = DocumentBlocks(
        make_docs_df(spark, rows), "n_hit bigint", block_bytes=5_000
    )
    assert_rows(
        _find_items_by_block(blocks, make_docs_df(spark, items, "item_id"), 10).select(
            "item_id"
        ),
        [(7,)],
    )


def test_supports_string_item_ids(spark):
    items_df = spark.createDataFrame(
        [("b", "One two"), ("a", "two-three")], "item_id string, text string"
    )
    overlap_df = find_benchmark_overlap(
        make_docs_df(spark, [(1, "one TWO three four")]), items_df
    )
    assert_rows(overlap_df.select("n_hit", "items"), [(3, ["a", "b"])])
