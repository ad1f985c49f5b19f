import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagstone.llm import suffix_array
from flagstone.llm.blocks import DocumentBlocks
from flagstone.llm.suffix_array import remove_repeated_bytes, build_suffix_array
from flagstone.llm.suffix_trees import Subtree, remove_repeated_passages
from tests.llm import plain
from tests.llm.samples import (
    assert_rows,
    apply_random_edits,
    make_docs_df,
    generate_text,
    make_edge_case_corpus,
)
from tests.support import physical_plan


def assert_bytes_removed(spark, rows, width=50, *bounds):
    deduped_df = remove_repeated_bytes(make_docs_df(spark, rows), width, *bounds)
    reference = plain.remove_repeated_spans(rows, plain.utf8, width)
    assert_rows(
        deduped_df,
        [
            (*row, n, n - len(remaining), spans, bytes(remaining))
            for row, (n, spans, remaining) in zip(rows, reference)
        ],
    )


def assert_words_removed(spark, rows, width=50, *bounds):
    deduped_df = remove_repeated_passages(make_docs_df(spark, rows), width, *bounds)
    reference = plain.remove_repeated_spans(rows, plain.words, width)
    expected = [
        (*row, n, n - len(remaining), spans, " ".join(remaining))
        for row, (n, spans, remaining) in zip(rows, reference)
    ]
    assert_rows(deduped_df, expected)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 30]), min_size=1
    ),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_to_given_depth(fragments, depth):
    text = b"".join(fragments)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SUFFIXES_PER_WAVE", 16)
        order = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [(text[start:] + bytes(depth))[:depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 256]), max_size=5), min_size=1, max_size=12
    ),
    st.integers(0, 6),
)
def test_leaves_share_ancestor_at_depth_iff_prefixes_match(paths, depth):
    ancestors = Subtree(
        np.array([path + [-1] * (5 - len(path)) for path in paths], np.int32)
    ).ancestors(depth)
    for i in range(len(paths)):
        for j in range(i):
            shares_prefix = (
                len(paths[i]) >= depth and paths[i][:depth] == paths[j][:depth]
            )
            assert (ancestors[i] == ancestors[j]) == shares_prefix


@pytest.mark.parametrize("check", [assert_bytes_removed, assert_words_removed])
@pytest.mark.parametrize(
    "parameters",
    [(), (50, 12, 9_000), (7, 40, 30_000), (1, 500, 50_000)],
    ids=[
        "defaults",
        "many blocks and crowded prefixes",
        "short windows",
        "single symbols",
    ],
)
def test_substring_dedup_matches_reference(spark, check, parameters):
    check(spark, make_edge_case_corpus(), *parameters)


@pytest.mark.parametrize("check", [assert_bytes_removed, assert_words_removed])
def test_very_long_texts_are_fully_searched(spark, check):
    long_text = generate_text("long", 80_000)
    check(
        spark,
        [
            (2, apply_random_edits(long_text, 0, 300)),
            (1, long_text),
            (0, long_text[-400:]),
            (3, "a " * 50_000),
            (4, "a " * 60),
        ],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_common_passage_and_duplicate_documents_do_not_skew_shards(
    spark, monkeypatch, remove
):
    passage = generate_text("common", 60)
    captured_dfs = []
    original_ask = DocumentBlocks.ask
    rows = [
        (
            n,
            (
                f"{generate_text(n, 12)} {passage} {generate_text(-n, 12)}"
                if n % 3
                else passage
            ),
        )
        for n in range(1_500)
    ]
    monkeypatch.setattr(
        DocumentBlocks,
        "ask",
        lambda *args: captured_dfs.append(original_ask(*args)) or captured_dfs[-1],
    )
    remove(make_docs_df(spark, rows), 50, 100, 50_000)
    excerpt_counts_df = captured_dfs[-1].selectExpr("shard", "size(docs) as sent")
    shard_sizes = [
        row[1] for row in excerpt_counts_df.groupBy("shard").sum("sent").collect()
    ]
    assert len(shard_sizes) > 12 and max(shard_sizes) < 2 * sum(shard_sizes) / len(
        shard_sizes
    )


def test_texts_are_shuffled_once(spark, tiny_dir):
    deduped_df = remove_repeated_bytes(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    ).select("n_removed")
    deduped_df.collect()
    assert physical_plan(deduped_df).split("Initial Plan")[0].count("FileScan") == 1
