import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flagstone.llm.arrays import (
    hash_ngrams,
    merge_spans,
    expand_spans,
    hash_spans,
    winnow,
)
from flagstone.llm.texts import TextBuffer
from tests.llm import plain

fast_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)
text_batches = st.lists(st.none() | st.text("ab é\n\0", max_size=40), max_size=6)


@fast_settings
@given(text_batches)
def test_word_splitting_matches_regex(values):
    words = TextBuffer.of(pa.array(["skipped", *values], pa.string())[1:]).words()
    expected = [re.findall(rb"\S+", plain.utf8(value)) for value in values]
    assert words.counts().tolist() == [len(matches) for matches in expected]
    assert words.to_arrow().to_pylist() == sum(expected, [])


@fast_settings
@given(
    st.lists(
        st.builds(
            bytes.__mul__,
            st.binary(max_size=3),
            st.sampled_from([1, 3, 8, 9, 128, 129]),
        ),
        max_size=9,
    )
)
def test_span_hashes_match_iff_spans_are_equal(values):
    texts = TextBuffer.of(pa.array(values * 2, pa.binary()))
    hashes = hash_spans(texts.data, texts.offsets[:-1], np.diff(texts.offsets)).tolist()
    assert len(set(zip(hashes, texts))) == len(set(hashes)) == len(set(values))


@fast_settings
@given(text_batches, st.integers(1, 5), st.integers(1, 7), st.integers(0, 2))
def test_winnowing_anchors_every_window_at_its_leftmost_minimum(
    values, ngram_size, n_candidates, slack
):
    texts = TextBuffer.of(pa.array(values, pa.string()))
    window = ngram_size + n_candidates - 1 + slack
    result = winnow(texts.data, texts.offsets, window, ngram_size, n_candidates)
    hashes = hash_ngrams(texts.data, ngram_size) >> 32
    starts = [
        start
        for low, high in zip(texts.offsets, texts.offsets[1:])
        for start in range(low, high - window + 1)
    ]
    assert expand_spans(result.first, result.windows).tolist() == starts
    assert np.repeat(result.anchor, result.windows).tolist() == [
        i + hashes[i : i + n_candidates].argmin() for i in starts
    ]


def test_spans_do_not_merge_across_text_boundaries():
    starts, ends = merge_spans(
        np.array([5, 0, 1, 3, 8]), np.array([7, 3, 2, 5, 9]), np.array([0, 5, 5, 9])
    )
    assert list(zip(starts, ends)) == [(0, 5), (5, 7), (8, 9)]
