import json
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flagstone.llm import packing
from flagstone.llm.packing import BinPacker, Piece, assemble_sequences, pack_documents
from flagstone.llm.queries import default_tokenizer_path
from flagstone.llm.texts import TextBuffer
from flagstone.llm.tokens import BatchTokenizer
from tests.llm.samples import EDGE_CASE_TEXTS, assert_rows, make_docs_df, generate_text

SPACES = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c"]
FRAGMENTS = [*SPACES, "a", "the", "é", "'s", "'", "12", "!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def batched(tokenizer) -> BatchTokenizer:
    return BatchTokenizer.from_json(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode(batch_tokenizer: BatchTokenizer, texts: list) -> list[list[int]]:
    ids, offsets = batch_tokenizer.encode(TextBuffer.of(pa.array(texts, pa.string())))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_distinct_word_encoding_matches_reference_tokenizer(tokenizer, batched, texts):
    assert batched.merger and encode(batched, texts) == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_configs_fall_back_to_full_text_encoding():
    tokenizer_json = json.dumps(
        json.loads(Path(default_tokenizer_path()).read_bytes())
        | {"normalizer": {"type": "Lowercase"}}
    )
    expected = encode_token_ids(Tokenizer.from_str(tokenizer_json), "Some WORDS")
    assert encode(BatchTokenizer.from_json(tokenizer_json), ["Some WORDS", None]) == [
        expected,
        [],
    ]


def test_each_placement_minimises_the_sum_of_squared_level_counts():
    packer, rng = BinPacker(30), random.Random(0)
    for doc_id in range(500):
        size, costs = rng.randint(1, 30), []
        for level in [0, *np.flatnonzero(packer.levels[: 31 - size])]:
            levels = packer.levels.copy()
            levels[[level, level + size]] += [-1, 1]
            costs.append((levels[1:30] ** 2).sum())
        list(packer.add(Piece(doc_id, 0, bytes(4 * size), size)))
        assert (packer.levels**2).sum() == min(costs)


def test_open_bins_stay_bounded_when_no_documents_fit_together(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_OPEN_TOKENS", 100)
    packer, bins = BinPacker(10), []
    for doc_id in range(300):
        bins += packer.add(Piece(doc_id, 0, bytes(28), 7))
        assert packer.levels.sum() <= 15
    assert [
        sum(piece.length for piece in pieces) for pieces in [*bins, *packer.finish()]
    ] == [10] * 210


@pytest.mark.parametrize(("capacity", "lanes"), [(2_048, 1), (100, 4)])
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tokenizer, capacity, lanes
):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text("long", 30_000),
                *(generate_text(n, n * 37 % 300) for n in range(200)),
            ]
        )
    )
    lane_bytes = 500_000 // lanes
    packed_df = pack_documents(
        make_docs_df(spark, rows),
        default_tokenizer_path(),
        capacity,
        lane_bytes=lane_bytes,
    )
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            tokens_by_doc[piece.doc_id]
        ) and 0 < 4 * piece.length == len(piece.ids)
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_token_ids(tokenizer, text), 1] for doc_id, text in rows
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for parts in sequences.values():
        *offsets, size = accumulate((part.length for part in parts), initial=0)
        assert offsets == [part.offset for part in parts] and size <= capacity
    assert (
        sum(
            sum(part.length for part in parts) < capacity
            for parts in sequences.values()
        )
        <= lanes
    )
    assert_rows(
        pack_documents(
            make_docs_df(spark, rows[::-1]),
            default_tokenizer_path(),
            capacity,
            lane_bytes=lane_bytes,
        ),
        pieces,
    )


@pytest.mark.parametrize(("documents", "padding"), [(3, 13), (4, 0)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, documents, padding
):
    rows = [(None, None), (1, ""), (1, ""), (2, "")][:documents]
    [sequence] = assemble_sequences(
        pack_documents(make_docs_df(spark, rows), default_tokenizer_path(), 16),
        pad_id=9,
    ).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist() == [1] * documents + [9] * padding
    )
    assert Counter(sequence.doc_ids) == Counter(doc_id for doc_id, _ in rows)
