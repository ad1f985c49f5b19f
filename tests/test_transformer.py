"""Test the transformer encoder: windowing and pooling with a one-hot stub, and a small ONNX model on Spark."""

import shutil
from types import SimpleNamespace

import numpy as np
import pytest
import tokenizers

from flagstone.models.store import load_model
from flagstone.models.transformer import TransformerEncoder
from flagstone.operators.scoring import with_probabilities
from flagstone.plans import features, inputs
from tests.stand_in_transformer import write_stub_transformer

TOKEN_IDS = {"[UNK]": 0, "[CLS]": 1, "good": 2, "bad": 3}


class OneHotModel:
    """Stub model that one-hot encodes tokens, so a pooled vector shows exactly which tokens were included."""

    def __init__(self):
        self.shapes = []

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, _, inputs):
        self.shapes.append(inputs["input_ids"].shape)
        return [np.eye(4, dtype=np.float32)[inputs["input_ids"]]]


@pytest.fixture
def tokenizer():
    word_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(TOKEN_IDS, unk_token="[UNK]")
    )
    word_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    word_tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    word_tokenizer.enable_truncation(3)
    return word_tokenizer


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_long_texts_are_not_truncated_and_padding_is_ignored(tokenizer, batch_size):
    encoder = TransformerEncoder(
        "unused", 4, window=5, batch_size=batch_size, normalize=False
    )
    model = OneHotModel()
    vectors = encoder.encode(["good " * 9 + "bad", "", "bad what"], tokenizer, model)
    assert vectors == pytest.approx(
        np.array([[0, 3 / 13, 9 / 13, 1 / 13], [0, 1, 0, 0], [1 / 3, 1 / 3, 0, 1 / 3]])
    )
    assert all(
        num_rows <= batch_size and seq_length <= 5
        for num_rows, seq_length in model.shapes
    )


def test_vectors_have_unit_length_by_default(tokenizer):
    vectors = TransformerEncoder("unused", 4).encode(
        ["good bad", "bad"], tokenizer, OneHotModel()
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1.0)


def test_onnx_encoder_matches_numpy_reference_on_full_texts(spark, small_dir, tmp_path):
    token_encoder = inputs.load_token_encoder(spark, small_dir)
    encoder = write_stub_transformer(spark, token_encoder, f"{tmp_path}/network")
    tokenizer = tokenizers.Tokenizer.from_file(f"{tmp_path}/network/tokenizer.json")
    vectors = np.pad(token_encoder.vectors, ((1, 0), (0, 0))).astype(float)
    texts_df = inputs.load_all_texts(spark, small_dir)
    rows = (
        features.encode_with_transformer(spark, small_dir, encoder)
        .join(texts_df, "post_id")
        .collect()
    )
    assert len(rows) == texts_df.count() and max(len(row.text) for row in rows) > 10_000
    for row in rows:
        token_ids = tokenizer.encode(row.text).ids
        total = np.zeros(token_encoder.width)
        for start in range(0, len(token_ids), encoder.window):
            embeddings = vectors[token_ids[start : start + encoder.window]]
            attention = np.exp(embeddings @ embeddings.T)
            total += (
                embeddings
                + attention / attention.sum(axis=1, keepdims=True) @ embeddings
            ).sum(axis=0)
        assert np.allclose(
            row.embedding, total / (np.linalg.norm(total) or 1), atol=1e-5
        )
