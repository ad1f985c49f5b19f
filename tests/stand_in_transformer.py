"""A test stub for a pretrained sentence transformer.

It is a real ONNX model, one self-attention layer with a residual connection over `token_vectors`,
with a word-level tokenizer. Its few protobuf messages are encoded by hand to avoid depending on the `onnx` package.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from flagstone.models.features import TokenEncoder
from flagstone.models.transformer import (
    NETWORK_FILE,
    TOKENIZER_FILE,
    TransformerEncoder,
)
from flagstone.sources.storage import write_bytes

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: int | str
) -> tuple[int, bytes]:
    encoded_attrs = [
        (
            _encode_message((1, name), (3, value), (20, 2))
            if isinstance(value, int)
            else _encode_message((1, name), (4, value), (20, 3))
        )
        for name, value in attributes.items()
    ]
    return 1, _encode_message(
        *((1, name) for name in inputs),
        (2, output),
        (4, op_type),
        *((5, attr) for attr in encoded_attrs),
    )


def _encode_initializer(name: str, values: np.ndarray) -> tuple[int, bytes]:
    data_type = _INT64 if values.dtype == np.int64 else _FLOAT
    return 5, _encode_message(
        *((1, size) for size in values.shape),
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name: str, data_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
    )


def build_attention_model(vectors: np.ndarray) -> bytes:
    """Serialize an ONNX model computing e + softmax(e e^T) e over unmasked tokens, where e is the token embeddings."""
    graph = _encode_message(
        _encode_node("Gather", ["vectors", "input_ids"], "embedded"),
        _encode_node(
            "Einsum", ["embedded", "embedded"], "affinity", equation="bid,bjd->bij"
        ),
        _encode_node("Unsqueeze", ["attention_mask", "second_axis"], "mask"),
        _encode_node("Cast", ["mask"], "is_token", to=9),
        _encode_node("Where", ["is_token", "affinity", "very_low"], "masked"),
        _encode_node("Softmax", ["masked"], "attention"),
        _encode_node("MatMul", ["attention", "embedded"], "context"),
        _encode_node("Add", ["embedded", "context"], "last_hidden_state"),
        (2, "stand_in"),
        _encode_initializer("vectors", vectors.astype(np.float32)),
        _encode_initializer("second_axis", np.array([1], np.int64)),
        _encode_initializer("very_low", np.array([-1e9], np.float32)),
        (11, _encode_value_info("input_ids", _INT64)),
        (11, _encode_value_info("attention_mask", _INT64)),
        (12, _encode_value_info("last_hidden_state", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def write_stub_transformer(
    spark: SparkSession, encoder: TokenEncoder, model_dir: str
) -> TransformerEncoder:
    vocab = {
        token: index
        for index, token in enumerate(["[UNK]", *encoder.tokens.to_pylist()])
    }
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.NFKD(), normalizers.StripAccents()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    write_bytes(spark, f"{model_dir}/{TOKENIZER_FILE}", tokenizer.to_str().encode())
    write_bytes(
        spark,
        f"{model_dir}/{NETWORK_FILE}",
        build_attention_model(np.pad(encoder.vectors, ((1, 0), (0, 0)))),
    )
    return TransformerEncoder(model_dir, width=encoder.width)
