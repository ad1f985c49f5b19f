"""Batch tokenization with a Hugging Face tokenizer file, encoding each distinct word only once."""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from flagstone.llm.arrays import lengths_to_offsets, expand_spans
from flagstone.llm.texts import TextBuffer

# The byte-level BPE pre-tokenization pattern, and the bytes that such vocabularies store without remapping.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# A plain word is a space followed by characters below U+0800, ending in a non-whitespace character.
_PLAIN_WORD_PATTERN = r"\A [\x00-\xDF]*([\x21-\x7E]|[\xC3-\xDF][\x80-\xBF])\z"
_MAX_PLAIN_BYTES = 64


class BatchTokenizer(NamedTuple):
    """Produces the same token ids as `tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Byte-level BPE always splits before a space that follows a visible character, so texts are split there and each
    distinct segment is encoded once. Plain words take a fast path through `merger`, a tiktoken encoding with the
    same vocabulary. All other segments fall back to `tokenizer`, as do whole texts if it is not a standard
    byte-level BPE tokenizer.
    """

    tokenizer: Tokenizer
    merger: tiktoken.Encoding | None = None
    token_bytes: np.ndarray | None = None

    @classmethod
    def from_json(cls, tokenizer_json: str) -> BatchTokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _is_plain_byte_bpe(config):
            return cls(tokenizer)
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        unicode_to_byte = {256 + i: byte for i, byte in enumerate(non_printable_bytes)}
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
        }
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        fast_encoder = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(tokenizer, fast_encoder, token_bytes)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.merger is None:
            ids, counts = self._encode_each(texts.to_arrow())
            return ids, lengths_to_offsets(counts)
        boundaries = _find_word_boundaries(texts)
        encoded = TextBuffer(texts.raw, boundaries).to_arrow().dictionary_encode()
        is_plain = self._is_plain(encoded.dictionary)
        plain_ids, plain_counts = self._encode_joined(
            TextBuffer.of(encoded.dictionary.filter(is_plain))
        )
        fallback_ids, fallback_counts = self._encode_each(
            encoded.dictionary.filter(~is_plain)
        )
        counts = np.concatenate([plain_counts, fallback_counts])
        inverse_order = np.empty(len(is_plain), np.int64)
        inverse_order[np.argsort(~is_plain, kind="stable")] = np.arange(len(is_plain))
        segment_indices = inverse_order[encoded.indices.to_numpy()]
        ids = np.concatenate([plain_ids, fallback_ids])[
            expand_spans(
                lengths_to_offsets(counts)[segment_indices], counts[segment_indices]
            )
        ]
        return (
            ids,
            lengths_to_offsets(counts[segment_indices])[
                np.searchsorted(boundaries, texts.offsets)
            ],
        )

    def _is_plain(self, segments: pa.Array) -> np.ndarray:
        is_short = pc.less(pc.binary_length(segments), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN)
        )
        if added_token_patterns := [
            re.escape(token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]:
            is_plain = pc.and_not(
                is_plain,
                pc.match_substring_regex(segments, "|".join(added_token_patterns)),
            )
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_joined(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        try:
            joined_text = words.raw.decode()
        except UnicodeDecodeError:
            return self._encode_each(words.to_arrow())
        ids = (
            self.merger.encode_to_numpy(joined_text, disallowed_special=())
            if joined_text
            else np.empty(0, np.uint32)
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), words.offsets)
        )

    def _encode_each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = (segment.decode(errors="replace") for segment in segments.to_pylist())
        ids = [
            np.array(
                self.tokenizer.encode(string, add_special_tokens=False).ids, np.uint32
            )
            for string in strings
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
            [len(token_ids) for token_ids in ids], np.int64
        )


def _find_word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces that follow a visible ASCII or U+00C0-U+07FF character."""
    padded = np.concatenate([np.zeros(2, np.uint8), texts.data, np.zeros(1, np.uint8)])
    prev_byte, prev2_byte = padded[1:-1], padded[:-2]
    is_boundary = (padded[2:] == 0x20) & (
        (prev_byte > 0x20) & (prev_byte < 0x7F)
        | (prev2_byte >= 0xC3) & (prev2_byte <= 0xDF) & (prev_byte >= 0x80)
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check for byte-level BPE with the standard split pattern, no extra processing and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in config.get("added_tokens", []):
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            not re.fullmatch("[!-~]+", token["content"]),
        ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
