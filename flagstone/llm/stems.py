"""Term extraction for comparing toxic texts: words, prefix stems and repetition features.

Text is lowercased, so "Idiots" yields the terms `idiots`, `idio*`, `idiot*` and `idiots*`. Stems match other
inflections of an insult seen in the examples, in any language and without a suffix list. Each occurrence of a term
after the first also counts towards `term+`, which distinguishes repeated use from an incidental match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagstone.llm.texts import ALPHANUMERIC, TextBuffer

REPEAT_MARKER = "+"

_STEM_CHARS = (4, 5, 6, 7)
_MAX_WORD_CHARS = 64
_MAX_SLICE_STOP = 1 << 31


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate format, sorted by row and then by term id."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def count_words_and_stems(texts: pa.Array) -> tuple[pa.Array, TermCounts]:
    """Return the distinct words and stems in the texts, along with their counts per text."""
    rows, word_ids, forms = _extract_words_and_stems(texts)
    encoded = forms.dictionary_encode()
    return encoded.dictionary, _count(rows, word_ids, encoded.indices)


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
    """Count the occurrences of each vocabulary term in each text."""
    rows, word_ids, forms = _extract_words_and_stems(texts)
    base_terms = pc.utf8_rtrim(vocabulary, REPEAT_MARKER)
    base_counts = _count(rows, word_ids, pc.index_in(forms, base_terms))
    # The lookup is keyed by a form's first index in `base_terms`. Row 0 holds the id of `term`, row 1 the id of `term+`.
    term_lookup = np.full((2, len(vocabulary)), -1)
    is_repetition = pc.ends_with(vocabulary, REPEAT_MARKER).cast(pa.int8()).to_numpy()
    term_lookup[is_repetition, pc.index_in(base_terms, base_terms).to_numpy()] = (
        np.arange(len(vocabulary))
    )
    rows = np.tile(base_counts.rows, 2)
    term_ids = term_lookup[:, base_counts.terms].ravel()
    counts = np.concatenate([base_counts.counts, base_counts.counts - 1])
    valid_indices = np.flatnonzero((term_ids >= 0) & (counts > 0))
    valid_indices = valid_indices[
        np.lexsort((term_ids[valid_indices], rows[valid_indices]))
    ]
    return TermCounts(
        rows[valid_indices], term_ids[valid_indices], counts[valid_indices]
    )


def _extract_words_and_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and word id of each word occurrence, plus an array of word forms.

    The forms are the distinct words followed by their stems of each length, with null where a form does not apply.
    """
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in TextBuffer.of(texts)],
        pa.large_string(),
    )
    words = TextBuffer.of(lowercased).words(ALPHANUMERIC)
    encoded = words.to_arrow().view(pa.large_string()).dictionary_encode()
    unique_words = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    forms = [pc.if_else(lengths <= _MAX_WORD_CHARS, unique_words, None)]
    for stem_length in _STEM_CHARS:
        forms.append(
            pc.if_else(
                lengths >= stem_length,
                pc.utf8_replace_slice(unique_words, stem_length, _MAX_SLICE_STOP, "*"),
                None,
            )
        )
    return words.rows(), encoded.indices.to_numpy(), pa.concat_arrays(forms)


def _count(
    rows: np.ndarray, word_ids: np.ndarray, form_term_ids: pa.Array
) -> TermCounts:
    term_lookup = (
        form_term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_CHARS), -1)
    )
    has_term = (term_lookup >= 0).any(axis=0)[word_ids]
    term_ids = term_lookup[:, word_ids[has_term]]
    packed_keys, counts = np.unique(
        (rows[has_term] << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return TermCounts(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)
