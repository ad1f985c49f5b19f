"""Word-level passage deduplication using suffix trees partitioned by variable-length prefixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagstone.llm.arrays import spans_to_mask, min_by_group, lengths_to_offsets
from flagstone.llm.frames import Columns
from flagstone.llm.repeats import (
    MAX_ANCHOR_CANDIDATES,
    RepeatIndex,
    Symbols,
    remove_duplicate_spans,
)
from flagstone.llm.texts import (
    SPANS_TYPE,
    TextBuffer,
    WordSpans,
    make_list_array,
    spans_by_text,
)

_PREFIX_WORDS = (1, 2, 4, 8)
_ANCHOR_WORDS = 4
_END_SENTINEL = -1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    subtree_leaves: int = 16_384,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and matches are computed on the original
    input. Adds `n_words`, `n_removed`, `removed` (maximal word spans, end-exclusive) and `kept_text` (the remaining
    words joined by spaces).

    The suffix tree has one leaf per anchored suffix (see `repeats`). Each prefix is extended from one word until at
    most `subtree_leaves` suffixes start with it, and those are shuffled to the task that builds its subtree (based
    on Mansour et al., 2011). `subtree_leaves` and `block_bytes` bound task memory and do not affect the result.

    Rows with the same id are not deduplicated against each other, and null ids sort last. Nothing is removed from
    null, empty or short texts. Other columns pass through unless their names collide with the output columns.
    Empty input produces empty output.
    """
    num_candidates = min(MAX_ANCHOR_CANDIDATES, (min_words + 1) // 2)
    max_prefix_length = min_words - num_candidates + 1
    prefix_lengths = (
        *(length for length in _PREFIX_WORDS if length < max_prefix_length),
        max_prefix_length,
    )
    index = _SuffixTreeIndex(
        min_words,
        min(_ANCHOR_WORDS, max_prefix_length),
        num_candidates,
        prefix_lengths,
        subtree_leaves,
        groups_per_shard=2,
    )
    added_schema = (
        f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept_text binary"
    )
    return remove_duplicate_spans(docs, index, added_schema, block_bytes).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


class Subtree:
    """A compressed trie of word sequences, built from rows of word ids padded with -1.

    Node i is the leaf for row i. Internal nodes are numbered after the leaves, deepest first. `depth` is the number
    of words on the path from the root to each node. The root is its own parent.
    """

    def __init__(self, paths: np.ndarray):
        self.leaves = len(paths)
        paths = np.pad(paths, ((0, 0), (0, 1)), constant_values=_END_SENTINEL)
        subtree_roots = np.argsort(paths.view(f"V{paths[0].nbytes}")[:, 0])
        sorted_paths = paths[subtree_roots]
        lcp_lengths = (
            (sorted_paths[1:] != sorted_paths[:-1])
            | (sorted_paths[1:] == _END_SENTINEL)
        ).argmax(axis=1)
        self.parent, self.depth = np.arange(2 * self.leaves), np.zeros(
            2 * self.leaves, np.int64
        )
        self.depth[: self.leaves] = (paths != _END_SENTINEL).sum(axis=1)
        num_nodes = self.leaves
        for depth in np.unique(lcp_lengths)[::-1]:
            group_ids = lengths_to_offsets(lcp_lengths < depth)
            is_branching = np.zeros(group_ids[-1] + 1, bool)
            is_branching[group_ids[1:][lcp_lengths == depth]] = True
            leaf_positions = np.flatnonzero(is_branching[group_ids])
            new_nodes = (
                num_nodes + lengths_to_offsets(is_branching)[group_ids[leaf_positions]]
            )
            self.parent[subtree_roots[leaf_positions]], self.depth[new_nodes] = (
                new_nodes,
                depth,
            )
            subtree_roots[leaf_positions], num_nodes = new_nodes, new_nodes[-1] + 1

    def ancestors(self, min_depth: int) -> np.ndarray:
        """Return each leaf's highest ancestor at least `min_depth` words deep, or the leaf itself if there is none."""
        ancestor_ids = np.where(
            self.depth[self.parent] >= min_depth,
            self.parent,
            np.arange(len(self.parent)),
        )
        while not np.array_equal(next_ids := ancestor_ids[ancestor_ids], ancestor_ids):
            ancestor_ids = next_ids
        return ancestor_ids[: self.leaves]


class _SuffixTreeIndex(RepeatIndex):
    def read(self, texts: TextBuffer) -> Symbols:
        words = texts.words()
        return Symbols(texts, words.hashes(), words.offsets, words.starts, words.ends)

    def first_documents(
        self, excerpts: TextBuffer, docs: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return the smallest document id for each window, using the maximal repeats at sufficiently deep nodes.

        An internal node of the forward tree is a right-maximal repeat. A backward tree, built from the reversed
        words before each anchor, gives the match length to the left. Leaves share the window starting n words
        before their anchors if they have a common ancestor at depth at least n in the backward tree and at least
        `window - n` in the forward tree.
        """
        words = excerpts.words()
        word_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
        anchors = words.offsets[:-1] + leads
        suffix_lengths = words.counts() - leads

        def build_paths(
            starts: np.ndarray, direction: int, lengths: np.ndarray
        ) -> np.ndarray:
            steps = np.arange(lengths.max())
            path_word_ids = word_ids.take(
                starts[:, None] + direction * steps, mode="clip"
            )
            return np.where(steps < lengths[:, None], path_word_ids, _END_SENTINEL)

        forward_tree = Subtree(build_paths(anchors, 1, suffix_lengths))
        backward_tree = Subtree(build_paths(anchors - 1, -1, leads))
        window_counts = words.counts() - self.window + 1
        min_doc_ids = np.repeat(docs, window_counts)
        anchor_window_indices = lengths_to_offsets(window_counts)[:-1] + leads
        for anchor_offset in range(self.choices):
            forward_nodes = forward_tree.ancestors(self.window - anchor_offset)
            backward_nodes = backward_tree.ancestors(anchor_offset)
            candidates = np.flatnonzero(
                (forward_nodes >= forward_tree.leaves)
                & (backward_nodes >= backward_tree.leaves)
            )
            _, group_ids = np.unique(
                forward_nodes[candidates] << 32 | backward_nodes[candidates],
                return_inverse=True,
            )
            min_doc_ids[anchor_window_indices[candidates] - anchor_offset] = (
                min_by_group(group_ids, docs[candidates])[group_ids]
            )
        return min_doc_ids

    def describe(
        self, symbols: Symbols, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        words = WordSpans(symbols.texts, symbols.starts, symbols.ends, symbols.offsets)
        removed_spans, n_removed = spans_by_text(starts, ends, words.offsets)
        remaining_words = words.to_arrow(
            ~spans_to_mask(starts, ends, len(words.starts))
        )
        deduped_texts = pc.binary_join(
            make_list_array(
                lengths_to_offsets(words.counts() - n_removed), remaining_words
            ),
            pa.scalar(b" ", remaining_words.type),
        )
        return {
            "n_words": words.counts(),
            "n_removed": n_removed,
            "removed": removed_spans,
            "kept_text": deduped_texts,
        }
