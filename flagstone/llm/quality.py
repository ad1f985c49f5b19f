"""Document quality filtering with weak supervision: rules vote or abstain, and a label model combines the votes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, when

from flagstone.llm.arrays import (
    find,
    hash_ngrams,
    merge_spans,
    mix64,
    window_start_mask,
)
from flagstone.llm.frames import Columns, documents, map_texts
from flagstone.llm.label_model import ABSTAIN, GOOD, JUNK, LabelModel
from flagstone.llm.texts import TextBuffer, byte_class, count_per_segment, spans_by_text
from flagstone.sources.storage import checkpointed

# Fitting collects the distinct vote patterns to the driver; this limit caps them at 3 ** 12.
MAX_RULES = 12

_PHRASE_WORDS = 8
_SHORT_WORD_BYTES = 3
# Characters are counted by their UTF-8 lead byte. As an approximation, two- and three-byte characters count as
# letters, except for the ranges holding Latin-1 symbols and general punctuation.
_LETTERS = byte_class(rb"[A-Za-z\xC3-\xE1\xE3-\xEF]")
_COUNTED_BYTES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": _LETTERS,
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_exclamations": byte_class(rb"!"),
}
_WORD_METRICS = (
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_letterless_words",
    "n_repeat_words",
    "n_stutters",
)


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on `compute_text_metrics` columns. Abstains if neither matches."""

    name: str
    junk_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.junk_if), JUNK)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# The absence of one defect is weak evidence of quality, so most rules only vote JUNK or abstain.
RULES = (
    Rule("length", junk_if="n_words < 20"),
    Rule("symbols", junk_if="n_symbols > 0.2 * n_words"),
    Rule("capitals", junk_if="n_capitals > 0.4 * n_letters"),
    Rule("exclamations", junk_if="n_exclamations > 0.2 * n_words"),
    Rule("letterless_words", junk_if="n_letterless_words > 0.2 * n_words"),
    Rule(
        "word_length", junk_if="word_chars not between 2.5 * n_words and 10 * n_words"
    ),
    Rule("repeated_lines", junk_if="n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_words", junk_if="greatest(n_repeat_words, n_stutters) > 0.3 * n_words"
    ),
    Rule("variety", junk_if="n_distinct_words < 0.25 * least(n_words, 1000)"),
    Rule(
        "letters",
        junk_if="n_letters < 0.8 * word_chars",
        good_if="n_letters > 0.9 * word_chars",
    ),
    Rule(
        "short_words",
        junk_if="n_short_words < 0.1 * n_words",
        good_if="n_short_words - n_stutters > 0.2 * n_words",
    ),
    Rule(
        "plain_prose",
        good_if="n_symbols + n_exclamations + n_letterless_words + n_stutters < 0.1 * n_words",
    ),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the metrics used by the quality rules. Words are split on ASCII whitespace.

    `word_chars` counts characters in words, and `n_symbols` counts those in `#*$%&|<>`. `n_lines` counts non-blank
    lines, of which `n_dup_lines` duplicate an earlier line. `n_repeat_words` counts words covered by an 8-gram
    that occurs more than once in the text, and `n_stutters` counts words equal to the previous word.
    """
    columns = ("doc_id", *_COUNTED_BYTES, *_WORD_METRICS, "n_lines", "n_dup_lines")
    return map_texts(
        documents(docs),
        ", ".join(f"{name} bigint" for name in columns),
        _compute_batch_metrics,
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> tuple[DataFrame, LabelModel]:
    """Score document quality without labeled data, returning the scores and the fitted label model.

    The result has the `compute_text_metrics` columns, the rule `votes`, the posterior `p_quality`, `base_failed`
    (fewer than `min_words` words, or more than `max_repeat_percent` repeated) and `kept` (not `base_failed`, with a
    posterior of at least `min_probability`). A document that fails one rule can be kept if reliable rules outvote it.

    The text is scanned once and never shuffled. The model is fitted on vote pattern counts across all documents.

    Null and empty texts have no words and are rejected. Every row is scored and counted, including those with null
    or duplicate ids. Other columns are dropped, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    with_votes = checkpointed(compute_text_metrics(docs)).withColumn(
        "votes", struct(*(r.vote().alias(r.name) for r in rules))
    )
    pattern_counts = with_votes.groupBy("votes").count().collect()
    patterns = np.array(
        sorted((*row.votes, row["count"]) for row in pattern_counts), np.int64
    ).reshape(-1, len(rules) + 1)
    model = LabelModel.fit(patterns[:, :-1], patterns[:, -1])
    n_words = col("n_words")
    scored = with_votes.withColumns(
        {
            "p_quality": model.probability([col("votes")[rule.name] for rule in rules]),
            "base_failed": (n_words < min_words)
            | (100 * col("n_repeat_words") > max_repeat_percent * n_words),
        }
    )
    return (
        scored.withColumn(
            "kept", ~col("base_failed") & (col("p_quality") >= min_probability)
        ),
        model,
    )


def _compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
    texts = TextBuffer.of(batch["text"])
    words = texts.words()
    hashes = words.hashes() ^ mix64(words.rows().astype(np.uint64))
    has_letter = np.logical_or.reduceat(texts.matches(_LETTERS), words.starts)
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "doc_id": batch["doc_id"],
        **{
            name: texts.count(char_class) for name, char_class in _COUNTED_BYTES.items()
        },
        "n_words": words.counts(),
        "n_distinct_words": np.bincount(
            words.rows()[np.unique(hashes, return_index=True)[1]], minlength=len(texts)
        ),
        "n_short_words": count_per_segment(
            has_letter & (words.ends - words.starts <= _SHORT_WORD_BYTES), words.offsets
        ),
        "n_letterless_words": count_per_segment(~has_letter, words.offsets),
        "n_repeat_words": _count_repeated_words(hashes, words.offsets),
        "n_stutters": count_per_segment(hashes[1:] == hashes[:-1], words.offsets),
        "n_lines": [len(lines) for lines in lines_by_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
    }


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Word hashes must be salted per text."""
    starts = np.flatnonzero(window_start_mask(offsets, _PHRASE_WORDS))
    ngrams = hash_ngrams(hashes, _PHRASE_WORDS)[starts]
    sorted_ngrams = np.sort(ngrams)
    starts = starts[
        find(sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]], ngrams) >= 0
    ]
    return spans_by_text(
        *merge_spans(starts, starts + _PHRASE_WORDS, offsets), offsets
    )[1]
