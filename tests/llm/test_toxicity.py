import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagstone.llm.block_max import BlockMaxIndex
from flagstone.llm.queries import toxicity_report
from flagstone.llm.stems import count_terms
from flagstone.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs_df,
    generate_text,
)
from tests.support import pairwise_auc

# Synthetic insults used to generate toxic text.
INSULTS = ["blorp", "frax", "snerk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int) -> str:
    return " ".join(
        [
            generate_text(seed, 40),
            *[INSULTS[seed % 3]] * (1 + seed % 7),
            INSULTS[seed % 5 % 3].upper(),
        ]
    )


def reference_term_counts(text: str | None) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower())
    term_counts = Counter(word for word in words if len(word) <= 64)
    term_counts.update(
        f"{word[:prefix_len]}*"
        for word in words
        for prefix_len in range(4, min(len(word), 7) + 1)
    )
    return term_counts + Counter(
        {f"{term}+": count - 1 for term, count in term_counts.items()}
    )


INSULT_TERMS = sorted(reference_term_counts(" ".join(INSULTS * 2)))
DOCS = [
    (doc_id, generate_text(doc_id, 40) if doc_id % 4 else make_toxic_text(doc_id))
    for doc_id in range(240)
]
LABEL_ROWS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]


@pytest.mark.parametrize("count", [1, 5, 3_000])
def test_index_returns_exact_top_k_and_breaks_ties_by_row(count):
    rng = np.random.default_rng(0)
    matrix = (
        rng.integers(1, 4, (2_000, 12))
        * (rng.random((2_000, 12)) < 0.2)
        * (np.arange(12) != 3)
        / 4
    )
    index = BlockMaxIndex.build(*matrix.nonzero(), matrix[matrix > 0], 12)
    for query in [*matrix[:40], np.eye(12)[3]]:
        dot_products = matrix @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(count, np.count_nonzero(dot_products))
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], count)
        assert (rows.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex.build(
        np.arange(6_400), np.zeros(6_400), np.arange(1.0, 6_401), 1
    )
    original_score = BlockMaxIndex._score
    scored_cells = []
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda self, cells, weights: scored_cells.extend(cells)
        or original_score(self, cells, weights),
    )
    assert (
        index.nearest(np.array([0]), np.ones(1), 2)[0].tolist() == [6_399, 6_398]
        and len(scored_cells) == 2
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aaAÉé😀 +*", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=5,
    ),
    st.integers(1, 3),
)
def test_term_counts_include_words_stems_and_repetitions(texts, step):
    counts = [reference_term_counts(text) for text in texts]
    vocabulary = sorted(sum(counts, Counter()))[::step]
    actual = count_terms(
        pa.array(texts, pa.string()), pa.array(vocabulary, pa.large_string())
    )
    expected = [
        (row, term_id, term_counts[term])
        for row, term_counts in enumerate(counts)
        for term_id, term in enumerate(vocabulary)
    ]
    assert list(zip(*actual)) == [entry for entry in expected if entry[2]]


def test_neighbours_are_the_nearest_examples_by_tfidf_cosine(spark):
    rows = DOCS + list(
        enumerate(
            [*EDGE_CASE_TEXTS, f"{generate_text('long', 100_000)} frax"], start=300
        )
    )
    docs_df = make_docs_df(spark, rows)
    edge_case_labels = [(None, 1), (201, None), (202, 7), (999, 1), (0, 0), (4, 1)]
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(LABEL_ROWS + edge_case_labels, LABELS_SCHEMA)
    )
    assert model.vocabulary.to_pylist() == INSULT_TERMS
    counts = {
        doc_id: {
            term: n
            for term, n in reference_term_counts(text).items()
            if term in INSULT_TERMS
        }
        for doc_id, text in rows
    }
    doc_frequencies = np.array(
        [
            sum(term in term_counts for term_counts in counts.values())
            for term in INSULT_TERMS
        ]
    )
    idf = np.log((1 + len(rows)) / (1 + doc_frequencies)) + 1

    def compute_tfidf(doc_id: int) -> np.ndarray:
        weights = idf * [
            1 + math.log(counts[doc_id][term]) if term in counts[doc_id] else 0
            for term in INSULT_TERMS
        ]
        return weights / (np.linalg.norm(weights) or 1)

    for row in score_toxicity(docs_df, model).collect():
        cosines = sorted(
            (
                compute_tfidf(row.doc_id) @ compute_tfidf(doc_id)
                for doc_id, toxic in LABEL_ROWS
                if toxic
            ),
            reverse=True,
        )
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            [value for value in cosines[:15] if value]
        )
        assert all(
            neighbour.cosine
            == pytest.approx(
                compute_tfidf(row.doc_id) @ compute_tfidf(neighbour.doc_id)
            )
            for neighbour in row.neighbours
        )
        assert row.terms == sorted(counts[row.doc_id]) and row.predicted == (
            row.score >= 0.5
        ) == bool(row.terms)


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    toxic_text = f"{generate_text('viral', 150, 'south')} blorp"
    near_duplicates = [
        (doc_id, apply_random_edits(toxic_text, doc_id, 1))
        for doc_id in range(300, 400)
    ]
    labels_df = spark.createDataFrame(
        LABEL_ROWS + [(doc_id, 1) for doc_id, _ in near_duplicates], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_docs_df(spark, DOCS + near_duplicates),
        labels_df,
        ToxicitySettings(max_postings=30),
    )
    max_terms_per_doc = max(
        len(reference_term_counts(text).keys() & INSULT_TERMS) for _, text in DOCS
    )
    assert (
        model.vocabulary.to_pylist() == INSULT_TERMS
        and 30 - max_terms_per_doc < len(model.index.rows) <= 30
    )


def test_flags_unseen_inflections_but_not_a_single_incidental_stem_match(spark):
    def make_inflected_text(seed: int, count: int) -> str:
        return " ".join(
            [
                generate_text(seed, 40),
                *(f"zörg{seed}x{suffix}" for suffix in range(count)),
            ]
        )

    rows = [
        (
            doc_id,
            make_inflected_text(doc_id, 3 if doc_id % 4 == 0 else doc_id % 10 == 1),
        )
        for doc_id in range(200)
    ]
    docs_df = make_docs_df(
        spark,
        [
            *rows,
            (900, make_inflected_text(900, 4).upper()),
            (901, make_inflected_text(901, 1)),
        ],
    )
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity_model(docs_df, spark.createDataFrame(LABEL_ROWS, LABELS_SCHEMA)),
    )
    assert {
        row.doc_id: row.predicted for row in scored_df.where("doc_id >= 900").collect()
    } == {900: 1, 901: 0}


def test_predicts_non_toxic_without_training_labels(spark):
    docs_df = make_docs_df(spark, DOCS[:5])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.25] * 5)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    report_df = toxicity_report(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    held_out = report_df.where("held_out").toPandas()
    assert (
        pairwise_auc(held_out.toxic, held_out.score) > 0.95
        and (held_out.predicted == held_out.toxic).mean() > 0.97
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
    assert not set(held_out.nearest_example) & set(held_out.doc_id)
