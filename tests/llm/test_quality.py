import numpy as np
import pytest

from flagstone.llm.label_model import LabelModel
from flagstone.llm.quality import RULES, score_quality
from flagstone.llm.queries import quality_report
from tests.llm import plain
from tests.llm.samples import (
    assert_rows,
    make_docs_df,
    generate_text,
    make_edge_case_corpus,
)

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: [f"{word}$$$" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word}{word}ko |" for word in words],
    lambda words: [word for word in words[:30] for _ in range(6)],
]


def test_quality_metrics_match_reference(spark):
    phrase = generate_text("phrase", 8)
    rows = make_edge_case_corpus() + [
        (900, f"a\n a\na\n\n\n<b> 5% #1\na\r\n{phrase} x {phrase}"),
        (901, generate_text(1, 90_000) * 2),
    ]
    scored_df, _ = score_quality(make_docs_df(spark, rows))
    expected = [(doc_id, *plain.quality_metrics(text)) for doc_id, text in rows]
    metric_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows(
        scored_df.select(*metric_columns),
        [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected],
    )
    assert scored_df.where(
        "base_failed and kept or not p_quality between 0 and 1"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    y_true = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_rejects_corrupted_texts_but_keeps_text_failing_one_rule(spark):
    good_texts = [generate_text(seed, 120) for seed in range(60)] + [
        generate_text("refrain", 120) + "\nla la" * 3
    ]
    corrupted_texts = [
        " ".join(corrupt(generate_text(-seed, 120).split()))
        for seed, corrupt in enumerate(TEXT_CORRUPTIONS * 5)
    ]
    scored_rows = (
        score_quality(make_docs_df(spark, enumerate(good_texts + corrupted_texts)))[0]
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * len(good_texts) + [
        False
    ] * len(corrupted_texts)
    assert scored_rows[len(good_texts) - 1].votes.repeated_lines == -1


def test_keeps_all_documents_in_clean_corpus(spark):
    scored_df, _ = score_quality(
        make_docs_df(
            spark,
            [(doc_id, generate_text(doc_id, 20 + doc_id)) for doc_id in range(300)],
        )
    )
    assert scored_df.where("not kept").isEmpty()


def test_predictions_agree_with_unseen_labels(spark, small_dir):
    report_df = quality_report(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id"
    )
    rows = report_df.where("not base_failed").toPandas()
    assert (
        rows.kept[rows.quality == 1].mean() > 0.99
        and rows.kept[rows.quality == 0].mean() < 0.05
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        score_quality(make_docs_df(spark, []), RULES * 2)
