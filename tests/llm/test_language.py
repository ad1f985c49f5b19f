import numpy as np
import pytest

from flagstone.llm.byte_network import WINDOW, ByteNetwork, softmax
from flagstone.llm.language import fit_language_model, identify_languages
from flagstone.llm.queries import language_report
from tests.llm.samples import SYLLABLES, assert_rows, make_docs_df, generate_text

LABELLED_TEXTS = [
    (generate_text(seed, 30, language), language)
    for language in SYLLABLES
    for seed in range(20)
]


def fit(spark, rows, **kwargs):
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), steps=80, **kwargs
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(array.astype(float) for array in ByteNetwork.random(3, rng))
    )
    windows = rng.integers(0, 256, (6, WINDOW), np.uint8)
    labels = np.arange(6) % 3
    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        perturbed = (
            network._replace(**{name: getattr(network, name) + step})
            for step in (delta, -delta)
        )
        loss_plus, loss_minus = (
            -np.log(softmax(net.logits(windows))[np.arange(6), labels]).mean()
            for net in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    model = fit(
        spark, [*LABELLED_TEXTS, (None, "north"), ("123", "digits"), ("no label", None)]
    )
    cases = [
        (generate_text("new", 12, language), language) for language in SYLLABLES
    ] + [(generate_text(0, 12).title(), "north")]
    cases += [
        (f"{generate_text(1, 2_000)} {generate_text(2, 100_000, 'south')}", "south")
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3", "😀…")]
    predictions_df = identify_languages(
        make_docs_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]),
        model,
    )
    assert model.languages == ("east", "north", "south")
    expected = [
        (doc_id, language, language != "und")
        for doc_id, (_, language) in enumerate(cases)
    ]
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score between 0.5 and 1"),
        expected,
    )


def test_training_sample_ignores_row_order_and_duplicates(spark):
    first, second = (
        fit(spark, rows, texts_per_language=5)
        for rows in (LABELLED_TEXTS, LABELLED_TEXTS[::-1] * 3)
    )
    assert all(map(np.array_equal, first.network, second.network))


def test_predicts_undetermined_without_training_labels(spark):
    assert_rows(
        identify_languages(make_docs_df(spark, [(1, "text")]), fit(spark, [])),
        [(1, "text", "und", 0.0)],
    )


def test_held_out_predictions_are_accurate(spark, small_dir):
    report_df = language_report(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    )
    held_out = report_df.where("held_out").select("lang", "lang_pred").toPandas()
    assert len(held_out) > 150 and (held_out.lang == held_out.lang_pred).mean() > 0.98
