import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from flagstone.functions.decisions import (
    CALIBRATED_VOTE,
    Calibrator,
    ThreeModelVote,
    TwoModelVote,
)
from flagstone.functions.rules import RuleSet
from flagstone.models import store
from flagstone.models.ensemble import (
    load_ensemble,
    load_vote,
    save_ensemble,
    resolve_ensemble,
)
from flagstone.models.joined import JoinedEncoder
from flagstone.operators import requests, scoring
from flagstone.plans import draws, evaluation, features, inputs, prediction, voting
from flagstone.session import setting
from flagstone.sources.reports import read_report
from flagstone.sources.tables import read_table
from flagstone.streaming.jobs import stream_predict_requests
from tests import brute_force, odd_rows
from tests.support import assert_same_rows, write_data_dir, physical_plan, read_rows


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_member_probabilities_match_python_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    terms = read_rows(data_dir, "linear_terms")
    nodes = read_rows(data_dir, "tree_nodes")
    idf, coef = ({row["term"]: row[name] for row in terms} for name in ("idf", "coef"))
    vectors = {
        row["token"]: row["embedding"] for row in read_rows(data_dir, "token_vectors")
    }
    tfidf_nodes, semantic_nodes = (
        [node for node in nodes if node["model"] == name]
        for name in ("boost_tfidf", "boost_semantic")
    )
    scored_df = scoring.classify(
        inputs.load_all_texts(spark, data_dir),
        resolve_ensemble(spark, data_dir, CALIBRATED_VOTE),
    )
    plan = physical_plan(scored_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    for row in scored_df.collect():
        weights, vector = brute_force.weights(row.text, idf), brute_force.embedding(
            row.text, vectors
        )
        margins = [
            coef["(intercept)"]
            + sum(weight * coef[term] for term, weight in weights.items()),
            brute_force.margin(
                tfidf_nodes, lambda node: weights.get(node["term"], 0.0)
            ),
            brute_force.margin(semantic_nodes, lambda node: vector[node["dim"]]),
        ]
        assert [row[name] for name in ThreeModelVote.members] == pytest.approx(
            brute_force.sigmoid(np.array(margins))
        )


def test_predictions_are_independent_of_chunk_and_batch_size(spark, tiny_dir):
    ensemble = resolve_ensemble(spark, tiny_dir, ThreeModelVote())
    requests_df = read_table(spark, tiny_dir, "predict_requests").filter(
        "size(texts) < 50"
    )
    results = []
    for size in (1, 64, 1_000):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(size)):
            chunked_df = requests_df.withColumn("batch_size", lit(size))
            results.append(
                set(
                    requests.predictions(
                        chunked_df, requests.BULK_LIMITS, ensemble
                    ).collect()
                )
            )
    assert results[0] and results[0] == results[1] == results[2]


def test_bulk_requests_get_ordered_responses_or_rejection_reason(
    spark, odd_dir, tmp_path
):
    predictions = {
        row[:2]: row[2:]
        for row in prediction.predict_in_chunks(spark, odd_dir, str(tmp_path)).collect()
    }
    assert sorted(
        (row["request_id"], row["reason"])
        for row in pq.read_table(tmp_path / "rejected").to_pylist()
    ) == [
        (3, "bad_batch_size"),
        (4, "bad_batch_size"),
        (5, "no_texts"),
        (6, "malformed"),
        (7, "malformed"),
    ]
    assert predictions == {
        (response["request_id"], position): (entry["label"], entry["confidence"])
        for response in pq.read_table(tmp_path / "responses").to_pylist()
        for position, entry in enumerate(response["predictions"])
    }


def test_debug_records_without_a_calibrator(spark, odd_dir):
    records = prediction.predict_debug_records(
        spark, odd_dir, vote=ThreeModelVote()
    ).collect()
    assert {record.calibrated_prob for record in records} == {None}


def test_token_vectors_over_size_limit_fall_back_to_join(
    spark, odd_dir, tmp_path, monkeypatch
):
    jobs = [features.encode_texts, prediction.score_saved_semantic_trees]
    in_memory_results = [job(spark, odd_dir).toArrow() for job in jobs]
    monkeypatch.setitem(store.MAX_ROWS, "token_vectors", 2)
    for job, expected in zip(jobs, in_memory_results):
        assert_same_rows(job(spark, odd_dir), expected)
    save_ensemble(
        spark, resolve_ensemble(spark, odd_dir, CALIBRATED_VOTE), str(tmp_path)
    )
    assert isinstance(
        load_ensemble(spark, str(tmp_path)).models["p_boost_semantic"].features,
        JoinedEncoder,
    )


def test_missing_model_error_includes_name(spark, tmp_path):
    tables = {
        **odd_rows.MODEL_TABLES,
        "predict_requests": [],
        "tree_nodes": odd_rows.MODEL_TABLES["tree_nodes"][:11],
    }
    with pytest.raises(FileNotFoundError, match="boost_semantic"):
        prediction.predict_two_models(
            spark, write_data_dir(tmp_path / "no trees", **tables)
        )
    del tables["linear_terms"]
    with pytest.raises(FileNotFoundError, match="linear_terms"):
        prediction.predict_three_models(
            spark, write_data_dir(tmp_path / "no terms", **tables)
        )


def test_saved_ensemble_round_trips_and_loads_updated_calibrator(
    spark, odd_dir, tmp_path
):
    vote = replace(
        CALIBRATED_VOTE, weights=(0.2, 0.5, 0.3), rules=RuleSet(negations=("nope",))
    )
    ensemble = resolve_ensemble(spark, odd_dir, vote)
    texts_df = inputs.load_all_texts(spark, odd_dir)
    save_ensemble(spark, ensemble, f"{tmp_path}/saved")
    copy_dir = str(shutil.copytree(tmp_path / "saved", tmp_path / "copy"))
    assert load_ensemble(spark, copy_dir).vote == vote
    assert_same_rows(
        scoring.classify(texts_df, load_ensemble(spark, copy_dir)),
        scoring.classify(texts_df, ensemble),
        tolerance=0,
    )
    store.save_calibrator(spark, Calibrator(3.0, -1.0), copy_dir)
    assert load_ensemble(spark, copy_dir).vote.calibrator == Calibrator(3.0, -1.0)


def test_jobs_use_model_dir_without_adding_default_calibrator(spark, odd_dir, tmp_path):
    save_ensemble(
        spark, resolve_ensemble(spark, odd_dir, ThreeModelVote()), str(tmp_path)
    )
    actual_df = prediction.predict_three_models(spark, odd_dir, model_dir=str(tmp_path))
    assert_same_rows(
        actual_df,
        prediction.predict_three_models(spark, odd_dir, vote=ThreeModelVote()),
    )
    metrics = evaluation.evaluate_lexical_only(
        spark, odd_dir, model_dir=str(tmp_path)
    ).first()
    assert (
        metrics.tn + metrics.fp + metrics.fn + metrics.tp
        == inputs.load_labelled_texts(spark, odd_dir).count()
    )


def test_scoring_jobs_use_vote_configs_saved_in_model_dir(spark, tiny_dir, tmp_path):
    model_dir = f"{tmp_path}/models"
    three_model_vote = ThreeModelVote(weights=(0.8, 0.1, 0.1), high=0.7)
    best_vote = TwoModelVote(lexical_weight=1.0, semantic_weight=0.0, high=0.7)
    save_ensemble(spark, resolve_ensemble(spark, tiny_dir, three_model_vote), model_dir)
    voting.ensemble_config_search(
        spark, tiny_dir, model_dir, [replace(best_vote, high=1.0), best_vote]
    )
    for job, vote in [
        (prediction.predict_two_models, best_vote),
        (prediction.predict_three_models, three_model_vote),
        (stream_predict_requests, three_model_vote),
    ]:
        assert_same_rows(
            job(spark, tiny_dir, model_dir=model_dir), job(spark, tiny_dir, vote=vote)
        )
    expected_df = scoring.classify(
        inputs.load_all_texts(spark, tiny_dir),
        resolve_ensemble(spark, tiny_dir, best_vote),
    )
    actual_df = prediction.classify_posts(spark, tiny_dir, model_dir=model_dir)
    assert_same_rows(
        actual_df,
        expected_df.selectExpr("post_id", "served_label as label", "confidence"),
    )
    evaluation.evaluate_ensemble(
        spark, tiny_dir, f"{tmp_path}/report", model_dir=model_dir
    )
    assert TwoModelVote(**read_report(spark, f"{tmp_path}/report")["vote"]) == best_vote


def test_save_overwrites_model_and_load_reports_missing_artifact(
    spark, odd_dir, tmp_path
):
    models = resolve_ensemble(spark, odd_dir, CALIBRATED_VOTE).models
    for member in ("p_boost_semantic", "p_lr"):
        store.save_model(spark, models[member], f"{tmp_path}/model")
    assert store.load_model(spark, f"{tmp_path}/model").classifier.intercept == -0.25
    shutil.copytree(
        tmp_path / "model",
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("vocabulary-*"),
    )
    with pytest.raises(FileNotFoundError, match="vocabulary"):
        store.load_model(spark, f"{tmp_path}/partial")
    with pytest.raises(FileNotFoundError, match="model.json"):
        store.load_model(spark, f"{tmp_path}/nowhere")


def test_evaluation_report_is_complete(spark, tiny_dir, tmp_path):
    result = evaluation.evaluate_ensemble(spark, tiny_dir, str(tmp_path)).first()
    report = read_report(spark, str(tmp_path))
    assert report["summary"][0]["n_wrong"] == result.fp + result.fn
    assert [row["threshold"] for row in report["thresholds"]] == [
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
    ]
    assert (len(report["per_class"]), len(report["first_predictions"])) == (5, 10)
    assert len(report["worst_errors"]) == min(3, result.fp) + min(3, result.fn)
    assert load_ensemble(spark, f"{tmp_path}/ensemble").vote.lexical_weight == 0.4


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "empty_dir"])
def test_saved_trees_are_evaluated_on_test_split_only(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = evaluation.evaluate_saved_trees(spark, data_dir)
    assert_same_rows(
        result_df.select("post_id", "label", "split"),
        draws.split_train_test(spark, data_dir),
    )
    scores = {
        row.post_id: row.p
        for row in prediction.score_saved_tfidf_trees(spark, data_dir).collect()
    }
    for row in result_df.collect():
        p = scores[row.post_id]
        assert (row.p, row.predicted) == (
            (p, int(p > 0.5)) if row.split == "test" else (None, None)
        )


def test_best_vote_config_is_saved(spark, tiny_dir, tmp_path):
    [best] = (
        voting.ensemble_config_search(spark, tiny_dir, str(tmp_path))
        .filter("is_best")
        .collect()
    )
    assert load_vote(spark, str(tmp_path)) == voting.CANDIDATE_VOTES[best.config - 1]
