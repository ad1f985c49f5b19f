import pytest
from pyspark.sql.functions import col

from flagstone.functions.decisions import ThreeModelVote, TwoModelVote
from flagstone.functions.labels import numeric_label, strict_label, yes_no_label
from flagstone.operators.cleaning import clean_labels
from flagstone.plans import labelling, voting
from flagstone.sources.tables import create_small_df


@pytest.mark.parametrize(
    ("rule", "zeros", "ones", "dropped"),
    [
        (
            strict_label,
            ["0", "0.0", "0\u00a0", ".00"],
            [" 1", "1.0\r", ".01"],
            ["1.00", "01", "+1", "0.7", "1..00", "", None],
        ),
        (
            numeric_label,
            ["0.7", "-0.4", ".01", "0\t"],
            ["1.9", "01", "1e0", "1."],
            ["-1", "1e30", "1f", "0,0", "nan", "\u00a01"],
        ),
        (
            yes_no_label,
            ["FALSE", " No ", "0"],
            ["true", "Yes\t", "1"],
            ["1.0", "y", "maybe", "", None],
        ),
    ],
)
def test_label_rules(spark, rule, zeros, ones, dropped):
    expected = {
        **dict.fromkeys(zeros, 0),
        **dict.fromkeys(ones, 1),
        **dict.fromkeys(dropped),
    }
    raw_df = create_small_df(
        spark, [{"raw": label} for label in expected], "raw string"
    )
    assert dict(raw_df.select("raw", rule(col("raw"))).collect()) == expected


def test_clean_labels_accepts_numeric_column(spark):
    posts_df = spark.range(3).selectExpr(
        "id as post_id", "'text' as content", "id / 2 as label"
    )
    assert [
        (row.post_id, row.label)
        for row in clean_labels(posts_df, strict_label).collect()
    ] == [(0, 0), (2, 1)]


def test_missing_column_is_reported_only_when_required(spark, tmp_path):
    posts_df = spark.range(1).selectExpr(
        "id as post_id", "'text' as Content", "'1' as Label"
    )
    posts_df.write.parquet(f"{tmp_path}/whole/labelled_posts.parquet")
    posts_df.drop("Label").write.parquet(f"{tmp_path}/broken/labelled_posts.parquet")
    cleaned_row = labelling.clean_labels_strict(spark, f"{tmp_path}/whole").first()
    assert cleaned_row.asDict() == {"post_id": 0, "content": "text", "label": 1}
    with pytest.raises(ValueError, match=r"column\(s\): label"):
        labelling.clean_labels_strict(spark, f"{tmp_path}/broken")


@pytest.mark.parametrize(
    "settings",
    [
        {"lexical_weight": 0.4},
        {"lexical_weight": -0.5, "semantic_weight": 1.5},
        {"low": 0.5},
        {"low": -0.1},
        {"high": 1.1},
    ],
)
def test_invalid_vote_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        TwoModelVote(**settings)


def members(spark, probabilities):
    rows = [dict.fromkeys(ThreeModelVote.members, p) for p in probabilities]
    return create_small_df(
        spark,
        rows,
        "text string, p_lr double, p_boost_tfidf double, p_boost_semantic double",
    )


def test_two_model_vote_assigns_boundary_scores_to_lower_level(spark):
    decisions_df = TwoModelVote(1.0, 0.0).decide(
        members(spark, [0.4, 0.400001, 0.5, 0.500001, 0.59994, 0.59996])
    )
    assert [
        tuple(row)
        for row in decisions_df.select(
            "level", "label", "confidence", "served_label"
        ).collect()
    ] == [
        (0, "SAFE", 0.6, "SAFE"),
        (1, "MAYBE_HATE", 0.5, "MAYBE_HATE"),
        (1, "MAYBE_HATE", 0.5, "MAYBE_HATE"),
        (2, "HATE", 0.5, "MAYBE_HATE"),
        (2, "HATE", 0.5999, "MAYBE_HATE"),
        (2, "HATE", 0.6, "HATE"),
    ]


def test_three_model_vote_assigns_boundary_scores_to_higher_level(spark):
    decisions_df = ThreeModelVote((1.0, 0.0, 0.0)).decide(
        members(spark, [0.399999, 0.4, 0.549999, 0.55])
    )
    assert [row.served_label for row in decisions_df.collect()] == [
        "SAFE",
        "MAYBE_HATE",
        "MAYBE_HATE",
        "HATE",
    ]


def test_labels_are_unchanged_without_calibrator(spark, odd_dir):
    rows = voting.apply_calibrator(spark, odd_dir, ThreeModelVote()).collect()
    assert rows and all(
        row.calibrated_prob is None and row.label_after == row.label_before
        for row in rows
    )
