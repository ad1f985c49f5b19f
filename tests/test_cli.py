"""End-to-end tests of the CLI workflow: merge, train, calibrate, score."""

import pytest

from flagstone import cli
from flagstone.functions.decisions import ThreeModelVote
from flagstone.models.ensemble import load_ensemble, save_ensemble, resolve_ensemble
from flagstone.sources.reports import read_report
from tests.support import deliver


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.get_data_dir_jobs().keys()
        and "ROC curve" in descriptions["roc_auc"]
    )


def test_run_forwards_settings_and_rejects_unsupported_options(tiny_dir, capsys):
    cli.main(["run", "threshold_sweep", tiny_dir, "--set", "thresholds=[0.125]"])
    assert "0.125" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no output_dir"):
        cli.main(["run", "roc_auc", tiny_dir, "--output", "anywhere"])


def test_end_to_end_from_raw_files_to_predictions(spark, tiny_dir, tmp_path, capsys):
    merged_dir = f"{tmp_path}/merge/merged"
    models_dir = f"{tmp_path}/models"
    save_ensemble(
        spark, resolve_ensemble(spark, tiny_dir, ThreeModelVote()), models_dir
    )
    (tmp_path / "posts.csv").write_text("post_id,content,label\n7,a post to judge,\n")

    cli.main(["merge", *deliver(tiny_dir, tmp_path), "--output", f"{tmp_path}/merge"])
    cli.main(
        [
            "train",
            "lr_tfidf",
            merged_dir,
            "--save",
            f"{models_dir}/lr_tfidf",
            "--sample",
            "90",
            "--output",
            str(tmp_path),
        ]
    )
    cli.main(["calibrate", models_dir, merged_dir])
    cli.main(
        [
            "ingest",
            f"{tmp_path}/posts.csv",
            "labelled_posts",
            "--output",
            f"{tmp_path}/data",
        ]
    )
    capsys.readouterr()
    cli.main(["run", "classify_posts", f"{tmp_path}/data", "--models", models_dir])

    assert "|      7|" in capsys.readouterr().out
    assert read_report(spark, str(tmp_path))["input"][0]["n_rows"] == 90
    assert load_ensemble(spark, models_dir).vote.calibrator.slope > 0
