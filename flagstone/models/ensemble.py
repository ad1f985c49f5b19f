"""Load and save ensembles (member models and a voting config) using model tables or a model folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flagstone.functions.decisions import (
    STANDARD_CALIBRATOR,
    Calibrator,
    ThreeModelVote,
    TwoModelVote,
)
from flagstone.functions.rules import RuleSet
from flagstone.models import store
from flagstone.models.classifiers import TextModel
from flagstone.session import run_concurrently
from flagstone.sources import storage
from flagstone.sources.tables import read_table

Vote = TwoModelVote | ThreeModelVote

# A model folder stores the latest voting config overall, plus the latest of each type.
VOTE_FILE = "ensemble.json"
_VOTE_FILES = {TwoModelVote: "vote_of_two.json", ThreeModelVote: "vote_of_three.json"}

# Each member's subfolder in a model folder, and the data folder tables it is built from.
MEMBER_FOLDERS = {
    "p_lr": "lr_tfidf",
    "p_boost_tfidf": "boosted_tfidf",
    "p_boost_semantic": "boosted_semantic",
}
_MEMBER_TABLES = {
    "p_lr": {"linear_terms"},
    "p_boost_tfidf": {"linear_terms", "tree_nodes"},
    "p_boost_semantic": {"token_vectors", "tree_nodes"},
}
_TABLE_LOADERS = {
    "linear_terms": store.linear_model_from,
    "token_vectors": store.encoder_from,
    "tree_nodes": lambda table: store.collect_if_small(
        table, store.MAX_ROWS["tree_nodes"]
    ),
}


@dataclass(frozen=True)
class Ensemble:
    """A voting config and its member models, keyed by probability column name."""

    models: Mapping[str, TextModel]
    vote: Vote


def _load_models_from_tables(
    spark: SparkSession, data_dir: str, members: Sequence[str]
) -> dict[str, TextModel]:
    """Build member models from `linear_terms`, `token_vectors` and `tree_nodes`, reading only the required tables."""

    def load_table(name: str) -> Any:
        return _TABLE_LOADERS[name](read_table(spark, data_dir, name))

    loaded = run_concurrently(
        spark,
        {
            name: partial(load_table, name)
            for member in members
            for name in _MEMBER_TABLES[member]
        },
    )

    def build_model(member: str) -> TextModel:
        if member == "p_lr":
            return loaded["linear_terms"]
        name = member.removeprefix("p_")
        if isinstance(nodes := loaded["tree_nodes"], DataFrame):
            nodes = store.collect_if_small(
                nodes.filter(nodes.model == name), store.MAX_ROWS["tree_nodes"]
            )
        else:
            nodes = nodes.filter(pc.field("model") == name)
        if not isinstance(nodes, DataFrame) and not nodes.num_rows:
            raise FileNotFoundError(f"tree_nodes in {data_dir} lacks the model {name}")
        features = (
            loaded["linear_terms"].features
            if member == "p_boost_tfidf"
            else loaded["token_vectors"]
        )
        return store.build_tree_model(nodes, features)

    return {member: build_model(member) for member in members}


def _load_models_from_folder(
    spark: SparkSession, folder: str, members: Sequence[str]
) -> dict[str, TextModel]:
    load_tasks = {
        member: partial(store.load_model, spark, f"{folder}/{MEMBER_FOLDERS[member]}")
        for member in members
    }
    return run_concurrently(spark, load_tasks)


def resolve_model(
    spark: SparkSession, data_dir: str, member: str, model_dir: str | None = None
) -> TextModel:
    """Load one member model from `model_dir` if given, otherwise from the model tables in `data_dir`."""
    loader = _load_models_from_folder if model_dir else _load_models_from_tables
    return loader(spark, model_dir or data_dir, [member])[member]


def resolve_ensemble(
    spark: SparkSession,
    data_dir: str,
    default: Vote,
    model_dir: str | None = None,
    vote: Vote | None = None,
) -> Ensemble:
    """Load the ensemble from `model_dir` if given, otherwise from the model tables in `data_dir`.

    Voting config precedence: `vote`, then the one saved in `model_dir` with the same type as `default`, then `default`.
    """
    if not model_dir:
        vote = vote or default
        return Ensemble(_load_models_from_tables(spark, data_dir, vote.members), vote)
    resolved_vote = vote or load_vote(spark, model_dir, type(default)) or default
    if isinstance(resolved_vote, ThreeModelVote):
        calibrator = (vote or default).calibrator
        if calibrator is STANDARD_CALIBRATOR:
            # The standard calibrator is only valid for the model tables. Use the folder's calibrator, if any, instead.
            fallback_calibrator = (
                None
                if resolved_vote.calibrator is STANDARD_CALIBRATOR
                else resolved_vote.calibrator
            )
            calibrator = store.load_calibrator(spark, model_dir) or fallback_calibrator
        resolved_vote = replace(resolved_vote, calibrator=calibrator)
    return Ensemble(
        _load_models_from_folder(spark, model_dir, resolved_vote.members), resolved_vote
    )


def save_vote(spark: SparkSession, vote: Vote, folder: str) -> None:
    for filename in (_VOTE_FILES[type(vote)], VOTE_FILE):
        storage.write_json(
            spark,
            f"{folder}/{filename}",
            {"members": vote.members, "settings": asdict(vote)},
        )


def load_vote(
    spark: SparkSession, folder: str, vote_type: type | None = None
) -> Vote | None:
    """Load the folder's latest voting config, or the latest of `vote_type` if given. Return None if there is none."""
    path = f"{folder}/{_VOTE_FILES[vote_type] if vote_type else VOTE_FILE}"
    if not storage.exists(spark, path):
        return None
    config = storage.read_json(spark, path)
    settings = config["settings"]
    if tuple(config["members"]) == TwoModelVote.members:
        return TwoModelVote(**settings)
    rules = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings["rules"].items()
    }
    calibrator = settings["calibrator"] and Calibrator(**settings["calibrator"])
    return ThreeModelVote(
        tuple(settings["weights"]),
        settings["low"],
        settings["high"],
        RuleSet(**rules),
        calibrator,
    )


def save_ensemble(spark: SparkSession, ensemble: Ensemble, folder: str) -> None:
    """Save the member models and then the voting config, so the folder has everything needed for scoring."""
    save_tasks = {
        member: partial(
            store.save_model, spark, model, f"{folder}/{MEMBER_FOLDERS[member]}"
        )
        for member, model in ensemble.models.items()
    }
    run_concurrently(spark, save_tasks)
    save_vote(spark, ensemble.vote, folder)


def load_ensemble(spark: SparkSession, folder: str) -> Ensemble:
    """Load a model folder's latest voting config (default: `ThreeModelVote`) with its members and calibrator."""
    vote = load_vote(spark, folder) or ThreeModelVote()
    if isinstance(vote, ThreeModelVote):
        vote = replace(
            vote, calibrator=store.load_calibrator(spark, folder) or vote.calibrator
        )
    return Ensemble(_load_models_from_folder(spark, folder, vote.members), vote)
