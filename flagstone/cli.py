"""The command line: `python -m flagstone --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flagstone.models import releases
from flagstone.models.features import Features
from flagstone.models.store import encoder_from
from flagstone.models.transformer import TransformerEncoder
from flagstone.operators.training import RECIPES
from flagstone.operators.tuning import EmbeddingGrid
from flagstone.plans import (
    assembly,
    auditing,
    calibrating,
    draws,
    evaluation,
    exploration,
    features,
    labelling,
    monitoring,
    prediction,
    quality,
    trainers,
    vector_training,
    voting,
    workflows,
)
from flagstone.session import get_session
from flagstone.streaming import jobs as streams
from flagstone.streaming.arrivals import Pace

_JOB_MODULES = (
    assembly,
    labelling,
    draws,
    exploration,
    features,
    trainers,
    workflows,
    calibrating,
    prediction,
    voting,
    evaluation,
    auditing,
    quality,
    monitoring,
    streams,
)
_CSV_TABLES = ("labelled_posts", "holdout_posts", "legacy_posts", "text_map")


def get_data_dir_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that need nothing but a session and a data folder, by name."""

    def required(job: Callable) -> list[str]:
        return [
            name
            for name, given in inspect.signature(job).parameters.items()
            if given.default is given.empty
        ]

    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if required(job) == ["spark", "data_dir"]
    }


def _job_setting(given: str) -> tuple[str, Any]:
    name, _, value = given.partition("=")
    return name, json.loads(value)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = get_data_dir_jobs()[args.job]
    options = {
        "output_dir": args.output,
        "model_dir": args.models and releases.resolve(spark, args.models),
        "pace": args.every and Pace(args.every),
    }
    settings = {name: value for name, value in options.items() if value} | dict(
        args.set
    )
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no {', '.join(sorted(unknown))}")
    return job(spark, args.data, **settings)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return assembly.ingest_csv(spark, args.csv, args.table, args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return assembly.merge_service_files(
        spark, args.text_map, args.results, args.errors, args.output
    )


def _load_encoder(spark: SparkSession, args: argparse.Namespace) -> Features | None:
    if args.transformer:
        batch_size = args.batch_size or TransformerEncoder.batch_size
        return TransformerEncoder(args.transformer, args.width, batch_size=batch_size)
    return (
        encoder_from(spark.read.parquet(args.token_vectors))
        if args.token_vectors
        else None
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    encoder = _load_encoder(spark, args)
    return trainers.train_on_merged(
        spark, args.merged, args.model, args.save, args.sample, encoder, args.output
    )


def _train_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return vector_training.train_on_labelled_file(
        spark,
        args.csv,
        _load_encoder(spark, args),
        models={name: RECIPES[name] for name in args.models},
        grid=EmbeddingGrid() if args.grid_search else None,
        save_dir=args.save,
        vectors_path=args.vectors,
        batch_size=args.batch_size,
        subset_size=args.subset,
        search_size=args.search_size,
        output_dir=args.output,
    )


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return calibrating.calibrate_saved_models(
        spark, args.merged, args.models, args.save, args.sample, args.output
    )


def _encode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return features.encode_with_transformer(
        spark, args.data, _load_encoder(spark, args), args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flagstone", description="Text-moderation data work on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs that `run` knows")

    def command(name: str, action: Callable, purpose: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(action=action)
        added.add_argument(
            "--output",
            help="folder for tables and reports (default: new, in spark.checkpoint.dir)",
        )
        return added

    run = command("run", _run, "run a job on a data folder")
    run.add_argument("job", choices=get_data_dir_jobs(), metavar="job")
    run.add_argument("data", help="folder of Parquet tables")
    run.add_argument(
        "--models",
        help="model or release folder to score with, in place of the model tables",
    )
    run.add_argument(
        "--every",
        help="keep a streaming job running, with a micro-batch this often ('1 minute')",
    )
    run.add_argument(
        "--set",
        type=_job_setting,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a setting, as in size=500",
    )

    ingest = command("ingest", _ingest, "store CSV files as a table of a data folder")
    ingest.add_argument("csv")
    ingest.add_argument("table", choices=_CSV_TABLES)

    merge = command(
        "merge",
        _merge,
        "join sent texts (CSV) with a moderation service's answers (JSON lines)",
    )
    for name in ("text_map", "results", "errors"):
        merge.add_argument(name)

    train = command(
        "train", _train, "train, evaluate and save a model on a merged table"
    )
    train.add_argument("model", choices=RECIPES)

    many = command(
        "train-vectors",
        _train_vectors,
        "encode a CSV file of content and labels once, and train on that",
    )
    many.add_argument("csv")
    many.add_argument(
        "--models",
        nargs="+",
        choices=vector_training.PROBABILITY_COLUMNS,
        default=list(vector_training.DEFAULT_MODELS),
    )
    many.add_argument(
        "--grid-search", action=argparse.BooleanOptionalAction, default=True
    )
    many.add_argument(
        "--vectors", help="table of post_id and embedding, to use instead of encoding"
    )
    many.add_argument("--save", help="folder for the models")
    many.add_argument(
        "--subset", type=int, help="use this many posts, keeping the class shares"
    )
    many.add_argument(
        "--search-size", type=int, help="search the grid on this many of the train rows"
    )

    for training in (train, many):
        encoders = training.add_mutually_exclusive_group()
        encoders.add_argument(
            "--token-vectors",
            help="table of pretrained token vectors, for models on text vectors",
        )
        encoders.add_argument(
            "--transformer",
            help="folder of an ONNX sentence transformer, to use in their place",
        )

    calibrate = command(
        "calibrate",
        _calibrate,
        "fit the calibrator of a model folder on a merged table",
    )
    calibrate.add_argument("models", help="folder with the three member models")

    for fitting in (train, calibrate):
        fitting.add_argument(
            "merged", help="Parquet table, or CSV if its name ends in .csv"
        )
        fitting.add_argument("--save", help="folder for what is fitted")
        fitting.add_argument(
            "--sample", type=int, help="fit on this many rows, drawn at random"
        )

    encode = command(
        "encode", _encode, "encode the labelled posts with an ONNX sentence transformer"
    )
    encode.add_argument("transformer", help="folder with model.onnx and tokenizer.json")
    encode.add_argument("data", help="folder of Parquet tables")

    for encoding in (train, many, encode):
        encoding.add_argument(
            "--width",
            type=int,
            default=TransformerEncoder.width,
            help="the transformer's dimension",
        )
        encoding.add_argument(
            "--batch-size", type=int, help="texts to encode at a time"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_data_dir_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("flagstone").setLevel(logging.INFO)
    args.action(get_session(), args).show(truncate=40)
