"""Train and save models from a labelled file, computing embeddings once for tuning, fitting and scoring."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flagstone.models.features import Features
from flagstone.models.transformer import TransformerEncoder
from flagstone.operators import sampling, scoring, training
from flagstone.operators.logistic import LogisticSettings
from flagstone.operators.training import RECIPES, Recipe
from flagstone.operators.tuning import EmbeddingGrid
from flagstone.plans import inputs
from flagstone.plans.assembly import ingest_csv
from flagstone.plans.trainers import fit_and_report, search
from flagstone.session import run_concurrently, setting
from flagstone.sources.reports import read_report, write_report
from flagstone.sources.storage import resolve_output_dir
from flagstone.sources.tables import conform_to_schema, write_table

# Output probability column for each model that can be trained on embeddings.
PROBABILITY_COLUMNS = {
    "lr_embedding": "p_lr",
    "boosted_semantic": "p_boost",
    "boosted_embedding": "p_boost_embedding",
}
DEFAULT_MODELS = {name: RECIPES[name] for name in ("lr_embedding", "boosted_semantic")}

_VECTOR_COLUMNS = {"post_id": "bigint", "embedding": "array<double>"}
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def write_embeddings(
    posts: DataFrame, encoder: Features, path: str, batch_size: int | None = None
) -> DataFrame:
    """Encode posts in batches of `batch_size` and write them with `text` replaced by `embedding`."""
    if batch_size and isinstance(encoder, TransformerEncoder):
        encoder = replace(encoder, batch_size=batch_size)
        batch_size = None
    with (
        setting(posts.sparkSession, _ARROW_BATCH_SIZE_KEY, str(batch_size))
        if batch_size
        else nullcontext()
    ):
        return write_table(
            scoring.replace_text_with_embedding(posts, encoder), path, dictionary=False
        )


def train_on_vectors(
    embeddings: DataFrame,
    encoder: Features | None,
    run_dir: str,
    models: Mapping[str, Recipe] = DEFAULT_MODELS,
    grid: EmbeddingGrid | None = EmbeddingGrid(),
    save_dir: str | None = None,
    search_size: int | None = None,
) -> DataFrame:
    """Train multiple models on a shared 70/15/15 split of rows with `post_id`, `label` and `embedding`.

    If `grid` is set, first tune logistic regression's `c` with 3-fold cross-validation on the training set, or on
    a sample of `search_size` training rows. Each model is saved under its name, along with `encoder` if provided.

    Returns each post's `split`, `fold` and probability from each model, plus `c` and the `validation_auc` of
    the tree model trained with early stopping.
    """
    spark = embeddings.sparkSession
    data_split = sampling.three_way_split(embeddings, "post_id")
    training.require_both_classes(data_split)
    features = training.stored_vectors(embeddings, encoder)

    def train_model(name: str) -> DataFrame:
        recipe = models[name]
        search_report = {}
        model_stats = {}
        if isinstance(recipe.learner, LogisticSettings):
            if grid:
                recipe, search_report = search(
                    tuning_df, "post_id", grid.candidates(), features
                )
            model_stats["c"] = recipe.learner.c
        report_dir = f"{run_dir}/training/{name}"
        save_path = f"{save_dir or run_dir + '/models'}/{name}"
        scored_df = fit_and_report(
            recipe,
            prepared_split,
            "post_id",
            features,
            report_dir,
            save_path,
            search_report,
        )
        if recipe.stops_early:
            model_stats["validation_auc"] = read_report(spark, report_dir)[
                "training"
            ].get("validation_roc_auc")
        stat_cols = (
            lit(value).cast("double").alias(stat_name)
            for stat_name, value in model_stats.items()
        )
        return scored_df.select(
            "post_id", col("p").alias(PROBABILITY_COLUMNS[name]), *stat_cols
        )

    with training.ready_to_fit(
        list(models.values())[-1], data_split, "post_id", features
    ) as prepared_split:
        tuning_df = training.rows_to_search(prepared_split, "post_id", search_size)
        folds = write_table(
            sampling.k_fold_split(tuning_df, "post_id").rows.select("post_id", "fold"),
            f"{run_dir}/folds",
        )
        scores = run_concurrently(
            spark, {name: partial(train_model, name) for name in models}
        )
    reports = {
        name: read_report(spark, f"{run_dir}/training/{name}") for name in models
    }
    dataset_stats = {
        "label_counts": training.class_sizes(data_split.sizes),
        "split_sizes": data_split.sizes,
    }
    write_report(spark, run_dir, dataset_stats | reports)
    posts = data_split.rows.select("post_id", "label", "split")
    joined_df = reduce(
        lambda acc, df: acc.join(df, "post_id", "left"),
        [folds, *scores.values()],
        posts,
    )
    columns = [
        *posts.columns,
        "fold",
        "c",
        *PROBABILITY_COLUMNS.values(),
        "validation_auc",
    ]
    return joined_df.select(*(name for name in columns if name in joined_df.columns))


def train_on_labelled_file(
    spark: SparkSession,
    csv_path: str,
    encoder: Features | None,
    models: Mapping[str, Recipe] = DEFAULT_MODELS,
    grid: EmbeddingGrid | None = EmbeddingGrid(),
    save_dir: str | None = None,
    vectors_path: str | None = None,
    batch_size: int | None = None,
    subset_size: int | None = None,
    search_size: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean a CSV of content and labels, write the embeddings to the `vectors` table, and run `train_on_vectors`.

    To skip encoding, set `vectors_path` to a precomputed table of `post_id` and `embedding`. The job fails if
    any post is missing from that table. Set `subset_size` to use a stratified sample of the posts.
    """
    if not (encoder or vectors_path):
        raise ValueError("Give an encoder, stored vectors or both")
    run_dir = resolve_output_dir(spark, output_dir, "vector-training")
    ingest_csv(spark, csv_path, "labelled_posts", run_dir)
    posts = inputs.load_labelled_texts(spark, run_dir, spread=not vectors_path)
    if subset_size:
        posts = sampling.proportional_sample(posts, "post_id", subset_size)
    if vectors_path:
        precomputed_df = conform_to_schema(
            spark.read.parquet(vectors_path), _VECTOR_COLUMNS, vectors_path
        )
        embeddings = posts.drop("text").join(precomputed_df, "post_id", "left")
    else:
        embeddings = write_embeddings(posts, encoder, f"{run_dir}/vectors", batch_size)
    return train_on_vectors(
        embeddings, encoder, run_dir, models, grid, save_dir, search_size
    )
