"""Model persistence: build models from tables with a size check, and save and load model folders.

A model folder contains the feature and classifier tables or files, plus a `model.json` manifest that
lists them. The manifest is written last, so readers see either the old or the new model, never a mix.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flagstone.functions.decisions import Calibrator
from flagstone.models.classifiers import BoostedTrees, LinearClassifier, TextModel
from flagstone.models.features import (
    INTERCEPT,
    Features,
    StoredVectors,
    TokenEncoder,
    Vocabulary,
    matrix_to_list_array,
    list_array_to_matrix,
)
from flagstone.models.joined import JoinedEncoder, JoinedVocabulary, StoredBoostedTrees
from flagstone.models.transformer import (
    NETWORK_FILE,
    TOKENIZER_FILE,
    TransformerEncoder,
)
from flagstone.session import run_concurrently
from flagstone.sources import storage

MODEL_FILE = "model.json"
CALIBRATOR_FILE = "calibrator.json"

# Every task holds a copy of the models it applies. Tables above these limits are joined or read in chunks instead.
MAX_ROWS = {"vocabulary": 250_000, "token_vectors": 200_000, "tree_nodes": 1_000_000}
MAX_VECTOR_BYTES = 128 << 20

_BYTES_PER_FILE = 32 << 20


def collect_if_small(table: DataFrame, max_rows: int) -> pa.Table | DataFrame:
    """Collect `table` as an Arrow table if it has at most `max_rows` rows, otherwise return it unchanged."""
    collected = table.limit(max_rows + 1).toArrow()
    return table if collected.num_rows > max_rows else collected


def _to_string_array(column: pa.ChunkedArray) -> pa.Array:
    return column.cast(pa.string()).combine_chunks()


def build_vocabulary(terms: pa.Table | DataFrame) -> Vocabulary | JoinedVocabulary:
    """Build a vocabulary from rows of `term` and `idf`. Features are indexed by term in code-point order."""
    if isinstance(terms, DataFrame):
        return JoinedVocabulary(terms)
    terms = terms.sort_by("term")
    return Vocabulary(_to_string_array(terms["term"]), terms["idf"].to_numpy())


def _build_linear_model(terms: pa.Table | DataFrame, intercept: float) -> TextModel:
    coefficients = (
        np.ones(1)
        if isinstance(terms, DataFrame)
        else terms.sort_by("term")["coef"].to_numpy()
    )
    return TextModel(build_vocabulary(terms), LinearClassifier(coefficients, intercept))


def linear_model_from(table: DataFrame) -> TextModel:
    """Build a linear model from rows of `term`, `idf` and `coef`, one of which may hold the intercept."""
    terms = collect_if_small(table, MAX_ROWS["vocabulary"])
    if isinstance(terms, DataFrame):
        intercept = (
            terms.filter(terms.term == INTERCEPT).groupBy().sum("coef").first()[0]
        )
        return _build_linear_model(
            terms.filter(terms.term != INTERCEPT), intercept or 0.0
        )
    is_intercept = pc.field("term") == INTERCEPT
    return _build_linear_model(
        terms.filter(~is_intercept),
        float(terms.filter(is_intercept)["coef"].to_numpy().sum()),
    )


def encoder_from(table: DataFrame) -> TokenEncoder | JoinedEncoder:
    """Build an encoder from rows of `token` and `embedding`: in-memory if within the size limits, else join-based."""
    first_row = table.first()
    if not first_row or not first_row.embedding:
        raise ValueError("There are no token vectors")
    width = len(first_row.embedding)
    vectors = collect_if_small(
        table, min(MAX_ROWS["token_vectors"], MAX_VECTOR_BYTES // (4 * width))
    )
    if isinstance(vectors, DataFrame):
        return JoinedEncoder(table, width)
    vectors = vectors.sort_by("token")
    return TokenEncoder(
        _to_string_array(vectors["token"]),
        list_array_to_matrix(vectors["embedding"].combine_chunks(), width),
    )


def build_tree_model(nodes: pa.Table | DataFrame, features: Features) -> TextModel:
    """Build a tree model from a node table, as returned by `collect_if_small`, and the features it splits on."""
    if isinstance(nodes, DataFrame):
        return TextModel(features, StoredBoostedTrees(nodes))
    if isinstance(features, JoinedVocabulary):
        features = replace(
            features, terms=_to_string_array(nodes["term"]).unique().sort()
        )
    return TextModel(features, _build_boosted_trees(nodes, features))


def iter_tree_chunks(model: TextModel) -> Iterator[TextModel]:
    """Yield the trees of a `StoredBoostedTrees` model in order, in chunks of whole trees that fit in memory."""
    nodes = model.classifier.nodes
    tree_stats = (
        nodes.groupBy("tree_no")
        .count()
        .selectExpr("min(tree_no)", "max(tree_no)", "max(count)")
    )
    first_tree, last_tree, max_tree_size = tree_stats.first()
    trees_per_chunk = max(1, MAX_ROWS["tree_nodes"] // max_tree_size)
    for start in range(first_tree, last_tree + 1, trees_per_chunk):
        if chunk := nodes.filter(
            nodes.tree_no.between(start, start + trees_per_chunk - 1)
        ).toArrow():
            yield build_tree_model(chunk, model.features)


def _is_vocabulary(features: Features) -> bool:
    return isinstance(features, (Vocabulary, JoinedVocabulary))


def _build_boosted_trees(nodes: pa.Table, features: Features) -> BoostedTrees:
    """Build boosted trees from one row per node. Nodes split on a vocabulary `term` or the vector component `dim`."""
    if not nodes.num_rows:
        raise ValueError("The tree model has no nodes")
    nodes = nodes.sort_by(
        [("tree_no", "ascending"), ("is_root", "descending"), ("node_id", "ascending")]
    )
    is_leaf = nodes["is_leaf"].to_numpy()
    node_indices = np.arange(nodes.num_rows)

    def find_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
        return pc.index_in(values, value_set).fill_null(-1).to_numpy()

    below, above = (
        np.where(
            is_leaf,
            node_indices,
            find_indices(nodes[child_col], nodes["node_id"].combine_chunks()),
        )
        for child_col in ("below_id", "above_id")
    )
    split_features = (
        find_indices(nodes["term"], features.terms)
        if _is_vocabulary(features)
        else nodes["dim"].to_numpy()
    )
    split_features = np.where(is_leaf, -1, split_features)
    if min(below.min(), above.min()) < 0 or split_features.max() >= features.width:
        raise ValueError(
            "A tree node points at a node or a component that does not exist"
        )
    roots = np.flatnonzero(nodes["is_root"])
    return BoostedTrees(
        roots,
        split_features,
        nodes["cut"].to_numpy(),
        below,
        above,
        nodes["leaf"].to_numpy(),
    )


def _build_node_table(trees: BoostedTrees, features: Features) -> pa.Table:
    node_ids = np.arange(len(trees.leaf))
    splits_on_terms = _is_vocabulary(features)
    terms = (
        features.terms.take(pa.array(trees.feature, mask=trees.feature < 0))
        if splits_on_terms
        else None
    )
    return pa.table(
        {
            "node_id": node_ids,
            "tree_no": np.searchsorted(trees.roots, node_ids, side="right").astype(
                np.int32
            ),
            "is_root": np.isin(node_ids, trees.roots),
            "is_leaf": trees.below == node_ids,
            "term": (
                terms.fill_null("") if splits_on_terms else pa.repeat("", len(node_ids))
            ),
            "dim": np.where(splits_on_terms, -1, trees.feature).astype(np.int32),
            "cut": trees.cut,
            "below_id": trees.below,
            "above_id": trees.above,
            "leaf": trees.leaf,
        }
    )


def save_model(spark: SparkSession, model: TextModel, folder: str) -> None:
    """Save features and classifier together, creating the folder or replacing the model in it."""
    tables = {}
    manifest = {}
    features = model.features
    if isinstance(features, StoredVectors):
        features = features.encoder or features
    match features:
        case Vocabulary(terms, idf):
            tables["vocabulary"] = pa.table({"term": terms, "idf": idf})
        case JoinedVocabulary(table):
            tables["vocabulary"] = table
        case TokenEncoder(tokens, vectors):
            tables["token_vectors"] = pa.table(
                {"token": tokens, "embedding": matrix_to_list_array(vectors)}
            )
        case JoinedEncoder(table):
            tables["token_vectors"] = table
        case TransformerEncoder(source_dir):
            target_dir = storage.unique_name("transformer")
            for name in (NETWORK_FILE, TOKENIZER_FILE):
                storage.copy(
                    spark, f"{source_dir}/{name}", f"{folder}/{target_dir}/{name}"
                )
            manifest["transformer"] = asdict(replace(features, model_dir=target_dir))
        case StoredVectors(width):
            manifest["vector_width"] = width
        case other:
            raise TypeError(f"Cannot save features of type {type(other).__name__}")
    match model.classifier:
        case LinearClassifier(coefficients, intercept):
            manifest["intercept"] = intercept
            if isinstance(features, Vocabulary):
                tables["vocabulary"] = tables["vocabulary"].append_column(
                    "coef", pa.array(coefficients)
                )
            elif not _is_vocabulary(features):
                tables["coefficients"] = pa.table(
                    {"feature": np.arange(len(coefficients)), "coef": coefficients}
                )
        case StoredBoostedTrees(nodes):
            tables["tree_nodes"] = nodes
        case trees:
            tables["tree_nodes"] = _build_node_table(trees, features)

    def write_table(kind: str) -> str:
        name = storage.unique_name(kind)
        table = tables[kind]
        if isinstance(table, pa.Table):
            table = spark.createDataFrame(table).coalesce(
                1 + table.nbytes // _BYTES_PER_FILE
            )
        table.write.parquet(f"{folder}/{name}")
        return name

    manifest["tables"] = run_concurrently(
        spark, {kind: partial(write_table, kind) for kind in tables}
    )
    storage.write_json(spark, f"{folder}/{MODEL_FILE}", manifest)


def has_model(spark: SparkSession, folder: str) -> bool:
    return storage.exists(spark, f"{folder}/{MODEL_FILE}")


def load_model(spark: SparkSession, folder: str) -> TextModel:
    """Load a model written by `save_model`. Raises FileNotFoundError, naming the artifact, if one is missing."""
    manifest = storage.read_json(spark, f"{folder}/{MODEL_FILE}")

    def read_table(kind: str) -> DataFrame:
        path = f"{folder}/{manifest['tables'][kind]}"
        if not any(name.endswith(".parquet") for name in storage.list_dir(spark, path)):
            raise FileNotFoundError(
                f"The model in {folder} lacks its {kind} table: {path}"
            )
        return spark.read.parquet(path)

    if manifest["tables"].keys() == {"vocabulary"}:
        return _build_linear_model(
            collect_if_small(read_table("vocabulary"), MAX_ROWS["vocabulary"]),
            manifest["intercept"],
        )
    if "transformer" in manifest:
        encoder = TransformerEncoder(**manifest["transformer"])
        features = replace(encoder, model_dir=posixpath.join(folder, encoder.model_dir))
    elif "vector_width" in manifest:
        features = StoredVectors(manifest["vector_width"])
    elif "token_vectors" in manifest["tables"]:
        features = encoder_from(read_table("token_vectors"))
    else:
        features = build_vocabulary(
            collect_if_small(read_table("vocabulary"), MAX_ROWS["vocabulary"])
        )
    if "tree_nodes" in manifest["tables"]:
        return build_tree_model(
            collect_if_small(read_table("tree_nodes"), MAX_ROWS["tree_nodes"]), features
        )
    coefficients = (
        read_table("coefficients").toArrow().sort_by("feature")["coef"].to_numpy()
    )
    return TextModel(features, LinearClassifier(coefficients, manifest["intercept"]))


def save_calibrator(spark: SparkSession, calibrator: Calibrator, folder: str) -> None:
    storage.write_json(spark, f"{folder}/{CALIBRATOR_FILE}", asdict(calibrator))


def load_calibrator(spark: SparkSession, folder: str) -> Calibrator | None:
    """Load the calibrator saved in `folder`, or return None if there is none."""
    path = f"{folder}/{CALIBRATOR_FILE}"
    return (
        Calibrator(**storage.read_json(spark, path))
        if storage.exists(spark, path)
        else None
    )
