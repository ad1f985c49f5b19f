"""Toxicity scoring with weighted k-nearest neighbours (k-NN), returning the neighbours to explain each score."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least, lit, log, xxhash64

from flagstone.llm.arrays import lengths_to_offsets
from flagstone.llm.block_max import BlockMaxIndex
from flagstone.llm.frames import (
    Columns,
    documents,
    prepare_lookup_table,
    map_texts,
    with_text_columns,
)
from flagstone.llm.minhash import MinHash
from flagstone.llm.near_dedup import sketch
from flagstone.llm.stems import REPEAT_MARKER, count_words_and_stems, count_terms
from flagstone.llm.texts import make_list_array
from flagstone.sources.storage import checkpointed
from flagstone.sources.tables import conform_to_schema

_ADDED_SCHEMA = (
    "score double, predicted int, vote double, terms array<string>, "
    "neighbours array<struct<doc_id: bigint, toxic: int, cosine: double>>"
)
_DEDUP_MINHASH = MinHash(threshold=0.7, hashes=48, max_miss=0.01)
_CALIBRATION_SAMPLE_MODULUS = 5
# Each neighbour has weight cosine / (distance + _SMOOTHING). The base rate is a prior with weight _BASE_WEIGHT.
_SMOOTHING = 0.25
_BASE_WEIGHT = 0.5
_VOTE_MARGIN = 0.001


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity model. `neighbours` is the k in k-NN.

    The vocabulary has up to `max_terms` terms (see `stems`) that are at least `min_lift` times as common in toxic
    examples as in clean ones, with a likelihood-ratio statistic of at least `min_significance`. Without this feature
    selection, a few insults would barely affect cosine similarity, and neighbours would match on topic, not tone.

    Fitting uses a hash-based sample of up to `max_examples` labelled documents, truncated to a total of
    `max_postings` (document, term) pairs. This bounds the size of the index, which is broadcast.
    """

    neighbours: int = 15
    max_terms: int = 20_000
    min_lift: float = 4.0
    min_significance: float = 20.0
    max_examples: int = 200_000
    max_postings: int = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the vocabulary, the example index, and the Platt scaling slope and intercept."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    base_rate: float
    neighbours: int
    calibration: tuple[float, float] = (1.0, 0.0)

    def _nearest(
        self, terms: np.ndarray, weights: np.ndarray, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(terms):
            return terms, weights
        indices, cosines = self.index.nearest(
            terms, weights, self.neighbours + (exclude_id is not None)
        )
        keep_mask = self.doc_ids[indices] != exclude_id
        return indices[keep_mask][: self.neighbours], cosines[keep_mask][
            : self.neighbours
        ].clip(max=1)

    def predict(self, batch: pa.RecordBatch, leave_own_out: bool = False) -> Columns:
        rows, terms, counts = count_terms(batch["text"], self.vocabulary)
        weights = _normalized_tfidf(rows, terms, counts, self.idf)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        exclude_ids = (
            batch["doc_id"].to_pylist() if leave_own_out else [None] * len(batch)
        )
        matches = [
            self._nearest(terms[start:end], weights[start:end], exclude_id)
            for (start, end), exclude_id in zip(pairwise(offsets.tolist()), exclude_ids)
        ]
        sizes = [len(indices) for indices, _ in matches]
        indices, cosines = map(np.concatenate, zip(*matches))
        query_rows = np.repeat(np.arange(len(batch)), sizes)
        vote_weights = cosines / (1 - cosines + _SMOOTHING)
        toxic, total = (
            np.bincount(query_rows, w, len(batch))
            for w in (vote_weights * self.labels[indices], vote_weights)
        )
        votes = (toxic + _BASE_WEIGHT * self.base_rate) / (total + _BASE_WEIGHT)
        scores = 1 / (1 + np.exp(-_build_design_matrix(votes) @ self.calibration))
        neighbour_fields = [self.doc_ids[indices], self.labels[indices], cosines]
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "vote": votes,
            "terms": make_list_array(offsets, self.vocabulary.take(terms)),
            "neighbours": make_list_array(
                lengths_to_offsets(sizes),
                pa.StructArray.from_arrays(
                    neighbour_fields, ["doc_id", "toxic", "cosine"]
                ),
            ),
        }


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model by indexing the documents in `labels` (`doc_id`, `toxic` 0 or 1) as L2-normalized TF-IDF vectors.

    Document frequencies are computed over all of `docs`. Near-duplicates with the same label are deduplicated to
    the smallest id, since their shared words would otherwise be selected as toxic terms. A fifth of the examples is
    held out from vocabulary selection, and their leave-one-out votes calibrate the scores by Platt scaling.

    Labels that are null, other than 0 or 1, or without a document are ignored. Conflicting labels resolve to toxic,
    and texts that share an id are merged into one example. Without examples, every text scores 0.25.
    """
    docs = documents(docs)
    sampled_labels = prepare_lookup_table(
        _sample_examples(docs, labels, settings.max_examples)
    )
    examples = docs.join(sampled_labels, "doc_id")
    vocabulary = _select_terms(
        examples.filter("not calibrates"),
        sampled_labels.filter("not calibrates"),
        settings,
    )

    def count_batch_terms(batch: pa.RecordBatch) -> Columns:
        rows, terms, counts = count_terms(batch["text"], vocabulary)
        return {"doc_id": batch["doc_id"].take(rows), "term": terms, "uses": counts}

    term_counts = checkpointed(
        map_texts(docs, "doc_id bigint, term int, uses bigint", count_batch_terms)
    )
    doc_counts = term_counts.groupBy("term").count().toArrow()
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    idf = np.log((1 + docs.count()) / (1 + doc_freqs)) + 1
    model = _index_examples(term_counts, sampled_labels, vocabulary, idf, settings)
    return replace(model, calibration=_calibrate(examples.filter("calibrates"), model))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, leave_own_out: bool = False
) -> DataFrame:
    """Add the calibrated `score`, `predicted` (1 if score >= 0.5), the raw `vote`, and explanation columns.

    The explanation is the text's vocabulary `terms` and its nearest `neighbours` by exact cosine similarity, with
    ties broken by smallest id. Scoring needs no shuffle and depends only on the text, unless `leave_own_out` excludes
    each example from its own neighbours. A text with no vocabulary terms, including a null or empty one, has no
    neighbours and gets the base rate of such examples. Duplicate rows and null ids are scored normally. Other
    columns pass through unless they share a name with an output column. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def make_predict_fn():
        local_model = cloudpickle.loads(broadcast_model.value)
        return lambda batch: local_model.predict(batch, leave_own_out)

    return with_text_columns(docs, _ADDED_SCHEMA, make_predict_fn)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the labelled ids, dropping any that share a MinHash bucket with a smaller id of the same label."""
    valid_labels = conform_to_schema(
        labels, {"doc_id": "bigint", "toxic": "int"}, "the labels"
    ).filter("toxic in (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("lot", xxhash64("doc_id"))
    )
    sample = prepare_lookup_table(doc_labels.orderBy("lot").limit(max_examples))
    sketches = sketch(docs.join(sample, "doc_id", "left_semi"), _DEDUP_MINHASH).join(
        sample, "doc_id"
    )
    doc_buckets = sketches.select("doc_id", "toxic", explode("buckets").alias("bucket"))
    min_id_counts = (
        doc_buckets.groupBy("bucket", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    deduplicated = min_id_counts.filter(F.col("count") >= _DEDUP_MINHASH.bands).join(
        sample, "doc_id"
    )
    return deduplicated.selectExpr(
        "doc_id",
        "toxic",
        "lot",
        f"lot % {_CALIBRATION_SAMPLE_MODULUS} = 0 as calibrates",
    )


def _select_terms(
    examples: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select terms associated with toxic examples using Dunning's likelihood-ratio test, and return them sorted."""
    count_cols = ("toxic", "clean", "toxic_again", "clean_again")

    def count_by_label(batch: pa.RecordBatch) -> Columns:
        forms, postings = count_words_and_stems(batch["text"])
        is_toxic = batch["toxic"].to_numpy()[postings.rows] == 1
        is_repeated = postings.counts > 1
        masks = zip(
            count_cols,
            (is_toxic, ~is_toxic, is_toxic & is_repeated, ~is_toxic & is_repeated),
        )
        return {
            "form": forms,
            **{
                name: np.bincount(postings.terms[mask], minlength=len(forms))
                for name, mask in masks
            },
        }

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    n_toxic, n_clean = map(
        lit, labels.selectExpr("count_if(toxic = 1)", "count_if(toxic = 0)").first()
    )
    toxic = least("toxic", n_toxic)
    clean = least("clean", n_clean)
    total = n_toxic + n_clean
    contingency_sum = sum_x_log_x(toxic, clean, n_toxic - toxic, n_clean - clean, total)
    significance = 2 * (
        contingency_sum
        - sum_x_log_x(n_toxic, n_clean, toxic + clean, total - toxic - clean)
    )
    unpivot_expr = f"stack(2, form, toxic, clean, form || '{REPEAT_MARKER}', toxic_again, clean_again)"
    schema = ", ".join(["form string", *(f"{name} bigint" for name in count_cols)])
    selected = (
        map_texts(examples.select("text", "toxic"), schema, count_by_label)
        .groupBy("form")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .selectExpr(f"{unpivot_expr} as (term, toxic, clean)")
        .filter(toxic * n_clean >= settings.min_lift * clean * n_toxic)
        .filter(significance >= settings.min_significance)
        .orderBy(significance.desc(), "term")
        .limit(settings.max_terms)
    )
    return pa.array(sorted(row.term for row in selected.collect()), pa.large_string())


def _index_examples(
    term_counts: DataFrame,
    sample: DataFrame,
    vocabulary: pa.Array,
    idf: np.ndarray,
    settings: ToxicitySettings,
) -> ToxicityModel:
    postings = (
        term_counts.join(sample, "doc_id")
        .groupBy("doc_id", "toxic", "lot", "term")
        .agg(F.sum("uses").alias("uses"))
    )
    doc_sizes = (
        sample.toArrow()
        .join(postings.groupBy("doc_id").count().toArrow(), "doc_id")
        .sort_by("lot")
    )
    running_total = np.cumsum(doc_sizes["count"].fill_null(0).to_numpy())
    if len(running_total) and running_total[-1] > settings.max_postings:
        postings = postings.filter(
            F.col("lot")
            < doc_sizes["lot"][np.argmax(running_total > settings.max_postings)].as_py()
        )
    no_term_labels = doc_sizes.filter(pc.field("count").is_null())["toxic"].to_numpy()
    ids, labels, terms, counts = (
        col.to_numpy() for col in postings.drop("lot").toArrow().sort_by("term").columns
    )
    doc_ids, first_indices, rows = np.unique(
        ids, return_index=True, return_inverse=True
    )
    index = BlockMaxIndex.build(
        rows, terms, _normalized_tfidf(rows, terms, counts, idf), len(vocabulary)
    )
    base_rate = (no_term_labels.sum() + 0.5) / (len(no_term_labels) + 2)
    return ToxicityModel(
        vocabulary,
        idf,
        index,
        doc_ids,
        labels[first_indices],
        base_rate,
        settings.neighbours,
    )


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit a logistic regression of the label on the vote's log-odds, with a unit L2 penalty towards the identity."""
    scored = score_toxicity(examples, model, leave_own_out=True)
    vote_counts = sorted(scored.groupBy(F.round("vote", 4), "toxic").count().collect())
    votes, labels, counts = np.array(vote_counts, float).reshape(-1, 3).T
    design = _build_design_matrix(votes)
    identity = np.array([1.0, 0.0])

    def loss(coef: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (design @ coef))
            + ((coef - identity) ** 2).sum() / 2
        )

    coef = identity
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design @ coef))
        hessian = design.T * (counts * probs * (1 - probs)) @ design + np.eye(2)
        newton_step = np.linalg.solve(
            hessian, design.T @ (counts * (probs - labels)) + coef - identity
        )
        coef = min(
            (coef - newton_step / 2**halvings for halvings in range(10)), key=loss
        )
    return tuple(coef.tolist())


def _build_design_matrix(votes: np.ndarray) -> np.ndarray:
    votes = votes.clip(_VOTE_MARGIN, 1 - _VOTE_MARGIN)
    return np.column_stack([np.log(votes / (1 - votes)), np.ones(len(votes))])


def _normalized_tfidf(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]
