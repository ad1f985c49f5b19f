"""Near-duplicate clustering using MinHash LSH, exact Jaccard verification and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from flagstone.llm.components import connected_components
from flagstone.llm.frames import (
    Columns,
    documents,
    prepare_lookup_table,
    map_texts,
    compute_salted_totals,
    with_group_totals,
)
from flagstone.llm.minhash import MinHash
from flagstone.llm.texts import TextBuffer, make_list_array
from flagstone.session import get_shuffle_partitions
from flagstone.sources.storage import checkpointed

_TILE = ("home", "low_chunk", "high_chunk")
# Fixed overhead added to each document's shingle count, which bounds the number of documents per chunk.
_ROW_WEIGHT = 512
# A shingle set is shuffled once per probe-side chunk in its group. Above this many, counting shingles is cheaper.
_CROWD_CHUNKS = 4


def group_near_copies(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_shingles: int = 400_000
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and that document is kept. Text is split on
    ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size becomes a single shingle.

    Identical shingle sets are deduplicated by digest first. Members of each LSH bucket are then compared only with
    its smallest id (the pivot), which resolves a dense cluster of any size in linear time. Oversized groups caused
    by a shared passage also take linear time: exact shingle counts prune members that cannot meet the threshold,
    and the rest are compared with the most representative member. Buckets that still span multiple components are
    searched exhaustively, so no candidate is dropped. Comparisons run on pairs of chunks of about `chunk_shingles`
    shingles: each filters by signature, verifies on the full sets, and emits only edges that merge components.
    Candidate pairs are never materialized as rows.

    Rows with no words or a null id are never linked and always kept. Rows with the same id share the same edges
    and result. Other columns are dropped, and empty input produces empty output.
    """
    docs = documents(docs)
    sketches = checkpointed(sketch(docs, minhash))
    eligible = sketches.filter("n_shingles > 0 and doc_id is not null")
    digest_groups = with_group_totals(
        eligible.select("doc_id", "digest"),
        "digest",
        "doc_id",
        F.min("doc_id").alias("original"),
    )
    duplicates = prepare_lookup_table(digest_groups.filter("doc_id != original"))
    members = checkpointed(
        _shared_buckets(eligible.join(duplicates, ["doc_id", "digest"], "left_anti"))
    )
    candidate_docs = docs.join(
        prepare_lookup_table(members.select("doc_id").distinct()), "doc_id", "left_semi"
    ).distinct()
    shingle_sets = checkpointed(_compute_shingle_sets(candidate_docs, minhash))

    def merge_components(
        edges: DataFrame, roster: DataFrame, among_guests: bool
    ) -> DataFrame:
        new_edges = _verify_candidates(
            _seats(roster, chunk_shingles, among_guests), shingle_sets, minhash
        )
        return prepare_lookup_table(
            connected_components(new_edges.union(edges)).toDF("doc_id", "component_id")
        )

    components = merge_components(
        duplicates.select("doc_id", "original"),
        _build_pivot_groups(members),
        among_guests=False,
    )
    unresolved = checkpointed(
        _build_unresolved_groups(_with_components(members, components))
    )
    oversized, regular = _split_oversized_groups(unresolved, chunk_shingles)
    if oversized is not None:
        candidates = checkpointed(
            _find_link_candidates(oversized, shingle_sets, minhash)
        )
        components = merge_components(
            components, _build_pivot_groups(candidates), among_guests=False
        )
        unresolved = checkpointed(
            regular.unionByName(
                _build_unresolved_groups(_with_components(candidates, components))
            )
        )
    if not unresolved.isEmpty():
        components = merge_components(components, unresolved, among_guests=True)
    clustered = _with_components(sketches.select("doc_id", "n_shingles"), components)
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_copies(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `group_near_copies` with all their columns, deduplicated by non-null id."""
    decisions = (
        group_near_copies(docs, minhash)
        .filter("doc_id is not null")
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = prepare_lookup_table(decisions.filter("not kept or count > 1"))
    unique_docs = docs.join(flagged_ids, "doc_id", "left_anti")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    row = min_by(struct("*"), to_json(struct("*"))).alias("row")
    return unique_docs.union(
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(row)
        .select("row.*")
    )


def sketch(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `doc_id` with the size and 128-bit `digest` of its shingle set, and its LSH `buckets`."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = minhash.shingle_sets(TextBuffer.of(batch["text"]))
        keys = minhash.band_keys(minhash.signatures(shingles, offsets))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(packed_set)
                for packed_set in TextBuffer(shingles.tobytes(), 8 * offsets)
            ],
            "buckets": make_list_array(
                minhash.bands * np.arange(len(batch) + 1), keys.ravel()
            ),
        }

    return map_texts(
        docs,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
        process_batch,
    )


def _compute_shingle_sets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = minhash.shingle_sets(TextBuffer.of(batch["text"]))
        # The low byte of each MinHash value is enough: collisions only send a few extra pairs to the exact check.
        signatures = [
            row.tobytes()
            for row in minhash.signatures(shingles, offsets).astype(np.uint8)
        ]
        packed_sets = TextBuffer(shingles.tobytes(), 8 * offsets).to_arrow()
        return {
            "doc_id": batch["doc_id"],
            "signature": signatures,
            "shingles": packed_sets,
        }

    return map_texts(
        docs, "doc_id bigint, signature binary, shingles binary", process_batch
    ).filter("length(shingles) > 0")


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's `size` and smallest id (`pivot`)."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    aggregates = F.min("doc_id").alias("pivot"), count("*").alias("size")
    salted, buckets = compute_salted_totals(entries, "bucket", "doc_id", *aggregates)
    return salted.join(
        prepare_lookup_table(buckets.filter("size > 1")), ["bucket", "salt"]
    ).drop("salt")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _build_comparison_groups(
    members: DataFrame, group_key: Column, is_probe: Column
) -> DataFrame:
    """Assign members to a comparison group (`home`), on either the probe side (`is_guest`) or the reference side.

    Probe documents are compared with reference documents. Reference documents are never compared with each other.
    """
    group_cols = group_key.alias("home"), is_probe.alias("is_guest")
    return members.select(
        *group_cols, "doc_id", "component_id", "n_shingles"
    ).distinct()


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build groups that compare each pivot with the other members of all its buckets."""
    singletons = members.withColumn("component_id", col("doc_id"))
    return _build_comparison_groups(
        singletons, col("pivot"), col("doc_id") != col("pivot")
    )


def _build_unresolved_groups(members: DataFrame) -> DataFrame:
    """Build groups for buckets with unchecked cross-component pairs, using the largest component as the reference."""
    members = members.filter("size > 2")
    salted, buckets = compute_salted_totals(
        members, "bucket", "doc_id", count("*").alias("total")
    )
    component_sizes = members.groupBy("bucket", "component_id").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component_id")).alias("host")
    )
    unresolved = buckets.join(largest, "bucket").filter("host.count < total")
    reference_id = col("host.component_id")
    return _build_comparison_groups(
        salted.join(unresolved, ["bucket", "salt"]),
        xxhash64("pivot", reference_id),
        col("component_id") != reference_id,
    )


def _comparison_weight() -> Column:
    return col("n_shingles") + _ROW_WEIGHT


def _split_oversized_groups(
    roster: DataFrame, chunk_shingles: int
) -> tuple[DataFrame | None, DataFrame]:
    """Split `roster` into groups with too many probes for exhaustive comparison (None if absent) and the rest."""
    salted, group_loads = compute_salted_totals(
        roster,
        "home",
        "doc_id",
        F.sum(when(col("is_guest"), _comparison_weight())).alias("load"),
    )
    skewed_keys = group_loads.filter(col("load") > _CROWD_CHUNKS * chunk_shingles)
    if skewed_keys.isEmpty():
        return None, roster
    skewed_keys = prepare_lookup_table(skewed_keys)
    oversized, regular = (
        salted.join(skewed_keys, ["home", "salt"], how).drop("salt")
        for how in ("left_semi", "left_anti")
    )
    return oversized, regular


def _find_link_candidates(
    oversized: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prune each oversized group to members that could still link components, as a `bucket` with a new `pivot`.

    A shingle is exclusive if no other component contains it. For members A and B of different components, the
    intersection is at most A's shared shingles, and the union is at least all of A plus B's exclusive shingles.
    The pivot has the fewest exclusive shingles, so a member that fails this bound against it fails against all.
    """
    n_shingles = col("n_shingles")
    n_shared = col("n_shared")
    candidates = oversized.join(
        _count_shared_shingles(oversized, shingle_sets), "doc_id"
    ).filter(minhash.reaches(n_shared, n_shingles))
    pivot = F.min(
        struct(greatest(n_shingles - n_shared, lit(0)).alias("n_own"), "doc_id")
    ).alias("typical")
    return (
        with_group_totals(
            checkpointed(candidates), "home", "doc_id", pivot, count("*").alias("size")
        )
        .filter(
            minhash.reaches(n_shared, n_shingles + col("typical.n_own"))
            | (col("doc_id") == col("typical.doc_id"))
        )
        .selectExpr(
            "doc_id", "n_shingles", "home as bucket", "typical.doc_id as pivot", "size"
        )
    )


def _count_shared_shingles(roster: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count each document's shingles that also occur in another component of `roster`, omitting zero counts."""

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = TextBuffer.of(batch["shingles"])
            shingles = make_list_array(
                packed.offsets // 8, np.frombuffer(packed.raw, np.int64)
            )
            yield batch.drop_columns("shingles").append_column("shingles", shingles)

    members = prepare_lookup_table(roster.select("doc_id", "component_id").distinct())
    occurrences = (
        shingle_sets.join(members, "doc_id")
        .select("doc_id", "component_id", "shingles")
        .mapInArrow(
            unpack_shingles,
            "doc_id bigint, component_id bigint, shingles array<bigint>",
        )
        .select("doc_id", "component_id", explode("shingles").alias("shingle"))
    )
    is_shared = (F.min("component_id") != F.max("component_id")).alias("is_shared")
    salted, shingles = compute_salted_totals(
        occurrences, "shingle", "doc_id", is_shared
    )
    shared = salted.join(
        prepare_lookup_table(shingles.filter("is_shared")),
        ["shingle", "salt"],
        "left_semi",
    )
    return shared.groupBy("doc_id").agg(count("*").alias("n_shared"))


def _seats(roster: DataFrame, chunk_shingles: int, among_guests: bool) -> DataFrame:
    """Hash both sides of each group into chunks and replicate each document to all of its tiles (chunk pairs).

    If `among_guests` is set, probe chunks are also paired with each other.
    """
    weight = _comparison_weight()
    is_probe = col("is_guest")

    def count_chunks(side: Column) -> Column:
        return least(ceil(F.sum(when(side, weight)) / chunk_shingles), count_if(side))

    chunk_counts = count_chunks(is_probe).alias("guests"), count_chunks(
        ~is_probe
    ).alias("hosts")
    groups = with_group_totals(roster, "home", "doc_id", *chunk_counts)
    n_probe_chunks = col("guests")
    n_ref_chunks = col("hosts")
    doc_hash = xxhash64("doc_id")
    chunk = when(is_probe, pmod(doc_hash, n_probe_chunks)).otherwise(
        n_probe_chunks + pmod(doc_hash, n_ref_chunks)
    )
    probe_targets = sequence(
        lit(0) if among_guests else n_probe_chunks, n_probe_chunks + n_ref_chunks - 1
    )
    paired_chunk = explode(
        when(is_probe, probe_targets).otherwise(sequence(lit(0), n_probe_chunks - 1))
    )
    assignments = groups.filter("guests > 0").select(
        "*", chunk.alias("chunk"), paired_chunk.alias("partner")
    )
    tile_exprs = (
        "home",
        "least(chunk, partner) as low_chunk",
        "greatest(chunk, partner) as high_chunk",
    )
    return assignments.selectExpr(*tile_exprs, "chunk", "doc_id", "component_id")


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges between components. Each task holds one tile in memory at a time."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        edges = []
        for (_, low, high), tile in groupby(rows, itemgetter(*_TILE)):
            tile = list(tile)
            left, right = (
                [row for row in tile if row["chunk"] == chunk] for chunk in (low, high)
            )
            if left and right:
                edges.extend(_find_spanning_edges(left, right, minhash))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    tiles = shingle_sets.join(prepare_lookup_table(assignments), "doc_id").repartition(
        get_shuffle_partitions(shingle_sets.sparkSession), *_TILE
    )
    return tiles.sortWithinPartitions(*_TILE).mapInArrow(
        verify_partition, "one bigint, other bigint"
    )


def _find_spanning_edges(
    left: Sequence[dict], right: Sequence[dict], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest over the components that have near-duplicates between `left` and `right`."""
    signatures = (
        np.stack([np.frombuffer(row["signature"], np.uint8) for row in side])
        for side in (left, right)
    )
    labels = np.array([row["component_id"] for row in (*left, *right)])
    left_labels = labels[: len(left)]
    right_labels = labels[len(left) :]
    is_candidate = minhash.verify(*signatures) & (left_labels[:, None] != right_labels)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    if not len(rows):
        return
    confirmed = minhash.confirm(
        [np.frombuffer(left[row]["shingles"], np.uint64) for row in rows],
        [np.frombuffer(right[column]["shingles"], np.uint64) for column in columns],
    )
    for row, is_match in zip(rows, confirmed):
        label = int(left_labels[row])
        if matched_labels := set(right_labels[columns[is_match]].tolist()) - {label}:
            labels[np.isin(labels, list(matched_labels))] = label
            yield from ((label, other) for other in matched_labels)
