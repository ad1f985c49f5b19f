import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    lit,
    spark_partition_id,
)

from flagstone.llm import frames, near_dedup
from flagstone.llm.components import connected_components
from flagstone.llm.minhash import MinHash
from flagstone.llm.near_dedup import drop_near_copies, group_near_copies
from flagstone.llm.texts import TextBuffer
from tests.llm import plain
from tests.llm.samples import (
    assert_rows,
    apply_random_edits,
    make_docs_df,
    generate_text,
    make_edge_case_corpus,
)


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_components_match_union_find_on_chains_hubs_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(200, 500)),
        (7, 7),
        (900, 200),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "one bigint, other bigint")
    )
    assert_rows(
        components_df,
        [
            (node, root)
            for node, root in plain.components(edges).items()
            if node != root
        ],
    )


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        make_numbered_words(f"w{pair}x", start, start + 94)
        for pair in range(300)
        for start in (0, 10)
    ]
    minhash = MinHash()
    signatures = minhash.signatures(
        *minhash.shingle_sets(TextBuffer.of(pa.array(texts)))
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / minhash.hashes), rel=0.2
    )


@pytest.mark.parametrize(
    ("percent", "chunk_shingles", "broadcast_rows"),
    [(85, 400_000, 10_000), (80, 9_000, 0)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, percent, chunk_shingles, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    base_text = generate_text("base", 200)
    long_text = generate_text("long", 30_000)
    # A sparse cluster: most members are near-duplicates of one other member but not of any bucket's pivot.
    cluster = [
        apply_random_edits(apply_random_edits(base_text, pair, 5), (pair, side), 1)
        for pair in range(40)
        for side in range(2)
    ]
    chain = [make_numbered_words("c", 6 * step, 6 * step + 100) for step in range(12)]
    borderline = [
        make_numbered_words(f"b{size}x", 0, 4 + count)
        for size in (percent, percent - 1)
        for count in (100, size)
    ]
    texts = [
        *cluster,
        *chain,
        *borderline,
        "Two Words",
        "two\nwords",
        "words two",
        long_text,
        apply_random_edits(long_text, 0, 100),
    ]
    rows = (
        make_edge_case_corpus()
        + list(enumerate(texts, start=1_000))
        + [(1_000 + i, None) for i in range(9)]
    )
    groups_df = group_near_copies(
        make_docs_df(spark, rows), MinHash(percent / 100), chunk_shingles
    )
    expected = zip(rows, plain.near_duplicate_groups(rows, percent))
    assert_rows(
        groups_df,
        [
            (doc_id, size, root, root == doc_id)
            for (doc_id, _), (size, root) in expected
        ],
    )


@pytest.fixture
def fully_compared(monkeypatch) -> set[int]:
    """Record the IDs of documents that reach the exhaustive search in a candidate group of more than 50."""
    doc_ids, original_seats = set(), near_dedup._seats

    def spy(members_df, chunk_shingles, among_guests):
        if among_guests:
            large_groups_df = (
                members_df.groupBy("home")
                .agg(collect_set("doc_id").alias("ids"))
                .filter("size(ids) > 50")
            )
            doc_ids.update(*(group.ids for group in large_groups_df.collect()))
        return original_seats(members_df, chunk_shingles, among_guests)

    monkeypatch.setattr(near_dedup, "_seats", spy)
    return doc_ids


def assert_groups_match_brute_force(spark, rows, chunk_shingles):
    groups_df = group_near_copies(
        make_docs_df(spark, rows), chunk_shingles=chunk_shingles
    )
    expected = zip(rows, plain.near_duplicate_groups(rows, 80))
    assert_rows(
        groups_df,
        [
            (doc_id, size, root, root == doc_id)
            for (doc_id, _), (size, root) in expected
        ],
    )


def test_groups_documents_with_common_passage_without_comparing_all_pairs(
    spark, fully_compared
):
    # With 100 shared shingles, two texts are near-duplicates if their suffixes total at most 25 words.
    suffixes = [make_numbered_words(f"t{i}x", 0, 45 - i % 41) for i in range(410)]
    rows = [
        (doc_id, f"{make_numbered_words('p', 0, 104)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    assert_groups_match_brute_force(spark, rows, chunk_shingles=1_000)
    assert len(fully_compared) < len(rows) / 2


def test_links_pairs_that_share_only_an_oversized_bucket(
    spark, monkeypatch, fully_compared
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    original_shared_buckets = near_dedup._shared_buckets
    single_bucket = array(lit(0))
    monkeypatch.setattr(
        near_dedup,
        "_shared_buckets",
        lambda df: original_shared_buckets(df.withColumn("buckets", single_bucket)),
    )
    singletons = [make_numbered_words(f"l{i}x", 0, 26 + i % 30) for i in range(100)]
    # Sharing 160 of 200 shingles exactly meets the Jaccard threshold; 160 of 201 falls below it.
    pairs = [
        make_numbered_words(f"s{pair}x", 0, size)
        for pair in range(60)
        for size in (60, 100 + pair % 2)
    ]
    rows = [
        (doc_id, f"{make_numbered_words('p', 0, 104)} {suffix}")
        for doc_id, suffix in enumerate(singletons + pairs)
    ]
    rows += [
        (101, rows[101][1].upper()),
        (
            105,
            f"{make_numbered_words('p', 0, 104)} {make_numbered_words('other', 0, 300)}",
        ),
    ]
    assert_groups_match_brute_force(spark, rows, chunk_shingles=9_000)
    assert min(fully_compared) == len(singletons)


def test_keeps_one_row_per_group(spark):
    text = generate_text("kept", 200)
    other_text = generate_text("other", 200)
    rows = [
        (2, text),
        (1, apply_random_edits(text, 0, 1)),
        (3, other_text),
        (3, other_text),
        (4, None),
        (5, ""),
        (None, text),
    ]
    assert_rows(drop_near_copies(make_docs_df(spark, rows)), rows[1:2] + rows[3:])


def test_group_totals_spread_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    totals_df = frames.with_group_totals(
        skewed_df, "key", "id", F.count("*").alias("size")
    )
    partition_counts = (
        totals_df.groupBy(spark_partition_id())
        .agg(F.count("*"), count_if(col("size") == 10_000))
        .collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 7_500
        and sum(row[2] for row in partition_counts) == 10_000
    )
