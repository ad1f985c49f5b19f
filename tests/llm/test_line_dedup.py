import numpy as np
import pytest

from flagstone.llm.line_dedup import drop_repeated_lines
from flagstone.llm.perfect_hash import PerfectHash
from tests.llm import plain
from tests.llm.samples import assert_rows, make_docs_df, make_edge_case_corpus
from tests.support import physical_plan

LINE = "Twenty characters ok"
BOUNDARY_CASES = [
    (900, f"{LINE}\n{'é' * 19}\n{'É' * 20}\nonly in two documents here\n{LINE}"),
    (
        901,
        f"\t {LINE.upper()}\r\n{'é' * 19}\n{'é' * 20}\nonly in two documents here\nonly in two documents here",
    ),
    (902, f"{LINE}\n{'é' * 19}\n{'é' * 20}\n\u00a0{LINE}\n{LINE}\n"),
]


@pytest.mark.parametrize("size", [0, 1, 2, 9, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(
        PerfectHash(perfect_hash.bits, perfect_hash.level_sizes).slots(keys)
    ) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 4 * size + 64


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"keys_per_shard": 2},
        {"keys_per_shard": 2, "max_broadcast_keys": 0, "block_bytes": 8_000},
    ],
    ids=["one shard", "broadcast shards", "probes sent to shards"],
)
def test_line_dedup_matches_reference(spark, settings):
    rows = make_edge_case_corpus() + BOUNDARY_CASES
    expected = plain.deduplicate_lines(rows)
    assert [n_dropped for _, _, n_dropped in expected[-3:]] == [2, 1, 0]
    deduped_df = drop_repeated_lines(make_docs_df(spark, rows), **settings)
    assert ("Exchange" in physical_plan(deduped_df)) == (
        "max_broadcast_keys" in settings
    )
    assert_rows(
        deduped_df, [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)]
    )
