"""Test storage, reads and recomputation during training, with size limits lowered to simulate a large table."""

import time

import numpy as np
import pyarrow as pa
import pytest

from flagstone.models.features import TokenEncoder
from flagstone.operators import terms
from flagstone.operators.terms import VocabularySettings

_RNG = np.random.default_rng(0)
WORDS = [f"w{index:02}" for index in range(40)]
ENCODER = TokenEncoder(pa.array(WORDS), _RNG.normal(size=(40, 16)))
# Synthetic posts: the two classes sample from different but overlapping subsets of the vocabulary.
TOKENS = [
    _RNG.choice(WORDS[15 * (row % 2) :][:25], _RNG.integers(9)).tolist()
    for row in range(300)
]


@pytest.fixture(scope="module")
def rows(spark):
    table = pa.table(
        {
            "id": np.arange(300),
            "label": np.arange(300, dtype=np.int32) % 2,
            "tokens": TOKENS,
        }
    )
    return spark.createDataFrame(table).coalesce(1)


def test_out_of_fold_vocabulary_from_shared_counts_matches_direct_fit(rows):
    folds_df = rows.selectExpr("tokens", "id % 3 as fold")
    fold_settings = [
        VocabularySettings(20, 1, 3, 0.15),
        VocabularySettings(50, 2),
        VocabularySettings(5_000, 2, 0),
    ]
    frequencies = terms.count_out_of_fold_frequencies(folds_df, 3, fold_settings)
    for fold, settings in enumerate(fold_settings):
        expected = terms.fit_vocabulary(
            folds_df.filter(f"fold != {fold}"), 200, settings
        ).collect()
        assert (
            expected
            and terms.fit_out_of_fold_vocabulary(
                frequencies, fold, 200, settings
            ).collect()
            == expected
        )
