"""Small synthetic test corpora and helpers for running operators on them."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": ["ka", "ri", "to", "mu", "nen", "sa", "lä", "yk", "ho", "vi"],
    "south": ["que", "lo", "ña", "ci", "ón", "de", "ma", "es", "ju", "bra"],
    "east": ["жи", "ва", "но", "ст", "ко", "ры", "да", "ше", "ум", "по"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "\0",
    "a",
    "12 34",
    "😀" * 30,
    "é\u00a0É\u2028x\x85y\x1cz",
    "a" * 300,
]


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(24)}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    """Build exact and near duplicates, shared passages, periodic and edge-case texts, with null, duplicate and extreme ids."""
    rng = random.Random(0)
    passages = [
        generate_text(("passage", num_words), num_words)
        for num_words in (7, 12, 49, 50, 51, 75, 160)
    ]
    texts = [
        rng.choice(" \n").join(
            [
                generate_text(seed, rng.randint(0, 70)),
                *rng.sample(passages, 2),
                generate_text(-seed, 9),
            ]
        )
        for seed in range(60)
    ]
    texts += [apply_random_edits(passages[-1], seed, seed % 4) for seed in range(20)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *passages,
        "ab " * 90,
        "x " + "ab " * 60,
        " ".join([generate_text("own", 60)] * 2),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    null_id_text = generate_text("lonely", 70)
    duplicate_text = generate_text("twice", 70)
    extreme_id_rows = [(2**62, passages[-2]), (-(2**62), passages[-3])]
    null_id_rows = [(None, texts[0]), (None, null_id_text), (None, null_id_text)]
    return [
        *rows,
        *extreme_id_rows,
        *null_id_rows,
        (500, duplicate_text),
        (500, duplicate_text),
        (3, duplicate_text[9:]),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(map(_to_hashable, actual_df.collect())) == Counter(
        map(_to_hashable, expected)
    )
