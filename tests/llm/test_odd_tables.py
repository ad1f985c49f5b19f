"""Test all operators and pipeline stages against empty tables, nulls, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from flagstone.llm.decontamination import find_benchmark_overlap
from flagstone.llm.language import fit_language_model, identify_languages
from flagstone.llm.line_dedup import drop_repeated_lines
from flagstone.llm.near_dedup import drop_near_copies, group_near_copies
from flagstone.llm.packing import pack_documents
from flagstone.llm.quality import score_quality
from flagstone.llm.queries import default_tokenizer_path
from flagstone.llm.suffix_array import remove_repeated_bytes
from flagstone.llm.suffix_trees import remove_repeated_passages
from flagstone.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, assert_rows, make_docs_df, generate_text

OPERATORS = {
    "lines": drop_repeated_lines,
    "bytes": remove_repeated_bytes,
    "passages": remove_repeated_passages,
    "quality": lambda docs: score_quality(docs)[0],
    "languages": lambda docs: identify_languages(
        docs, fit_language_model(docs, steps=5)
    ),
    "overlap": lambda docs: find_benchmark_overlap(
        docs, docs.selectExpr("doc_id as item_id", "text")
    ),
    "groups": group_near_copies,
    "survivors": drop_near_copies,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, docs.selectExpr("doc_id", "0 as toxic"))
    ),
    "pieces": lambda docs: pack_documents(docs, default_tokenizer_path()),
}
CONFLICTING_COLUMNS = [
    "block",
    "salt",
    "count",
    "row",
    "_3",
    "a.b",
    "`",
    "twice",
    "twice",
    "SCORE",
    "n_words",
    "kept",
]


@pytest.fixture(scope="module")
def outcomes(spark, start_cases, tiny_dir):
    text = generate_text("repeated", 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, text),
        (None, text),
        (None, None),
    ]
    docs = make_docs_df(spark, rows).selectExpr(
        "*",
        "if(doc_id > 5, 'north', null) as lang",
        "string(null) as source",
        "bigint(length(text)) as n_chars",
    )

    def run_case(name):
        transform = OPERATORS.get(
            name, lambda df: dict(STAGES)[name](spark, df, tiny_dir)
        )
        conflicting_df = docs.select(
            *(lit("extra").alias(column) for column in CONFLICTING_COLUMNS), "*"
        )
        return [
            transform(df).checkpoint() for df in (docs, conflicting_df, docs.limit(0))
        ]

    return start_cases(test_odd_tables_give_defined_results, run_case)


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_odd_tables_give_defined_results(request, outcomes, name):
    baseline_df, conflicting_df, empty_df = outcomes[request.node.name].result()
    assert (
        not baseline_df.isEmpty()
        and empty_df.isEmpty()
        and empty_df.dtypes == baseline_df.dtypes
    )
    assert_rows(conflicting_df.select(baseline_df.columns), baseline_df.collect())
    if name in OPERATORS and "source" in baseline_df.columns:
        assert (
            conflicting_df.columns.count("twice") == 2
            and conflicting_df.first()["a.b"] == "extra"
        )
    if name in dict(STAGES[:-1]):
        assert conflicting_df.columns == list(DOCUMENT_COLUMNS)
