"""Test reports against their SQL or Python reference implementations on sample data and edge cases."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagstone.llm import queries, queries_sql
from tests.llm import plain
from tests.llm.samples import assert_rows, generate_text, make_edge_case_corpus
from tests.support import assert_same_rows, read_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tiny_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return tiny_dir
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [text for _, text in make_edge_case_corpus()] + [generate_text(0, 300)] * 3
    ids = range(len(texts))
    items = [
        generate_text(("passage", 12), 12),
        generate_text(("passage", 7), 7),
        None,
        "A",
    ]
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": texts[::-1], "html": texts}),
        corpus_dir / "pages.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [9, 10, 11, 12], "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def read_document_texts(data_dir: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


@pytest.mark.parametrize(
    "report",
    [
        queries.line_dedup_report,
        queries.archive_report,
        queries.repeated_passages_report,
        queries.contamination_report,
    ],
)
def test_report_matches_sql(spark, data_dir, report):
    assert_same_rows(
        report(spark, data_dir),
        run_sql(getattr(queries_sql, report.__name__.upper()), data_dir),
    )


def test_repeated_bytes_report_matches_reference(spark, data_dir):
    docs = read_document_texts(data_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(bytes(remaining)).hexdigest(),
        )
        for (doc_id, _), (size, spans, remaining) in zip(
            docs, plain.remove_repeated_spans(docs, plain.utf8, 50)
        )
    ]
    assert_rows(queries.repeated_bytes_report(spark, data_dir), expected)


def test_near_duplicate_report_matches_reference(spark, small_dir):
    docs = read_document_texts(small_dir)
    groups = zip(docs, plain.near_duplicate_groups(docs, 85))
    expected = [
        (doc_id, size, root, root == doc_id) for (doc_id, _), (size, root) in groups
    ]
    assert_rows(queries.near_duplicate_report(spark, small_dir), expected)
