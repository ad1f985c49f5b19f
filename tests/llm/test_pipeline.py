import zlib

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.samples import SYLLABLES, apply_random_edits, generate_text


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = generate_text("footer", 9)
    question = generate_text("question", 14)
    clean_docs = {
        doc_id: (generate_text(doc_id, 150, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 15)
    }
    injected_docs = {
        100: ("12 34 !", "north"),
        101: (None, None),
        **{
            doc_id: (f"{generate_text(doc_id, 80)}\n{footer}", "north")
            for doc_id in (102, 103, 104)
        },
        99: (f"{footer}\n", "north"),
        105: (apply_random_edits(clean_docs[0][0], 0, 1), "north"),
        106: clean_docs[1],
        107: (f"{generate_text(107, 60)} {question.title()}", "north"),
        108: (generate_text(108, 60_000), None),
        109: (f"{generate_text(109, 100)} {generate_text(109, 100, 'south')}", None),
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": None,
            "n_chars": text and len(text),
        }
        for doc_id, (text, lang) in (clean_docs | injected_docs).items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    rows_by_stage = [
        rows,
        *(
            pq.read_table(tmp_path / "out" / name).to_pylist()
            for name, _ in corpus_pipeline.STAGES
        ),
    ]
    docs_by_stage = [
        {row["doc_id"]: row for row in stage_rows} for stage_rows in rows_by_stage
    ]
    assert [
        before.keys() - after.keys()
        for before, after in zip(docs_by_stage, docs_by_stage[1:])
    ] == [
        {100, 101},
        {99},
        {105, 106},
        {107},
        set(),
    ]
    assert [
        footer in docs_by_stage[4][doc_id]["text"] for doc_id in (102, 103, 104)
    ] == [False, False, True]
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage[4])
    assert sum(piece.length for piece in pieces) == sum(
        row["doc_tokens"] for row in docs_by_stage[5].values()
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
