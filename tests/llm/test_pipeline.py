"""Tests that each corpus pipeline stage removes only the data quality issue it targets."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.runtime import materialize
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

# The toxic terms and the credential are synthetic test data.
CLEAN = [
    *((seed, make_random_text(seed, 80)) for seed in range(100, 200)),
    *dict.fromkeys(make_edge_case_rows()),
]
TOXIC = [
    (seed, f"grobnak {make_random_text(seed, 80)} plurg") for seed in range(200, 250)
]
COPIES = [
    (300, f"{make_random_text(100, 80)} more"),
    (301, make_random_text(101, 80)),
    CLEAN[5],
]
CONTAMINATED = [(400, f"{make_random_text(400, 30)} {make_random_text(9000, 12)}")]
SECRET = (500, "password=k7Qz9vLm2XwR4t")
REDACTED = (500, "password=<SECRET>")


def write_tables(output_dir, rows):
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    tables = {
        "documents": pa.Table.from_pylist(docs, schema),
        "labels": pa.table({"doc_id": range(100, 250), "toxic": [0] * 100 + [1] * 50}),
        "benchmark": pa.table({"item_id": [1], "text": [make_random_text(9000, 30)]}),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    input_dir = write_tables(tmp_path, [*CLEAN, *TOXIC, *COPIES, *CONTAMINATED, SECRET])
    docs_df = with_clashing_columns(read_table(spark, input_dir, "documents"))
    input_dtypes = docs_df.dtypes
    expected_by_stage = (
        [*COPIES, *CONTAMINATED, SECRET],
        [*CONTAMINATED, SECRET],
        [SECRET],
        [REDACTED],
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_dtypes
        assert_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1] or "")) for row in CLEAN + expected],
        )
    packed_row = (
        corpus_pipeline.pack(spark, docs_df, input_dir).where("doc_id = 500").first()
    )
    assert np.frombuffer(packed_row.ids, "<u2").tolist() == [
        *reference_token_ids(corpus_pipeline.VOCABULARY_FILE, [REDACTED[1]])[0],
        0,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "text")]])
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows))
    assert_rows(
        packed_df.select("doc_id", "doc_tokens"),
        [(doc_id, doc_id) for doc_id, _ in rows],
    )
