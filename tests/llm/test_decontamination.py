"""Tests that benchmark matches agree with a brute-force search and that only contaminated content is removed."""

import hashlib
import re

import numpy as np
import pytest
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.slabs import Spans
from tallyhouse.runtime import create_literal_df
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

LONG_ITEM = make_random_text(1, 14)
ITEMS = [
    (2, LONG_ITEM),
    (10, LONG_ITEM),
    (3, "Émile's CAT"),
    (3, "x"),
    (4, None),
    (5, "?!"),
    (None, "no id"),
]
TEXTS = [
    f"é start {LONG_ITEM.upper()}, end",
    " ".join(LONG_ITEM.split()[:9]),
    " ".join(LONG_ITEM.split()[9:]),
    "émile s cat; Émile s cat. Émile s cats",
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_search(rows, items):
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        doc_words = words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.fixture
def benchmark(spark):
    return create_literal_df(spark, "item_id bigint, text string", ITEMS)


@pytest.mark.parametrize("max_bytes", [1 << 20, 150])
def test_contamination_matches_reference_regardless_of_benchmark_chunking(
    spark, benchmark, max_bytes
):
    rows = [*make_edge_case_rows(), *enumerate(TEXTS, 100)]
    docs = with_clashing_columns(documents(spark, rows)).coalesce(1)
    actual = find_contamination(
        docs, with_clashing_columns(benchmark), max_benchmark_bytes=max_bytes
    )
    assert actual.columns == [*docs.columns, "contamination"]
    assert_rows(
        actual.select("doc_id", "contamination.*").drop("spans"),
        reference_contamination_search(rows, ITEMS),
    )


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        Spans, "fingerprints", lambda spans: np.ones(len(spans.starts), np.uint64)
    )
    rows = list(enumerate(TEXTS))
    actual = find_contamination(documents(spark, rows), benchmark)
    assert_rows(
        actual.select("doc_id", "contamination.*").drop("spans"),
        reference_contamination_search(rows, ITEMS),
    )


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    docs = documents(spark, enumerate([*TEXTS, None]))
    clean_rows = [(1, TEXTS[1]), (2, TEXTS[2]), (4, None)]
    assert_rows(decontaminate(docs, benchmark), clean_rows)
    redacted_rows = [(0, "é start , end"), (3, "émile s cat; . Émile s cats")]
    assert_rows(
        decontaminate(docs, benchmark, remove="spans"), clean_rows + redacted_rows
    )


def test_handles_empty_inputs(spark, benchmark):
    assert decontaminate(documents(spark, []), benchmark).collect() == []
    assert decontaminate(
        documents(spark, enumerate(TEXTS)), benchmark.limit(0)
    ).count() == len(TEXTS)


def test_handles_document_repeating_ngram_shared_by_all_items(spark):
    instruction = make_random_text(0, 10)
    benchmark = spark.range(20_000).selectExpr(
        "id AS item_id", f"concat('{instruction} question', id) AS text"
    )
    actual = find_contamination(
        documents(spark, [(1, f"{instruction} other " * 20_000)]), benchmark
    ).first()
    assert actual.contamination[:3] == (220_000, 200_000, list(range(20_000)))
