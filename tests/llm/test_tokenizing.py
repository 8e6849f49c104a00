"""Tests that cached encoding and two-tier token counting match the reference tokenizer libraries."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import token_counts, tokenizing
from tallyhouse.llm.hash_table import NOT_FOUND, HashTable
from tallyhouse.llm.slabs import iter_text_chunks
from tallyhouse.llm.tokenizing import Tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")
CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2009\u2028\u3000.,'!aZ7éàΣ\u0301日😀"
FRAGMENTS = (*CHARACTERS, "'s", "'ll", "<|endoftext|>", "the")


def encode_texts(tokenizer, texts):
    for _, chunk in iter_text_chunks(pa.array(texts, pa.string())):
        ids, offsets = tokenizer.encoder().encode(chunk, end_id=7)
        yield from (token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1]))


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_pretokenization_preserves_token_ids(spark, vocabulary):
    sampled_fragments = np.random.default_rng(0).choice(FRAGMENTS, (20_000, 8))
    texts = [*EDGE_CASE_TEXTS, *map("".join, sampled_fragments)]
    tokenizer = Tokenizer.load(spark, vocabulary)
    assert tokenizer.shared.value["splittable"]
    assert list(encode_texts(tokenizer, texts)) == [
        [*ids, 7] for ids in reference_token_ids(vocabulary, texts)
    ]


def test_resetting_full_cache_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PRETOKENS", 64)
    tokenizer = Tokenizer.load(spark, VOCABULARIES[1])
    texts = [make_random_text(seed, 20 * seed) for seed in range(8)]
    assert [
        next(encode_texts(tokenizer, [text]))[:-1] for text in texts
    ] == reference_token_ids(VOCABULARIES[1], texts)


def test_unsupported_pretokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], VOCABULARIES[1]).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    actual = [
        ids[:-1]
        for ids in encode_texts(Tokenizer.load(spark, str(path)), EDGE_CASE_TEXTS)
    ]
    assert actual == reference_token_ids(str(path), EDGE_CASE_TEXTS)


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 40).map(lambda key: key * 16)), st.lists(st.integers(0, 640))
)
def test_hash_table_handles_collisions(keys, lookup_keys):
    table = HashTable.with_room_for(len(keys))
    table.insert(np.array(list(keys), np.uint64), np.array(list(keys), np.int32))
    assert table.get(np.array([*keys, *lookup_keys], np.uint64)).tolist() == [
        key if key in keys else NOT_FOUND for key in [*keys, *lookup_keys]
    ]


def test_count_tokens_handles_edge_cases_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "MERGE_FAN_IN", 2)
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    counts_df = token_counts.count_tokens(
        docs_df, Tokenizer.load(spark, VOCABULARIES[0])
    )
    assert counts_df.columns == docs_df.columns
    expected_counts = map(
        len, reference_token_ids(VOCABULARIES[0], [text for _, text in rows])
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(row[0], n) for row, n in zip(rows, expected_counts)],
    )


def test_frequent_pretokens_keeps_most_common_entries(spark):
    docs_df = documents(spark, [(1, " unbelievably" * 9 + " a" * 3 + " once")])
    table = token_counts.frequent_pretokens(
        docs_df, Tokenizer.load(spark, VOCABULARIES[1]), size=1
    )
    ((_, chunk),) = iter_text_chunks(pa.array([" unbelievably a once"]))
    assert table.get(tokenizing.split_pretokens(chunk).fingerprints()).tolist() == [
        1,
        NOT_FOUND,
        NOT_FOUND,
    ]


def test_token_counts_match_sentencepiece(spark):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    counts_df = token_counts.count_tokens(
        docs_df, Tokenizer.load(spark, "piece_bpe_32k.model")
    )
    assert_rows(
        counts_df,
        [
            (i, text, len(processor.encode(text or "")))
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )


def test_empty_input_produces_no_token_counts(spark):
    assert (
        token_counts.count_tokens(
            documents(spark, []), Tokenizer.load(spark, VOCABULARIES[0])
        ).collect()
        == []
    )
