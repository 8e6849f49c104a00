"""Tests for TFRecord round trips of token IDs and for corruption detection."""

import struct
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallyhouse.llm import records
from tallyhouse.llm.crc32c import crc32c
from tallyhouse.llm.tokenizing import Tokenizer
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark, VOCABULARY)


def bitwise_crc32c(content):
    crc = 0xFFFFFFFF
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_published_test_vectors():
    assert crc32c([b"123456789", bytes(32), b"\xff" * 32, b""]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0x62A8AB43,
        0,
    ]


@settings(deadline=None, max_examples=30)
@given(st.lists(st.tuples(st.binary(max_size=40), st.integers(0, 70)), max_size=5))
def test_crc32c_matches_bitwise_reference(patterns):
    payloads = [pattern * repeats for pattern, repeats in patterns]
    assert crc32c(payloads).tolist() == list(map(bitwise_crc32c, payloads))
    assert records.decode_records(records.frame(payloads)) == payloads


def test_record_layout_matches_tfrecord_format():
    def pack_masked_crc(content):
        checksum = bitwise_crc32c(content)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 3)
    assert records.frame([b"abc"]) == length + pack_masked_crc(
        length
    ) + b"abc" + pack_masked_crc(b"abc")


def test_detects_bit_flips_and_truncation_at_every_offset():
    # Simulate corruption with a flipped bit or a truncated trailing record.
    content = records.frame([b"abc"])
    for offset in range(len(content)):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        for corrupted in (flipped, content + content[:offset] + b"?"):
            with pytest.raises(ValueError, match="checksum"):
                records.decode_records(corrupted)


@pytest.mark.parametrize("shuffle_seed", [None, 5])
def test_edge_case_rows_round_trip(
    spark, tokenizer, tmp_path, monkeypatch, shuffle_seed
):
    monkeypatch.setattr(records, "TOKENS_PER_READ_TASK", 400_000)
    rows = [
        *make_edge_case_rows(),
        *((doc_id, make_random_text(doc_id, 30)) for doc_id in range(200, 100, -1)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    records.write_records(
        docs_df, tokenizer, str(tmp_path), end_id=1, text_bytes_per_file=300_000
    )
    assert len(list(tmp_path.glob("records/*"))) > 2
    # Simulate an orphaned file from a failed write attempt.
    (tmp_path / "records" / "part-00000000-lost.tfrecord").write_bytes(b"half a record")

    read_rows = records.read_records(spark, str(tmp_path), shuffle_seed).collect()
    expected = [
        (row[0], [*ids, 1])
        for row, ids in zip(
            rows, reference_token_ids(VOCABULARY, [text for _, text in rows])
        )
    ]
    assert_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in read_rows],
        expected,
    )
    sorted_rows = sorted(read_rows, key=lambda row: row.start)
    assert (sorted_rows == read_rows) == (shuffle_seed is None)
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(row.n_tokens for row in sorted_rows[:-1]),
    ]
    assert [row.doc_id for row in sorted_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]


def test_rejects_truncated_file(spark, tokenizer, tmp_path):
    records.write_records(
        documents(spark, [(1, "one")]), tokenizer, str(tmp_path), end_id=1
    )
    next(tmp_path.glob("records/*")).write_bytes(b"")
    with pytest.raises(PythonException, match="do not match their index"):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tokenizer, tmp_path):
    records.write_records(documents(spark, []), tokenizer, str(tmp_path), end_id=1)
    assert records.read_records(spark, str(tmp_path)).collect() == []
