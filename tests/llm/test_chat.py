"""Tests that formatted conversations round-trip losslessly for arbitrary text. All turns are synthetic."""

import hashlib
import re
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallyhouse.llm.chat import (
    format_conversations,
    compute_round_trip_digests,
    as_text_parts,
    with_expanded_tokens,
)
from tallyhouse.llm.chat_template import ChatTemplate, PartFlattener
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    make_random_text,
    with_clashing_columns,
)
from tests.support.comparing import assert_rows

TEMPLATE = ChatTemplate()
VOCABULARY = "byte_bpe_50k.json"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = (
    "<",
    "[",
    "\\",
    "|end|>",
    "|content|>",
    "|turn|>",
    "|image|>",
    "/s>",
    "INST]",
    "a",
    "\n",
)
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    normalized = [
        (str(row[0]), row[1] is None, row[1] or 0, row[2] or "", row[3] or "", row[0])
        for row in rows
    ]
    for conv_id, conv_rows in groupby(sorted(normalized), lambda row: row[5]):
        turns = [row[3:5] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def select_digest_columns(digests):
    return digests.select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXTS, st.lists(ADVERSARIAL_TEXTS, max_size=3)),
        max_size=3,
    )
)
def test_escaping_prevents_control_token_injection_and_is_reversible(turns):
    flattener = PartFlattener(TEMPLATE)
    for role, texts in turns:
        flattener.add_turn(role, [{"text": text} for text in texts])
    assert list(TEMPLATE.turns(flattener.text())) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert not any(
        token in flattener.text() for token in (*TEMPLATE.reserved, TEMPLATE.image)
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    part_type = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
    question = [
        {"text": "é?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "video"},
    ]
    answer = [
        {"text": "<s>"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "text", "text": "see"},
    ]
    answer += [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = create_literal_df(
        spark, f"conv_id bigint, turn int, role string, parts array<{part_type}>", rows
    )
    (row,) = with_expanded_tokens(
        format_conversations(turns), Tokenizer.load(spark, VOCABULARY)
    ).collect()
    assert row.text == (
        "<|turn|>user<|content|>é?<|image|><|document|><|end|>"
        "<|turn|>assistant<|content|><\\s><|audio|>see<|document|><|audio|><|end|>"
        "<|turn|>user<|content|><|end|>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "<\\s>",
        "see",
    ]
    assert [
        (part.type, part.uri, row.text[part.offset :][:5], part.n_tokens)
        for part in row.attachments
    ] == [
        ("image", "a.png", "<|ima", 3),
        ("video", None, "<|doc", 256),
        ("audio", "b.wav", "<|aud", 38),
        ("document", "c.pdf", "<|doc", 512),
        ("audio", None, "<|aud", 25),
    ]
    (text_ids,) = reference_token_ids(
        VOCABULARY, [re.sub(r"<\|(image|audio|document)\|>", "", row.text)]
    )
    assert (row.attachment_tokens, row.n_tokens) == (834, 834 + len(text_ids))


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_and_multi_segment_conversations_round_trip(spark):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate((*EDGE_CASE_TEXTS, make_random_text(0, 250_000)))
    ]
    rows += [
        (2, turn // 2, ("user", "assistant")[turn % 2], f"[INST]{turn}")
        for turn in range(500)
    ]
    rows += [*[(3, 0, "assistant", "again")] * 200, (3, None, None, None)]
    rows += [(None, 0, "user", "a"), (None, 0, "user", "b")]
    turns = with_clashing_columns(
        create_literal_df(spark, TURNS_SCHEMA, rows)
    ).withColumn("parts", as_text_parts("text"))
    formatted = format_conversations(turns, max_segment_bytes=5000)
    assert (
        formatted.where("conv_id > 1").selectExpr("max(length(text))").first()[0] < 5000
    )
    assert_rows(
        select_digest_columns(compute_round_trip_digests(formatted)),
        reference_digests(rows),
    )
