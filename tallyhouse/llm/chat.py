"""Format conversations of typed content parts as training text with a loss mask.

Turns are shuffled once to group them by conversation. A conversation too large for one row is first split at turn
boundaries into segments, which are formatted by separate tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, regexp_replace, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column, named_exprs
from tallyhouse.llm.chat_template import ChatTemplate, PartFlattener
from tallyhouse.llm.columns import wrap_in_struct
from tallyhouse.llm.slabs import CHUNK_BYTES, limit_arrow_batches
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.tokenizing import Tokenizer
from tallyhouse.operators.joins import lookup_join, materialize_with_stats
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.runtime import materialize

FORMATTED_SCHEMA = """
    conv_id bigint, segment bigint, is_whole boolean, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<type: string, uri: string, offset: bigint, n_tokens: bigint>>, attachment_tokens bigint
"""
DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    n_attachments bigint, attachment_tokens bigint
"""

_TURN_ORDER = ("unnumbered", "turn", "role", "parts")
# Estimated overhead per turn and per part, in addition to the text.
_MARKUP_BYTES = 64

Record = dict[str, Any]


def as_text_parts(text: Column | str) -> Column:
    """Wrap a plain text column in an array containing a single text part."""
    return array(struct(lit("text").alias("type"), as_column(text).alias("text")))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into rows of ``FORMATTED_SCHEMA``.

    A part is a struct with ``type`` and ``text``, and optionally ``uri``, ``width``, ``height``, ``seconds`` and
    ``pages``. Offsets are in code points of the segment's ``text``. A conversation larger than ``max_segment_bytes``
    has ``is_whole`` set to false; concatenate its segments in ascending order to get the full text.

    Null roles, parts and texts are treated as empty, and a null type defaults to text. Null turn numbers sort last,
    ties are broken by role and content, and duplicate rows are preserved. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    parts_bytes_sql = f"aggregate(parts, 0L, (total, part) -> total + {_MARKUP_BYTES} + coalesce(octet_length(part.text), 0))"
    sized_turns = turns.select(
        *named_exprs(
            conv_id="bigint(conv_id)",
            unnumbered="turn IS NULL",
            role="coalesce(role, '')",
        ),
        "turn",
        "parts",
        *named_exprs(bytes=f"{_MARKUP_BYTES} + coalesce({parts_bytes_sql}, 0)"),
    )
    conversation_sizes = sized_turns.groupBy("conv_id").agg(
        *named_exprs(bytes="sum(bytes)")
    )
    oversized_ids = materialize_with_stats(
        conversation_sizes.where(f"bytes > {max_segment_bytes}").select("conv_id")
    )
    segments = lookup_join(sized_turns, oversized_ids, ["conv_id"], "left_anti").select(
        "*", *named_exprs(segment="0L", is_whole="true")
    )
    if oversized_ids.n_rows:
        turns_to_split = lookup_join(
            sized_turns, oversized_ids, ["conv_id"], "left_semi"
        )
        turns_with_totals = with_running_totals(
            turns_to_split, {"bytes": "bytes"}, _TURN_ORDER, by=["conv_id"]
        )
        segmented_turns = turns_with_totals.select(
            "*",
            *named_exprs(
                segment=f"(running_bytes - bytes) div {max_segment_bytes}",
                is_whole="false",
            ),
        )
        segments = segments.unionByName(segmented_turns.select(segments.columns))
    keys = ("conv_id", "segment", "is_whole")
    sorted_turns = (
        segments.repartition(*keys)
        .sortWithinPartitions(*keys, *_TURN_ORDER)
        .select(*keys, "role", "parts")
    )
    return _reduce_adjacent_groups(
        sorted_turns, keys, partial(_format_turns, template), FORMATTED_SCHEMA
    )


def with_expanded_tokens(
    formatted: DataFrame, tokenizer: Tokenizer, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``n_tokens``: the token count of the text without placeholders, plus the attachment tokens."""
    placeholder_pattern = "|".join(
        map(re.escape, (template.image, template.audio, template.document))
    )
    token_counts = count_tokens(
        wrap_in_struct(
            materialize(formatted), text=regexp_replace("text", placeholder_pattern, "")
        ),
        tokenizer,
    )
    return token_counts.select(
        "row.*", *named_exprs(n_tokens="n_tokens + row.attachment_tokens")
    )


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash the formatted text, so callers can verify that formatting neither lost nor added content.

    ``turns_sha256`` covers role, newline, content and newline of every turn; ``loss_sha256`` and ``loss_chars``
    cover the unescaped text in the loss spans. Hashing is sequential, so the segments of a large conversation
    stream through a single task, one at a time. Unsegmented conversations are not shuffled.
    """
    sorted_segments = (
        formatted.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    whole_digests, segmented_digests = (
        _reduce_adjacent_groups(
            rows, ["conv_id"], partial(_digest_segments, template), DIGEST_SCHEMA
        )
        for rows in (formatted.where("is_whole"), sorted_segments)
    )
    return whole_digests.union(segmented_digests)


def _format_turns(template: ChatTemplate, turns: Iterator[Record]) -> Record:
    flattener = PartFlattener(template)
    for turn in turns:
        flattener.add_turn(turn["role"], turn["parts"] or ())
    return {
        "text": flattener.text(),
        "loss_spans": flattener.loss_spans,
        "attachments": flattener.attachments,
        "attachment_tokens": sum(
            attachment["n_tokens"] for attachment in flattener.attachments
        ),
    }


def _digest_segments(template: ChatTemplate, segments: Iterator[Record]) -> Record:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        (
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_attachments",
            "attachment_tokens",
        ),
        0,
    )
    for segment in segments:
        for role, content in template.turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_attachments"] += len(segment["attachments"])
        counts["attachment_tokens"] += segment["attachment_tokens"]
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _reduce_adjacent_groups(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[Iterator[Record]], Record],
    schema: str,
) -> DataFrame:
    """Reduce each group of adjacent rows with equal keys to one row, without holding a whole group in memory."""
    limit_arrow_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        results, buffered_size = [], 0
        for key, group in groupby(
            records, lambda record: {name: record[name] for name in keys}
        ):
            results.append({**key, **reducer(group)})
            buffered_size += _MARKUP_BYTES + len(results[-1].get("text", ""))
            if buffered_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(reduce_partition, schema)
