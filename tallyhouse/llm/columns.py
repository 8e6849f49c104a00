"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    lit,
    octet_length,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.columns import as_column


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def wrap_in_struct(docs: DataFrame, **keys: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``keys``, avoiding name collisions with helper columns."""
    row = struct(*map(as_column, docs.columns))
    return docs.select(
        row.alias("row"), *(column.alias(name) for name, column in keys.items())
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each UTF-8 byte range ``[start, end)`` in ``spans`` with ``replacement``.

    Spans must be sorted and must not overlap. If there are none, the text is returned unchanged, even if null.
    """
    gap_starts = array_prepend(spans["end"], 0)
    gap_ends = array_append(spans["start"], octet_length(text))

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(text_bytes, start + 1, end - start),
        )

    # Bind the bytes to a lambda variable so the text is cast once rather than once per span.
    gap_texts = transform(array(text.cast("binary")), extract_gaps)[0].cast(
        "array<string>"
    )
    return when(size(spans) > 0, array_join(gap_texts, replacement)).otherwise(text)
