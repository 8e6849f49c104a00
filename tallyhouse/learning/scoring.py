"""Native expressions that turn fitted numbers into scores, probabilities and predictions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit

from tallyhouse.functions.columns import named_exprs


def linear_sql(weights: Iterable[float], intercept: float) -> str:
    """The SQL formula of a linear function of ``features``."""
    terms = (
        f"features[{position}] * {float(weight)!r}D"
        for position, weight in enumerate(weights)
    )
    return " + ".join([*terms, f"{float(intercept)!r}D"])


def label_array(labels: Sequence[int]) -> Column:
    """The labels as a literal array."""
    return lit(list(labels)).cast("array<int>")


def argmax_label(labels: Sequence[int], scores: str) -> Column:
    """The label with the greatest entry in the array column ``scores``, the first one on ties."""
    return get(
        label_array(labels),
        expr(f"int(array_position({scores}, array_max({scores}))) - 1"),
    )


def with_softmax(df: DataFrame, scores: str) -> DataFrame:
    """Add ``probabilities`` in proportion to the exponentials of ``scores``, however low these all are."""
    return (
        df.select("*", *named_exprs(_peak=f"array_max({scores})"))
        .select(
            "*", *named_exprs(_odds=f"transform({scores}, score -> exp(score - _peak))")
        )
        .select(
            "*",
            *named_exprs(_total="aggregate(_odds, 0D, (total, odds) -> total + odds)"),
        )
        .select(
            *df.columns,
            *named_exprs(probabilities="transform(_odds, odds -> odds / _total)"),
        )
    )


def with_log_softmax(df: DataFrame, scores: str) -> DataFrame:
    """Add ``log_probabilities``, the logarithms of the softmax, without ever forming the probabilities."""
    return (
        df.select("*", *named_exprs(_peak=f"array_max({scores})"))
        .select(
            "*",
            *named_exprs(
                _log_total=f"ln(aggregate({scores}, 0D, (total, score) -> total + exp(score - _peak)))"
            ),
        )
        .select(
            *df.columns,
            *named_exprs(
                log_probabilities=f"transform({scores}, score -> score - _peak - _log_total)"
            ),
        )
    )
