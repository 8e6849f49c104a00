"""Deterministic, exact-size train/test splits and stratified folds."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, substring, when

from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.operators.sampling import random_sort_key

DIGITS_PER_PASS = 3

_KEY_LENGTH = 32
_KEY_UPPER_BOUND = "g"


def train_test_split(
    df: DataFrame, train_share: float, seed: int, id_column: str = "id"
) -> DataFrame:
    """Add ``subset``: 'train' for the first ``floor(train_share * n)`` rows in shuffled order, else 'test'."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    key = random_sort_key(id_column, seed)
    boundary = _find_split_boundary(
        df.select(key.alias("key")), Fraction(str(train_share))
    )
    return df.withColumn("subset", when(key < boundary, "train").otherwise("test"))


def with_folds(train: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold`` column, assigning shuffled rows round-robin within each label."""
    numbered_df = with_row_numbers(
        train.withColumn("_key", random_sort_key("id", seed)), ["_key"], ["label"]
    )
    return numbered_df.select(
        *train.columns, expr(f"int((row_no - 1) % {n_folds:d} + 1) AS fold")
    )


def _find_split_boundary(keys: DataFrame, fraction: Fraction) -> str:
    """Find a string that sorts after exactly ``floor(fraction * n)`` of the hexadecimal keys.

    To avoid shuffling or sorting the rows, the boundary is found a few digits at a time from at most 4096 counts per pass.
    """
    counts = _count_key_prefixes(keys, "")
    remaining = math.floor(fraction * sum(count for _, count in counts))
    while True:
        for prefix, count in counts:
            if count > remaining:
                break
            remaining -= count
        else:
            return _KEY_UPPER_BOUND
        if remaining == 0:
            return prefix
        if len(prefix) == _KEY_LENGTH:
            raise ValueError("the ids are not unique")
        counts = _count_key_prefixes(keys, prefix)


def _count_key_prefixes(keys: DataFrame, prefix: str) -> list[Row]:
    """Count the keys that start with ``prefix``, grouped and sorted by the next longer prefix."""
    matching_df = keys.where(col("key").startswith(prefix))
    return sorted(
        matching_df.groupBy(substring("key", 1, len(prefix) + DIGITS_PER_PASS))
        .count()
        .collect()
    )
