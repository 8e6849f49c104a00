"""Split skewed groups into bounded partitions that a single task can process."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, when, xxhash64

from tallyhouse.functions.columns import named_exprs
from tallyhouse.operators.joins import lookup_join, materialize_with_stats

TILE_KEYS = ("left_block", "right_block")


def split_large_groups(rows: DataFrame, salt_col: Column, max_rows: int) -> DataFrame:
    """Split each ``group`` larger than ``max_rows`` into groups of about that size by hashing ``salt_col``."""
    large_groups = materialize_with_stats(
        rows.groupBy("group")
        .agg(*named_exprs(n_parts=f"ceil(count(*) / {max_rows})"))
        .where("n_parts > 1")
    )
    if not large_groups.n_rows:
        return rows
    salted_key = xxhash64("group", pmod(xxhash64("group", salt_col), "n_parts"))
    group_key = when(col("n_parts").isNull(), col("group")).otherwise(salted_key)
    return (
        lookup_join(rows, large_groups, ["group"])
        .withColumn("group", group_key)
        .drop("n_parts")
    )


def replicate_to_tiles(
    left: DataFrame, right: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows so that each left/right ``node`` pair in a group shares exactly one tile (``TILE_KEYS``).

    Both inputs must include their group's sizes as ``n_left`` and ``n_right``. A tile holds about ``tile_size``
    from each side, in the same units.
    """

    def hashed_block_expr(size_col: str) -> str:
        return f"pmod(xxhash64(node), {size_col} div {tile_size} + 1)"

    def all_blocks_expr(size_col: str) -> str:
        return f"explode(sequence(0, {size_col} div {tile_size}))"

    return (
        left.select(
            "*",
            *named_exprs(
                left_block=hashed_block_expr("n_left"),
                right_block=all_blocks_expr("n_right"),
            ),
        ),
        right.select(
            "*",
            *named_exprs(
                left_block=all_blocks_expr("n_left"),
                right_block=hashed_block_expr("n_right"),
            ),
        ),
    )


def apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function``, which may be a ``functools.partial``, to each group. Group sizes must be bounded."""

    def apply(group: pa.Table) -> pa.Table:
        return function(group)

    return rows.groupBy(*keys).applyInArrow(apply, schema)
