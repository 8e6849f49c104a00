"""Skew-resistant row numbers, running totals and lead values.

A plain window function sorts a whole group in one task. These operators range-partition the table
instead, compute within each range, and combine the results using one summary row per group and
range. A group that holds most of the table is therefore spread over most of the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyhouse.functions.columns import named_exprs, quoted
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize, estimate_num_tasks

SHIFT_BLOCK_ROWS = 8192

OrderBy = Sequence[Column | str]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: OrderBy) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by``. Nulls rank lowest."""
    non_key_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*map(quoted, non_key_columns)), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def first_rows(
    df: DataFrame, n: int, order_by: OrderBy, number: str = "row_no"
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by``, numbered from 1. Each task emits at most ``n`` rows."""
    top_n = df.orderBy(*order_by).limit(n)
    entry = struct(
        struct(*order_by).alias("place"),
        struct(*map(quoted, df.columns)).alias("content"),
    )
    ordered = top_n.agg(sort_array(collect_list(entry)).alias("entries"))
    return ordered.select(posexplode("entries")).selectExpr(
        f"pos + 1 AS {quoted(number)}", "col.content.*"
    )


def with_row_numbers(
    df: DataFrame, order_by: OrderBy, by: Sequence[str] = (), number: str = "row_no"
) -> DataFrame:
    """Number each group's rows from 1, and add the group's size as ``n_rows``. The output is sorted."""
    sorted_df = _assign_range_ids(df, order_by, by).sortWithinPartitions(*by, *order_by)
    partitioned = materialize(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy(*by, "_range").agg(
        *named_exprs(_size="count(*)", _last="max(_position)")
    )
    group_window = _cross_range_window(by)
    offsets = range_stats.select(
        *by,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - col("_last")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("n_rows"),
    )
    numbered = lookup_join(partitioned, offsets, [*by, "_range"], "inner").withColumn(
        number, F.expr("_position + _offset")
    )
    return numbered.drop("_range", "_position", "_offset")


def with_running_totals(
    df: DataFrame,
    sum_exprs: Mapping[str, str],
    order_by: OrderBy,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and group total ``total_<name>`` of each named SQL expression.

    Nulls count as 0.
    """
    range_window = _within_range_window(order_by, by)
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    sums = {
        f"running_{name}": F.expr(f"sum(coalesce({expr}, 0))").over(running_window)
        for name, expr in sum_exprs.items()
    }
    is_last = lead(lit(False), default=True).over(range_window)
    partitioned = materialize(
        _repartition_by_range_id(df, order_by, by).withColumns(
            {**sums, "_is_last": is_last}
        )
    )

    group_window = _cross_range_window(by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.where("_is_last").select(
        *by,
        "_range",
        *(
            F.sum(f"running_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in sum_exprs
        ),
        *(
            F.sum(f"running_{name}").over(group_window).alias(f"total_{name}")
            for name in sum_exprs
        ),
    )
    running = {
        f"running_{name}": F.expr(f"running_{name} + coalesce(_before_{name}, 0)")
        for name in sum_exprs
    }
    result = lookup_join(partitioned, offsets, [*by, "_range"], "inner").withColumns(
        running
    )
    return result.drop("_range", "_is_last", *(f"_before_{name}" for name in sum_exprs))


def with_next_row(
    df: DataFrame, columns: Sequence[str], order_by: OrderBy, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``successor``, a struct of ``columns`` from the next row in ascending order; null on a group's last row."""
    row_struct = struct(*columns)
    range_window = _within_range_window(order_by, by)
    new_columns = {
        "successor": lead(row_struct).over(range_window),
        "_is_first": row_number().over(range_window) == 1,
    }
    partitioned = materialize(
        _repartition_by_range_id(df, order_by, by).withColumns(new_columns)
    )
    next_range_head = lead(row_struct).over(_cross_range_window(by).orderBy("_range"))
    boundary_rows = partitioned.where("_is_first").select(
        *by, "_range", next_range_head.alias("_head")
    )
    joined = lookup_join(
        partitioned, boundary_rows.where("_head IS NOT NULL"), [*by, "_range"]
    )
    return joined.withColumn("successor", coalesce("successor", "_head")).drop(
        "_range", "_is_first", "_head"
    )


def with_lead_value(df: DataFrame, steps: int, by: Sequence[str] = ()) -> DataFrame:
    """Add ``value_ahead``, the ``value`` from ``steps`` rows later. Rows are ordered by a consecutive ``row_no``.

    Each series is split into blocks that overlap by ``steps`` rows, so the lead works across block boundaries.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    block_size = max(SHIFT_BLOCK_ROWS, steps)
    block_id = f"row_no div {block_size}"
    block_ids = f"if(row_no % {block_size} < {steps}, array({block_id}, {block_id} - 1), array({block_id}))"
    lead_value = lead("value", steps).over(
        Window.partitionBy(*by, "_block").orderBy("row_no")
    )
    return (
        df.withColumn("_block", F.expr(f"explode({block_ids})"))
        .withColumn("value_ahead", lead_value)
        .where(f"_block = {block_id}")
        .drop("_block")
    )


def _assign_range_ids(df: DataFrame, order_by: OrderBy, by: Sequence[str]) -> DataFrame:
    """Add each row's range partition ID as ``_range``. Boundaries are sampled, so materialize the result.

    The input partition ID breaks ties, which lets a long run of equal sort keys span ranges.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        estimate_num_tasks(df), *by, *order_by, "_origin"
    )
    return partitioned.drop("_origin").withColumn("_range", spark_partition_id())


def _repartition_by_range_id(
    df: DataFrame, order_by: OrderBy, by: Sequence[str]
) -> DataFrame:
    """Give each range its own partition. A window's hash partitioning would put several in one task."""
    return _assign_range_ids(df, order_by, by).repartitionById(
        estimate_num_tasks(df), "_range"
    )


def _within_range_window(order_by: OrderBy, by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "_range").orderBy(*order_by)


def _cross_range_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's summary rows (at most one per range)."""
    # Fall back to a constant key to avoid Spark's single-partition warning; only a few summary rows are shuffled.
    return Window.partitionBy(*by or [col("_range") >= 0])
