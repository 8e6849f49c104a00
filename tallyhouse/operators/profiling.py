"""Data profiling: missing values and value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.functions.columns import as_column, named_exprs, quoted
from tallyhouse.operators.cleaning import floating_columns
from tallyhouse.operators.joins import with_totals


def missing_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and null or NaN count, computed in a single pass.

    ``sparsity_rank`` is 1 for the column with the most missing values; ties are broken by ascending name.
    """
    float_columns = floating_columns(df)

    def profile_column(name: str, data_type: str) -> Column:
        is_missing = f"{quoted(name)} IS NULL" + (
            f" OR isnan({quoted(name)})" if name in float_columns else ""
        )
        return struct(
            expr(f"count_if(NOT ({is_missing})) AS present"),
            lit(name).alias("name"),
            lit(data_type).alias("type"),
        )

    entries = sort_array(
        array(*(profile_column(name, data_type) for name, data_type in df.dtypes))
    )
    counts = df.agg(count("*").alias("n_rows"), entries.alias("entries"))
    return counts.select("n_rows", posexplode("entries")).select(
        *named_exprs(
            column_name="col.name",
            data_type="col.type",
            n_present="col.present",
            n_missing="n_rows - col.present",
            missing_percent="rint(try_divide(1000D * (n_rows - col.present), n_rows)) / 10",
            sparsity_rank="pos + 1",
        )
    )


def drop_sparsest_columns(df: DataFrame, profile: DataFrame, k: int = 2) -> DataFrame:
    """Drop the ``k`` columns with the most missing values according to the :func:`missing_profile` of ``df``."""
    sparsest = profile.where(col("sparsity_rank") <= k).select("column_name").take(k)
    return df.drop(*(row.column_name for row in sparsest))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every distinct non-null ``value`` of each column, with its count and relative frequency."""
    string_df = df.select(
        *(as_column(name).cast("string").alias(name) for name in columns)
    )
    counts = (
        string_df.unpivot([], None, "column_name", "value")
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*named_exprs(n="count(*)"))
    )
    totals = (
        counts.groupBy("column_name")
        .agg(*named_exprs(n="sum(n)"))
        .agg(
            *named_exprs(
                totals="map_from_entries(collect_list(struct(column_name, n)))"
            )
        )
    )
    return with_totals(counts, totals).select(
        "column_name", "value", "n", *named_exprs(share="n / totals[column_name]")
    )
