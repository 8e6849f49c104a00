"""Reshaping, imputation, deduplication and rescaling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, create_map, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from tallyhouse.functions.columns import as_column, named_exprs, quoted
from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.functions.times import timestamp_lit
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import describe


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def unpivot_measures(
    df: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str] = (),
    keep_missing: bool = False,
) -> DataFrame:
    """Unpivot numeric columns to long format: the ``keep`` columns, ``measure`` and ``value``.

    Null and non-finite values are dropped, or retained as nulls if ``keep_missing`` is set.
    """
    wide_df = df.select(
        *keep,
        *(
            finite_or_null(name).alias(f"_{index}")
            for index, name in enumerate(measures)
        ),
    )
    columns = [col(f"_{index}").alias(name) for index, name in enumerate(measures)]
    long_df = wide_df.unpivot(list(keep), columns, "measure", "value")
    return long_df if keep_missing else long_df.where("value IS NOT NULL")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every column, so missing values have one representation."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of ``columns`` (all columns by default)."""
    return nullify_non_finite(df).dropna(
        subset=[quoted(name) for name in columns or df.columns]
    )


def impute(
    df: DataFrame, fill_values: Mapping[str, Any], median_columns: Sequence[str]
) -> DataFrame:
    """Impute missing values with the constants in ``fill_values``, or the exact median for ``median_columns``."""
    imputed = {
        name: coalesce(as_column(name), lit(value))
        for name, value in fill_values.items()
    }
    if not median_columns:
        return df.withColumns(imputed)
    medians = describe(unpivot_measures(df, median_columns), ["measure"]).select(
        "measure", "median"
    )
    median_by_column = dict(medians.collect())
    imputed.update(
        {
            name: coalesce(finite_or_null(name), lit(median_by_column.get(name)))
            for name in median_columns
        }
    )
    return df.withColumns(imputed)


def deduplicate(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Return one row per distinct record, with its occurrence count (``copies``) and its minimum id."""
    key_columns = [quoted(name) for name in df.columns if name != id_column]
    min_id_agg = {id_column: f"min({quoted(id_column)})"} if id_column else {}
    deduplicated = df.groupBy(*key_columns).agg(
        *named_exprs(**min_id_agg, copies="count(*)")
    )
    return deduplicated.select(*map(quoted, df.columns), "copies")


def duplicate_report(deduplicated: DataFrame) -> DataFrame:
    """Count the rows that :func:`deduplicate` read, kept and removed."""
    return deduplicated.agg(
        *named_exprs(
            rows_read="coalesce(sum(copies), 0)",
            rows_kept="count(*)",
            rows_removed="coalesce(sum(copies - 1), 0)",
        )
    )


def encode_flag(column: Column | str, codes: Mapping[str, int]) -> Column:
    """Map strings to their integer ``codes``. Unmapped values become null."""
    return create_map(*(lit(item) for pair in codes.items() for item in pair))[
        as_column(column)
    ]


def extend_validity_period(
    df: DataFrame, start_column: str, end_column: str, today: date
) -> DataFrame:
    """Extend each validity period to include ``today``. Null (open-ended) bounds stay null."""
    valid_from = as_column(start_column)
    valid_to = as_column(end_column)
    return df.withColumns(
        {
            start_column: when(valid_from > today, today).otherwise(valid_from),
            end_column: when(valid_to <= today, today + timedelta(days=1)).otherwise(
                valid_to
            ),
        }
    )


def with_audit_columns(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the ``record_created_at`` and ``record_updated_at`` audit columns, both set to ``as_of``."""
    return df.withColumns(
        dict.fromkeys(("record_created_at", "record_updated_at"), timestamp_lit(as_of))
    )


def apply_function(
    column: Column | str, function: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply a scalar Python function to a column as an Arrow UDF. Nulls propagate without calling the function."""
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if value is None else function(value)
                for value in values.to_pylist()
            ],
            arrow_type,
        )

    return arrow_udf(apply_to_batch, spark_type)(as_column(column))


def rescale(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add sample and population z-scores, and ``value`` divided by its group's L2 norm.

    Each is null where its divisor is 0 or undefined.
    """
    group_stats = values.groupBy(*by).agg(
        *named_exprs(
            _mean="avg(value)",
            _sample="stddev_samp(value)",
            _population="stddev_pop(value)",
            _length="sqrt(sum(value * value))",
        )
    )
    scaled_columns = named_exprs(
        z_sample="try_divide(value - _mean, _sample)",
        z_population="try_divide(value - _mean, _population)",
        unit_scaled="try_divide(value, _length)",
    )
    return lookup_join(values, group_stats, by).select(*values.columns, *scaled_columns)
