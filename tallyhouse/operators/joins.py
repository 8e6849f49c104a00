"""Joins, unions and upserts, including joins on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id, struct, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.functions.columns import named_exprs, quoted
from tallyhouse.runtime import materialize_with_metrics, num_tasks_for_bytes

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 200_000

_EXACT_TYPES = ("int", "bigint", "string", "date", "timestamp", "timestamp_ntz")
_FIXED_BYTES = "8L"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def upserted(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of upserting ``changes`` into ``table`` on ``keys``."""
    return join_null_safe(table, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` to every row using a scalar subquery."""
    totals_struct = totals.select(struct("*")).scalar()
    return (
        rows.withColumn("_totals", totals_struct)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def join_summaries(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join the already aggregated ``left`` to ``right``, which has one row per ``by`` group."""
    return join_null_safe(left, right, by, "left") if by else with_totals(left, right)


@dataclass(frozen=True)
class MaterializedTable:
    """A table materialized to shared storage, with its size and any additional metrics (``facts``).

    ``frame`` is coalesced to no more partitions than its size requires.
    """

    frame: DataFrame
    n_rows: int
    n_bytes: int
    facts: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame hinted for the right side of a join: broadcast if small, otherwise sort-merge."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")


def materialize_with_stats(table: DataFrame, **metric_exprs: str) -> MaterializedTable:
    """Materialize ``table`` for reuse across lookups and record its size. ``metric_exprs`` are extra SQL aggregates."""
    row_bytes = " + ".join(
        _value_bytes_sql(quoted(column.name), column.dataType)
        for column in table.schema
    )
    materialized, metrics = materialize_with_metrics(
        table,
        rows="count(*)",
        bytes=f"coalesce(sum(16 + {row_bytes}), 0)",
        **metric_exprs,
    )
    coalesced = materialized.coalesce(
        num_tasks_for_bytes(table.sparkSession, metrics["bytes"])
    )
    return MaterializedTable(coalesced, metrics["rows"], metrics["bytes"], metrics)


def materialize_and_reset_estimate(table: DataFrame) -> MaterializedTable:
    """Like :func:`materialize_with_stats`, but reset Spark's size estimate, whose digit count multiplies in iterative joins."""
    materialized = materialize_with_stats(table)
    spark = table.sparkSession
    java_df = spark._jsparkSession.createDataFrame(
        materialized.frame._jdf.rdd(), materialized.frame._jdf.schema()
    )
    return MaterializedTable(
        DataFrame(java_df, spark), materialized.n_rows, materialized.n_bytes
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to the lookup ``table`` on null-safe keys, avoiding skewed partitions.

    ``table`` is materialized once and its size is measured. If it is small, it is broadcast and ``rows``
    is not shuffled. Otherwise an extra pass counts the keys in ``rows``, and both sides are
    shuffled with all hot keys salted.
    """
    table = (
        table if isinstance(table, MaterializedTable) else materialize_with_stats(table)
    )
    if not keys:
        return with_totals(rows, table.frame)
    if table.is_small:
        return join_null_safe(rows, table.for_join(), keys, how)
    return _salted_join(rows, table.frame, keys, how)


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its ``table`` rows per salt."""
    hot_keys = materialize_with_stats(
        rows.groupBy(*keys)
        .agg(*named_exprs(_salts=f"ceil(count(*) / {ROWS_PER_SALT})"))
        .where("_salts > 1")
    )
    if not hot_keys.n_rows:
        return join_null_safe(rows, table.hint("merge"), keys, how)
    # Salts must be deterministic across task retries, so hash only the input partition id and exact-typed columns.
    hash_columns = [
        quoted(name) for name, data_type in rows.dtypes if data_type in _EXACT_TYPES
    ]
    hashed = rows.withColumn("_salt", xxhash64(spark_partition_id(), *hash_columns))
    salted_rows = (
        join_null_safe(hashed, hot_keys.for_join(), keys, "left")
        .withColumn("_salt", expr("pmod(_salt, coalesce(_salts, 1))"))
        .drop("_salts")
    )
    replicated_table = (
        join_null_safe(table, hot_keys.for_join(), keys, "left")
        .withColumn("_salt", expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))
        .drop("_salts")
    )
    return join_null_safe(
        salted_rows, replicated_table.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_bytes = (
            _value_bytes_sql(f"{value}.{quoted(subfield.name)}", subfield.dataType)
            for subfield in data_type
        )
        return " + ".join(["16L", *field_bytes])
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes_sql(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{key_bytes} + {_value_bytes_sql(f'map_values({value})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType):
        element_bytes = _value_bytes_sql("item", data_type.elementType)
        total_bytes = (
            f"aggregate({value}, 0L, (total, item) -> total + {element_bytes})"
        )
        return f"24L + greatest({f'{element_bytes} * size({value})' if element_bytes == _FIXED_BYTES else total_bytes}, 0)"
    return _FIXED_BYTES
