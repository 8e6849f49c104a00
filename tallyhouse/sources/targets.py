"""Common interface for load targets, whether backed by a file system or a database."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.runtime import create_literal_df

Tables = Mapping[str, DataFrame]
Mode = Literal["append", "replace"]


def check_mode(mode: str) -> None:
    """Raise ``ValueError`` if ``mode`` is not a supported write mode."""
    if mode not in get_args(Mode):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``. Missing columns become null; unknown ones raise."""
    input_columns = df.columns
    unknown_columns = [name for name in input_columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the target has no column {', '.join(unknown_columns)}")
    if df.schema.simpleString() == schema.simpleString():
        return df
    exprs = (
        as_column(field.name) if field.name in input_columns else lit(None)
        for field in schema
    )
    return df.select(
        *(
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, schema)
        )
    )


class Target(ABC):
    """A store of named tables that supports atomic multi-table commits."""

    spark: SparkSession

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the names of all stored tables."""

    @abstractmethod
    def commit(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> None:
        """Atomically replace some tables and append to others, creating any that do not exist."""

    @abstractmethod
    def write(self, tables: Tables, mode: Mode) -> Tables:
        """Append to or replace all ``tables``, and return only the newly written rows, as stored."""

    @abstractmethod
    def _stored(self, name: str) -> DataFrame | None:
        """Return a table's current rows, or None if it does not exist."""

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame when ``schema`` is given, or else raise."""
        if (stored_df := self._stored(name)) is not None:
            return stored_df
        if schema is None:
            raise KeyError(f"no table {name}")
        return create_literal_df(self.spark, schema, [])

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self.commit(replace={name: df})
        return self.read(name)

    def append(self, name: str, df: DataFrame, schema: str | None = None) -> None:
        """Append rows, matching columns by name. Create the table if needed, using ``schema`` if given."""
        self.commit(
            append={
                name: align_columns(df, StructType.fromDDL(schema)) if schema else df
            }
        )
