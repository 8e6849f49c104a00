"""Helpers for referencing columns and building aliased SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def named_exprs(**exprs: str) -> list[Column]:
    """Build aliased columns from SQL expressions: ``df.agg(*named_exprs(n="count(*)", mean="avg(value)"))``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in exprs.items()]
