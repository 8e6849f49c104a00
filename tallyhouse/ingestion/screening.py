"""File-level validation: each file is either loaded in full or rejected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.times import parse_date
from tallyhouse.operators.joins import lookup_join
from tallyhouse.runtime import materialize
from tallyhouse.sources.inbox import DELIVERY_KEY, FILE_KEY

REJECTED_TABLE = "rejected_files"

# Error categories, most severe first, each mapped to a regex that matches its error messages.
ERROR_PATTERNS = {
    "unreadable": "^(unreadable|not UTF-8|ends inside)",
    "missing column": "^missing columns",
    "bad date": "^bad ",
    "wrong field count": "^record ",
}


@dataclass(frozen=True)
class ValidationResult:
    """Decoded ``rows``, plus ``verdicts`` with the ``n_rows`` and rejection ``reason`` of each file that has rows."""

    rows: DataFrame
    verdicts: DataFrame

    def accepted(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of ``df`` that belong to rejected files."""
        return lookup_join(
            df,
            self.verdicts.where("reason IS NOT NULL").select(*FILE_KEY),
            FILE_KEY,
            "left_anti",
        )

    def accepted_rows(self) -> DataFrame:
        """Return the decoded rows of the files that passed validation."""
        return self.accepted(self.rows).drop("problem")

    def rejections(self, feed: str) -> DataFrame:
        """Build the rows to write to the rejected files table."""
        return self.verdicts.where("reason IS NOT NULL").select(
            lit(feed).alias("feed"), *FILE_KEY, "reason"
        )

    def outcomes(self, files: DataFrame) -> DataFrame:
        """Return the ``outcome`` and ``rows_loaded`` for each of the validated ``files``."""
        outcome_cols = named_exprs(
            outcome="if(reason IS NULL, 'loaded', 'rejected')",
            rows_loaded="if(reason IS NULL, coalesce(n_rows, 0), 0)",
        )
        return files.join(self.verdicts, list(FILE_KEY), "left").select(
            *DELIVERY_KEY, *outcome_cols
        )


def classify_error(error_col: str) -> Column:
    """Map the message in ``error_col`` to its category in ``ERROR_PATTERNS``."""
    return coalesce(
        *(
            when(col(error_col).rlike(pattern), category)
            for category, pattern in ERROR_PATTERNS.items()
        )
    )


def validate_files(rows: DataFrame) -> ValidationResult:
    """Reject every file in which any row has a ``problem``, reporting the most severe. Files are decoded only once."""
    decoded = materialize(rows)
    severity_rank = array_position(lit(list(ERROR_PATTERNS)), classify_error("problem"))
    reason = F.min(when(isnotnull("problem"), struct(severity_rank, "problem")))[
        "problem"
    ]
    file_results = materialize(
        decoded.groupBy(*FILE_KEY).agg(
            *named_exprs(n_rows="count(*)"), reason.alias("reason")
        )
    )
    return ValidationResult(decoded, file_results)


def with_strict_dates(rows: DataFrame, *columns: str) -> DataFrame:
    """Parse day.month.year columns as dates, reporting invalid values in the row's ``problem`` column."""

    def build_date_error(name: str) -> Column:
        return when(parse_date(name).isNull(), concat(lit(f"bad {name}: "), name))

    error = coalesce("problem", *map(build_date_error, columns))
    return rows.withColumns(
        {"problem": error, **{name: parse_date(name) for name in columns}}
    )
