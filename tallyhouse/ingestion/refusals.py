"""Ingest the call centre's refusal list, exported daily as a full snapshot in a folder of CSV pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, format_string, lit, size, when

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.times import timestamp_lit
from tallyhouse.ingestion.screening import (
    REJECTED_TABLE,
    ValidationResult,
    validate_files,
)
from tallyhouse.operators.cleaning import with_audit_columns
from tallyhouse.operators.joins import with_totals
from tallyhouse.runtime import collect_bounded
from tallyhouse.sources.delimited import (
    Dialect,
    has_open_quote,
    positional_columns,
    read_fields,
)
from tallyhouse.sources.inbox import FILE_KEY
from tallyhouse.sources.targets import Target

REFUSALS_TABLE = "refusals"
LEDGER_TABLE = "refusal_ledger"

# CSV dialect and field order of the exported pages.
DIALECT = Dialect(";")
FIELDS = (
    "filial",
    "fio",
    "type_communication",
    "reason",
    "notes",
    "phone_number",
    "sms_refuse",
    "created_by",
    "created_dt",
    "id",
    "birth_dt",
)

MAX_EXPORT_DAYS = 100_000

_REFUSALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in FIELDS),
        "record_created_at timestamp_ntz",
        "record_updated_at timestamp_ntz",
    ]
)
_LEDGER_SCHEMA = "entry_no bigint, folder string, created_dttm timestamp_ntz, rows_num bigint, delta bigint"


def read_refusals(target: Target) -> DataFrame:
    """Read the refusals table, which is empty before the first refresh."""
    return target.read(REFUSALS_TABLE, _REFUSALS_SCHEMA)


def read_ledger(target: Target) -> DataFrame:
    """Read the ledger: one row per refresh with the export folder, completion time, row count and row count delta."""
    return target.read(LEDGER_TABLE, _LEDGER_SCHEMA)


def validate_pages(pages: DataFrame) -> ValidationResult:
    """Parse CSV pages, rejecting any that are not UTF-8, are truncated, or have a record with the wrong field count."""
    records = read_fields(pages, DIALECT, check_encoding=True)
    field_count = size("fields")
    error = (
        when(~col("decodable"), "not UTF-8")
        .when(has_open_quote(col("record"), DIALECT), "ends inside a quoted field")
        .when(
            field_count != len(FIELDS),
            format_string("record %d has %d fields", col("record_no") + 1, field_count),
        )
    )
    return validate_files(
        records.select(*FILE_KEY, *positional_columns(FIELDS), error.alias("problem"))
    )


def refresh_from_latest(files: DataFrame, target: Target, as_of: datetime) -> DataFrame:
    """Overwrite the refusals table with the latest export by folder name, and return each page's load outcome.

    Nothing is written if the inbox is empty.
    """
    latest_export = _get_export_completion_times(files).orderBy(desc("folder")).first()
    if latest_export is None:
        return validate_pages(files).outcomes(files)
    return _refresh_from_export(
        files, latest_export.folder, latest_export.completed_at, target, as_of
    )


def refresh_pending_exports(files: DataFrame, target: Target, as_of: datetime) -> None:
    """Refresh from every export newer than the latest one in the ledger, oldest first.

    Each snapshot is committed together with its ledger entry, so an interrupted run resumes from the next export.
    """
    watermark = read_ledger(target).agg(*named_exprs(last_folder="max(folder)"))
    pending = with_totals(_get_export_completion_times(files), watermark).where(
        "last_folder IS NULL OR folder > last_folder"
    )
    for export in sorted(collect_bounded(pending, MAX_EXPORT_DAYS, "export days")):
        _refresh_from_export(files, export.folder, export.completed_at, target, as_of)


def _get_export_completion_times(files: DataFrame) -> DataFrame:
    return files.groupBy("folder").agg(*named_exprs(completed_at="max(modified_at)"))


def _refresh_from_export(
    files: DataFrame,
    folder: str,
    completed_at: datetime,
    target: Target,
    as_of: datetime,
) -> DataFrame:
    pages = files.where(col("folder") == folder)
    validation = validate_pages(pages)
    current_totals = validation.verdicts.where("reason IS NULL").agg(
        *named_exprs(rows_num="coalesce(sum(n_rows), 0)")
    )
    ledger_state = read_ledger(target).agg(
        *named_exprs(entry_no="count(*) + 1", rows_before="max_by(rows_num, entry_no)")
    )
    ledger_entry = with_totals(current_totals, ledger_state).select(
        "entry_no",
        lit(folder).alias("folder"),
        timestamp_lit(completed_at).alias("created_dttm"),
        "rows_num",
        *named_exprs(delta="rows_num - rows_before"),
    )
    target.commit(
        replace={
            REFUSALS_TABLE: with_audit_columns(
                validation.accepted_rows().select(*FIELDS), as_of
            )
        },
        append={
            LEDGER_TABLE: ledger_entry,
            REJECTED_TABLE: validation.rejections(REFUSALS_TABLE),
        },
    )
    return validation.outcomes(pages)
