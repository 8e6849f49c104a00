"""Loader for do-not-contact phone numbers, which each branch sends as a workbook."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.ingestion.screening import (
    REJECTED_TABLE,
    ValidationResult,
    validate_files,
    with_strict_dates,
)
from tallyhouse.operators.cleaning import with_audit_columns
from tallyhouse.sources.inbox import filter_files_by_name, get_latest_files
from tallyhouse.sources.run_log import LOG_TABLE, RunLog
from tallyhouse.sources.targets import Target
from tallyhouse.sources.workbooks import read_workbooks

OPT_OUTS_TABLE = "opt_outs"

# Feed name, used as the prefix of both file names and log entries.
FEED = "refusers_do_tel"
SHEET_COLUMNS = ("tel_sms", "in_list_date")


def get_latest_workbooks(files: DataFrame) -> DataFrame:
    """Return the latest opt-out workbook for each branch."""
    return get_latest_files(filter_files_by_name(files, FEED, ".xlsx"))


def validate_opt_outs(workbooks: DataFrame) -> ValidationResult:
    """Read and validate the active sheets, skipping blank rows."""
    rows = read_workbooks(workbooks, SHEET_COLUMNS, sheet="active", ignore_case=True)
    non_blank_rows = rows.where("coalesce(tel_sms, in_list_date, problem) IS NOT NULL")
    return validate_files(with_strict_dates(non_blank_rows, "in_list_date"))


def load_opt_outs(files: DataFrame, target: Target, as_of: datetime) -> DataFrame:
    """Append each branch's latest workbook, log the load per branch and return the per-file outcomes.

    Branches without a workbook are skipped silently. An invalid workbook loads no rows, is recorded as
    rejected, and leaves a start log entry with no end entry. There is no fallback to older workbooks.
    """
    latest_files = get_latest_workbooks(files)
    build_end_entries = RunLog(target, as_of).start_folders(FEED, latest_files)
    validation = validate_opt_outs(latest_files)
    rejections = validation.rejections(OPT_OUTS_TABLE)
    target.commit(
        append={
            OPT_OUTS_TABLE: with_audit_columns(
                validation.accepted_rows().drop("file_name"), as_of
            ),
            REJECTED_TABLE: rejections,
            LOG_TABLE: build_end_entries().join(rejections, "folder", "left_anti"),
        }
    )
    return validation.outcomes(latest_files)
