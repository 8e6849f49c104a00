"""Loader for personal offers, which partners deliver as workbooks at any time of day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_replace, when

from tallyhouse.ingestion.screening import (
    REJECTED_TABLE,
    ValidationResult,
    validate_files,
    with_strict_dates,
)
from tallyhouse.operators.cleaning import extend_validity_period
from tallyhouse.sources.inbox import (
    DELIVERY_KEY,
    FILE_KEY,
    get_pending_files,
    with_file_bytes,
)
from tallyhouse.sources.targets import Target
from tallyhouse.sources.workbooks import read_workbooks

OFFERS_TABLE = "offers"
RECEIPTS_TABLE = "offer_receipts"
ARCHIVE_TABLE = "offer_archive"

SHEET_COLUMNS = ("client_id", "offer_code", "begin_date", "end_date")
CRM_ID = 1
ARCHIVE_PREFIX = "po_%Y%m%d_%H%M%S_"


def validate_offers(files: DataFrame, today: date) -> ValidationResult:
    """Read and validate workbooks, extending each offer's validity period to include ``today``."""
    rows = read_workbooks(files, SHEET_COLUMNS).where(
        "client_id IS NOT NULL OR problem IS NOT NULL"
    )
    parsed = with_strict_dates(rows, "begin_date", "end_date")
    return validate_files(
        extend_validity_period(parsed, "begin_date", "end_date", today).withColumn(
            "crm_id", lit(CRM_ID)
        )
    )


def load_offers(files: DataFrame, target: Target, as_of: datetime) -> DataFrame:
    """Append offers from pending workbooks, archive the accepted files and record the rejected ones.

    Each file's receipt is written in the same commit as its rows, and files with a receipt are skipped. This
    makes reruns and resumed runs idempotent without modifying the inbox. Returns the receipts for all
    ``files``.
    """
    if RECEIPTS_TABLE not in target.tables():
        _load(files, target, as_of)
    elif not (
        pending_files := get_pending_files(files, target.read(RECEIPTS_TABLE))
    ).isEmpty():
        _load(pending_files, target, as_of)
    return target.read(RECEIPTS_TABLE).join(files, list(DELIVERY_KEY), "left_semi")


def _load(files: DataFrame, target: Target, as_of: datetime) -> None:
    files = with_file_bytes(files)
    validation = validate_offers(files, as_of.date())
    stem = regexp_replace("file_name", r"\.[^.]*\z", "")
    archive_name = concat(lit(as_of.strftime(ARCHIVE_PREFIX)), stem, lit(".xlsx"))
    receipts = validation.outcomes(files).withColumn(
        "archive_name", when(col("outcome") == "loaded", archive_name)
    )
    archive = validation.accepted(files).select(
        *FILE_KEY, archive_name.alias("archive_name"), "file_bytes"
    )
    target.commit(
        append={
            OFFERS_TABLE: validation.accepted_rows(),
            RECEIPTS_TABLE: receipts,
            ARCHIVE_TABLE: archive,
            REJECTED_TABLE: validation.rejections(OFFERS_TABLE),
        }
    )
