"""Scheduled loads from the inboxes. Each reads back and returns its target table.

A load reads its inbox from the ``landed_files`` table, or from the directory ``inbox_dir`` if given.
It writes to ``output_dir``, or to the database at ``jdbc_url`` if given.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.functions.times import start_of_day
from tallyhouse.ingestion import accounts, all_feeds, cards, offers, opt_outs, refusals
from tallyhouse.monitoring.processes import audit_run_log
from tallyhouse.plans import DEFAULT_AS_OF
from tallyhouse.runtime import materialize
from tallyhouse.sources.database import Database, DatabaseTarget
from tallyhouse.sources.inbox import read_inbox, scan_directory
from tallyhouse.sources.run_log import LOG_TABLE
from tallyhouse.sources.targets import Mode, Target
from tallyhouse.sources.warehouse import Warehouse


def _files(
    spark: SparkSession, data_dir: str, inbox: str, inbox_dir: str | None
) -> DataFrame:
    return (
        scan_directory(spark, inbox_dir)
        if inbox_dir
        else read_inbox(spark, data_dir, inbox)
    )


def _target(
    spark: SparkSession, output_dir: str | None, jdbc_url: str | None
) -> Target:
    return (
        DatabaseTarget(spark, Database(jdbc_url))
        if jdbc_url
        else Warehouse(spark, output_dir)
    )


def load_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Load every pending offer workbook, adjusting dates so that each offer is active on the run date.

    Rows without a client are dropped. An invalid date or a missing column rejects the whole file, so that a
    partner can fix and resend it without causing duplicates.
    """
    target = _target(spark, output_dir, jdbc_url)
    offers.load_offers(_files(spark, data_dir, "offers", inbox_dir), target, as_of)
    return target.read(offers.OFFERS_TABLE)


def load_opt_outs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Append each branch's latest workbook of phone opt-outs, and record the load in the run log.

    The active sheet is read. An invalid workbook fails only its own branch, with no fallback to an older
    workbook.
    """
    target = _target(spark, output_dir, jdbc_url)
    opt_outs.load_opt_outs(
        _files(spark, data_dir, "opt_outs", inbox_dir), target, as_of
    )
    return target.read(opt_outs.OPT_OUTS_TABLE)


def stage_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: Mode = "append",
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Stage each branch's latest account file.

    Six of the ten fields are kept, as strings to preserve leading zeros. Unparseable timestamps become
    null.
    """
    target = _target(spark, output_dir, jdbc_url)
    cards.stage_accounts(_files(spark, data_dir, "cards", inbox_dir), target, mode)
    return target.read(cards.STAGED_ACCOUNTS_TABLE)


def stage_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: Mode = "append",
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Stage each branch's latest company file, repairing lines with one extra delimiter.

    The feed has no quoting, so a delimiter inside a company's name shifts its tax number. Lines with two or
    more extra delimiters are rejected.
    """
    target = _target(spark, output_dir, jdbc_url)
    cards.stage_companies(_files(spark, data_dir, "cards", inbox_dir), target, mode)
    return target.read(cards.STAGED_COMPANIES_TABLE)


def load_accounts_and_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: Mode = "append",
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Run the morning load: stage both card feeds and report what each branch delivered.

    Every branch gets a row for each feed, with a null file name and zero counts if it sent nothing.
    """
    target = _target(spark, output_dir, jdbc_url)
    return cards.load_accounts_and_companies(
        _files(spark, data_dir, "cards", inbox_dir), target, target, mode=mode
    )


def build_account_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Restage both card feeds, build the final tables, and return every account with its company.

    Accounts are deduplicated by keeping the most recently opened version. Accounts with no matching agreement
    are kept, with ``has_company`` set to false.
    """
    warehouse = Warehouse(spark, output_dir)
    build_tables = partial(accounts.build_account_tables, warehouse)
    files = _files(spark, data_dir, "cards", inbox_dir)
    cards.load_accounts_and_companies(
        files, warehouse, warehouse, build_tables, "replace"
    )
    return warehouse.read(accounts.ACCOUNTS_TABLE)


def upsert_account_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert today's account files into the current account table, then backfill the older files.

    Each account's whole record comes from the latest file that contains it, and is kept if later files omit it.
    The result does not depend on merge order.
    """
    warehouse = Warehouse(spark, output_dir)
    files = _files(spark, data_dir, "cards", inbox_dir)
    landed_today = col("modified_at") >= start_of_day(as_of.date())
    for batch in (files.where(landed_today), files.where(~landed_today)):
        accounts.upsert_account_files(batch, warehouse)
    return warehouse.read(accounts.CURRENT_ACCOUNTS_TABLE).drop(
        *accounts.RECORD_VERSION_COLUMNS
    )


def load_status_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    mode: Mode = "append",
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Append each branch's latest list of card status codes, and record the load in the run log.

    Column names vary by branch, so the header is skipped and fields are read by position.
    """
    target = _target(spark, output_dir, jdbc_url)
    cards.load_status_dictionary(
        _files(spark, data_dir, "cards", inbox_dir), target, as_of, mode
    )
    return target.read(cards.CARD_STATUSES_TABLE)


def refresh_refusal_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Replace the refusal list with all valid pages of the latest export.

    A page with any record of the wrong length is rejected. The row count and its delta are recorded in a ledger
    to help detect partial exports.
    """
    target = _target(spark, output_dir, jdbc_url)
    refusals.refresh_from_latest(
        _files(spark, data_dir, "refusals", inbox_dir), target, as_of
    )
    return refusals.read_refusals(target)


def refusal_refresh_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Refresh the refusal list for each export date in order, and return the ledger of row counts.

    Dates already in the ledger are skipped, so an interrupted run can be resumed.
    """
    target = _target(spark, output_dir, jdbc_url)
    refusals.refresh_pending_exports(
        _files(spark, data_dir, "refusals", inbox_dir), target, as_of
    )
    return refusals.read_ledger(target).drop("entry_no")


def load_inbox_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Run every load on the files under ``<data_dir>/<inbox>/``, and return each file's load status.

    The inboxes are ``offers``, ``opt_outs``, ``cards`` and ``refusals``. They may contain subdirectories, and a
    missing inbox is treated as empty.
    """
    inboxes = {
        inbox: scan_directory(spark, f"{data_dir}/{inbox}")
        for inbox in all_feeds.INBOXES
    }
    return all_feeds.load_all(inboxes, _target(spark, output_dir, jdbc_url), as_of)


def rejected_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Report every file that the offer, opt-out and refusal loads reject, so that its sender can correct it.

    Nothing is loaded. ``reason`` is the most severe error type in the file, and ``detail`` gives its location.
    """
    inboxes = {inbox: read_inbox(spark, data_dir, inbox) for inbox in all_feeds.INBOXES}
    return Warehouse(spark, output_dir).replace(
        "refused_files", all_feeds.find_rejected_files(inboxes, as_of)
    )


def run_log_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    log_dir: str | None = None,
) -> DataFrame:
    """Run the card status and opt-out loads, and report which run log steps finished and which were slow.

    If ``log_dir`` is given, skip the loads and audit the log of the jobs that used it as their ``output_dir``.
    Unfinished and slow steps are written to ``troubled_steps``, newest first.
    """
    warehouse = Warehouse(spark, output_dir)
    if not log_dir:
        cards.load_status_dictionary(
            read_inbox(spark, data_dir, "cards"), warehouse, as_of
        )
        opt_outs.load_opt_outs(
            read_inbox(spark, data_dir, "opt_outs"), warehouse, as_of
        )
    steps = materialize(
        audit_run_log(Warehouse(spark, log_dir or warehouse.root).read(LOG_TABLE))
    )
    warehouse.commit(
        replace={
            "troubled_steps": steps.where("slow OR NOT finished").orderBy(
                desc("started_at")
            )
        }
    )
    return steps
