"""Loaders for the card system's three CSV feeds: accounts, companies and the status code lookup.

Each loader reads the latest file per branch. By default rows are appended, even if a previous run
loaded the same file; ``mode="replace"`` overwrites the table with this run's rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, explode, expr, lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.times import SLASHED_TIMESTAMP, parse_timestamp
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.sources.delimited import (
    Dialect,
    positional_columns,
    read_by_position,
    read_records,
    split_fields,
)
from tallyhouse.sources.inbox import FILE_KEY, filter_files_by_name, get_latest_files
from tallyhouse.sources.run_log import RunLog
from tallyhouse.sources.targets import Mode, Target

STAGED_ACCOUNTS_TABLE = "staged_accounts"
STAGED_COMPANIES_TABLE = "staged_companies"
QUARANTINED_LINES_TABLE = "company_lines_set_aside"
CARD_STATUSES_TABLE = "card_statuses"
STAGING_REPORT_TABLE = "staging_report"

# File name prefix, CSV dialect and field order for each feed.
ACCOUNT_PREFIX = "accounts"
ACCOUNT_DIALECT = Dialect(";")
ACCOUNT_FIELDS = (
    "office",
    "account_number",
    "emission_docnum",
    "date_open",
    "date_close",
    "stts",
)
ACCOUNT_TIMESTAMP_FIELDS = ("date_open", "date_close")

COMPANY_PREFIX = "iss_arg"
COMPANY_DIALECT = Dialect(";", "windows-1251", quoting=False)
COMPANY_TIMESTAMP_FIELDS = ("docnum_date_open", "docnum_date_end", "docnum_date_close")
COMPANY_FIELDS = (
    "emission_docnum",
    "office",
    "emission_name",
    "docnum_type",
    *COMPANY_TIMESTAMP_FIELDS,
    "company_name",
    "inn",
)

CARD_STATUS_PREFIX = "dic_card_sta"
CARD_STATUS_DIALECT = Dialect(";", "windows-1251")
CARD_STATUS_FIELDS = ("crd_stat", "crd_stat_desc", "crd_stat_desc_rus")
CARD_STATUS_STEP = "dic_card_statuses"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(256))))


def filter_feed_files(files: DataFrame, prefix: str) -> DataFrame:
    """Return the CSV files that match a feed's prefix."""
    return filter_files_by_name(files, prefix, ".csv")


def read_accounts(files: DataFrame) -> DataFrame:
    """Read account records with their file metadata. Unparseable timestamps become null and the record is kept."""
    records = read_by_position(files, ACCOUNT_FIELDS, ACCOUNT_DIALECT)
    return records.withColumns(
        {
            name: parse_timestamp(name, SLASHED_TIMESTAMP)
            for name in ACCOUNT_TIMESTAMP_FIELDS
        }
    )


def repair_ragged_rows(lines: DataFrame, width: int) -> DataFrame:
    """Repair ``fields`` where an unquoted delimiter has split the second-to-last field.

    The second fragment is dropped and the line is flagged ``repaired``. With more than one extra
    field the split is ambiguous, so the line is flagged ``too_long``.
    """
    size = "size(fields)"
    repair_expr = f"if({size} = {width + 1}, concat(slice(fields, 1, {width - 1}), slice(fields, -1, 1)), fields)"
    flagged = lines.select(
        "*",
        *named_exprs(
            repaired=f"{size} = {width + 1}", too_long=f"{size} > {width + 1}"
        ),
    )
    return flagged.withColumn("fields", expr(repair_expr))


def stage_accounts(
    files: DataFrame, target: Target, mode: Mode = "append"
) -> DataFrame:
    """Stage each branch's latest account file and return the per-file outcomes."""
    latest_files = get_latest_files(filter_feed_files(files, ACCOUNT_PREFIX))
    written = target.write(
        {
            STAGED_ACCOUNTS_TABLE: read_accounts(latest_files).select(
                "folder", *ACCOUNT_FIELDS
            )
        },
        mode,
    )
    return _summarize_file_outcomes(
        latest_files,
        written[STAGED_ACCOUNTS_TABLE].select("folder", *named_exprs(fate="'staged'")),
    )


def stage_companies(
    files: DataFrame, target: Target, mode: Mode = "append"
) -> DataFrame:
    """Stage each branch's latest company file, quarantine unrepairable lines and return the per-file outcomes."""
    latest_files = get_latest_files(filter_feed_files(files, COMPANY_PREFIX))
    lines = (
        read_records(latest_files, COMPANY_DIALECT)
        .select(*FILE_KEY, btrim("record", lit(_WHITESPACE)).alias("line"))
        .where("line != ''")
        .withColumn("fields", split_fields(col("line"), COMPANY_DIALECT))
    )
    lines = materialize(repair_ragged_rows(lines, len(COMPANY_FIELDS)))
    companies = (
        lines.where("NOT too_long")
        .select("folder", *positional_columns(COMPANY_FIELDS), "repaired")
        .withColumns(
            {
                name: parse_timestamp(name, SLASHED_TIMESTAMP)
                for name in COMPANY_TIMESTAMP_FIELDS
            }
        )
    )
    quarantined = lines.where("too_long").select(*FILE_KEY, "line")
    written = target.write(
        {STAGED_COMPANIES_TABLE: companies, QUARANTINED_LINES_TABLE: quarantined}, mode
    )
    return _summarize_file_outcomes(
        latest_files,
        written[STAGED_COMPANIES_TABLE].select(
            "folder", *named_exprs(fate="if(repaired, 'repaired', 'staged')")
        ),
        written[QUARANTINED_LINES_TABLE].select(
            "folder", *named_exprs(fate="'set aside'")
        ),
    )


def load_accounts_and_companies(
    files: DataFrame,
    accounts_target: Target,
    companies_target: Target,
    on_success: Callable[[], object] | None = None,
    mode: Mode = "append",
) -> DataFrame:
    """Run the morning load: stage both feeds concurrently and report this run's row counts per branch and feed.

    A failure in one feed does not stop the other. ``on_success`` is called only after both are staged.
    The report is written to ``accounts_target`` and returned. The two targets may be the same.
    """
    feeds = {
        "accounts": partial(stage_accounts, files, accounts_target, mode),
        "companies": partial(stage_companies, files, companies_target, mode),
    }
    outcomes = run_concurrently(files.sparkSession, feeds)
    actual = union_all(
        df.withColumn("feed", lit(feed)) for feed, df in outcomes.items()
    )
    expected = (
        files.select("folder").distinct().withColumn("feed", explode(lit(list(feeds))))
    )
    counts = expected.join(actual, ["folder", "feed"], "left").drop("outcome").fillna(0)
    report = accounts_target.replace(
        STAGING_REPORT_TABLE, counts.withColumnRenamed("rows_loaded", "rows_staged")
    )
    if on_success is not None:
        on_success()
    return report


def load_status_dictionary(
    files: DataFrame, target: Target, as_of: datetime, mode: Mode = "append"
) -> DataFrame:
    """Load each branch's latest status code file, log the step's start and end, and return the per-file outcomes."""
    with RunLog(target, as_of).step(CARD_STATUS_STEP):
        latest_files = get_latest_files(filter_feed_files(files, CARD_STATUS_PREFIX))
        codes = read_by_position(
            latest_files, CARD_STATUS_FIELDS, CARD_STATUS_DIALECT, skip_header=True
        )
        written = target.write(
            {CARD_STATUSES_TABLE: codes.select("folder", *CARD_STATUS_FIELDS)}, mode
        )
    return _summarize_file_outcomes(
        latest_files,
        written[CARD_STATUSES_TABLE].select("folder", *named_exprs(fate="'staged'")),
    )


def _summarize_file_outcomes(
    latest_files: DataFrame, *line_statuses: DataFrame
) -> DataFrame:
    """Return one row for each folder's file, with line counts by status (the ``fate`` column)."""
    combined = union_all([latest_files.select(*FILE_KEY), *line_statuses])
    return combined.groupBy("folder").agg(
        *named_exprs(
            file_name="max(file_name)",
            outcome="'loaded'",
            rows_loaded="count_if(fate != 'set aside')",
            rows_repaired="count_if(fate = 'repaired')",
            rows_set_aside="count_if(fate = 'set aside')",
        )
    )
