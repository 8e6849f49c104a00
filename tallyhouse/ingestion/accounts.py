"""User-facing account tables, built from the card feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.columns import named_exprs
from tallyhouse.ingestion import cards
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import latest_per_key
from tallyhouse.runtime import materialize
from tallyhouse.sources.inbox import (
    DELIVERY_KEY,
    FILE_RECENCY_COLUMNS,
    get_pending_files,
)
from tallyhouse.sources.warehouse import Warehouse

CURRENT_ACCOUNTS_TABLE = "current_accounts"
QUARANTINED_ACCOUNTS_TABLE = "accounts_set_aside"
MERGED_FILES_TABLE = "merged_account_drops"
ACCOUNTS_TABLE = "accounts"
COMPANIES_TABLE = "companies"

ACCOUNT_KEY = ["folder", "account_number"]
AGREEMENT_KEY = ["folder", "emission_docnum"]

# Record versions are ordered by file recency, then by position within the file.
RECORD_VERSION_COLUMNS = [*FILE_RECENCY_COLUMNS, "record_no"]


def upsert_account_files(files: DataFrame, warehouse: Warehouse) -> None:
    """Upsert account files into the current accounts table, keeping the latest record per account.

    Version columns are stored with each record, so files may arrive out of order. Previously merged files
    are skipped. Records without an account number are quarantined.
    """
    account_files = cards.filter_feed_files(files, cards.ACCOUNT_PREFIX)
    if MERGED_FILES_TABLE in warehouse.tables():
        account_files = get_pending_files(
            account_files, warehouse.read(MERGED_FILES_TABLE)
        )
        if account_files.isEmpty():
            return
    records = materialize(
        cards.read_accounts(account_files).select(
            "folder", *cards.ACCOUNT_FIELDS, "file_name", *RECORD_VERSION_COLUMNS
        )
    )
    existing = warehouse.read(CURRENT_ACCOUNTS_TABLE, records.schema.toDDL())
    current = latest_per_key(
        existing.unionByName(records.where("account_number IS NOT NULL")),
        ACCOUNT_KEY,
        RECORD_VERSION_COLUMNS,
    )
    warehouse.commit(
        replace={CURRENT_ACCOUNTS_TABLE: current},
        append={
            QUARANTINED_ACCOUNTS_TABLE: records.where("account_number IS NULL"),
            MERGED_FILES_TABLE: account_files.select(*DELIVERY_KEY),
        },
    )


def build_account_tables(warehouse: Warehouse) -> None:
    """Atomically rebuild the final account and company tables from the two staging tables.

    ``companies`` has one row per branch and agreement, with its account counts. ``accounts`` has one
    row per branch and account number, enriched with company details where the agreement matches.
    Staged rows are deduplicated by latest open date, then latest close date.
    """
    accounts = materialize(
        _deduplicate_by_key(
            warehouse.read(cards.STAGED_ACCOUNTS_TABLE),
            ACCOUNT_KEY,
            cards.ACCOUNT_TIMESTAMP_FIELDS,
        )
    )
    companies = materialize(
        _deduplicate_by_key(
            warehouse.read(cards.STAGED_COMPANIES_TABLE),
            AGREEMENT_KEY,
            ("docnum_date_open", "docnum_date_close"),
        )
    )
    counts = accounts.groupBy(*AGREEMENT_KEY).agg(
        *named_exprs(
            n_accounts="count(*)", n_open_accounts="count_if(date_close IS NULL)"
        )
    )
    company_lookup = companies.select(
        *AGREEMENT_KEY,
        "emission_name",
        "company_name",
        "inn",
        lit(True).alias("has_company"),
    )
    warehouse.commit(
        replace={
            ACCOUNTS_TABLE: lookup_join(accounts, company_lookup, AGREEMENT_KEY).fillna(
                {"has_company": False}
            ),
            COMPANIES_TABLE: companies.join(counts, AGREEMENT_KEY, "left").fillna(
                0, ["n_accounts", "n_open_accounts"]
            ),
        }
    )


def _deduplicate_by_key(
    staged: DataFrame, key_cols: list[str], timestamp_cols: tuple[str, ...]
) -> DataFrame:
    tie_breakers = [
        name for name in staged.columns if name not in (*key_cols, *timestamp_cols)
    ]
    return latest_per_key(
        staged.dropna(subset=key_cols), key_cols, [*timestamp_cols, *tie_breakers]
    )
