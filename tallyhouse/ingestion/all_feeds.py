"""Run all feed loaders and report the outcome of every landed file."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.text import has_affixes
from tallyhouse.ingestion import cards, offers, opt_outs, refusals
from tallyhouse.ingestion.screening import classify_error
from tallyhouse.operators.joins import union_all
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.inbox import FILE_KEY
from tallyhouse.sources.targets import Target

INBOXES = ("offers", "opt_outs", "cards", "refusals")

Inboxes = Mapping[str, DataFrame]


@dataclass(frozen=True)
class FeedLoader:
    """A load function with its source inbox and the file name prefix and suffix it matches."""

    name: str
    inbox: str
    prefix: str
    suffix: str
    run: Callable[[DataFrame, Target, datetime], DataFrame]


def _ignore_as_of(
    stage_fn: Callable[[DataFrame, Target], DataFrame],
) -> Callable[[DataFrame, Target, datetime], DataFrame]:
    return lambda files, target, _: stage_fn(files, target)


FEED_LOADERS = (
    FeedLoader("load_offers", "offers", "", "", offers.load_offers),
    FeedLoader(
        "load_opt_outs", "opt_outs", opt_outs.FEED, ".xlsx", opt_outs.load_opt_outs
    ),
    FeedLoader(
        "stage_accounts",
        "cards",
        cards.ACCOUNT_PREFIX,
        ".csv",
        _ignore_as_of(cards.stage_accounts),
    ),
    FeedLoader(
        "stage_companies",
        "cards",
        cards.COMPANY_PREFIX,
        ".csv",
        _ignore_as_of(cards.stage_companies),
    ),
    FeedLoader(
        "load_status_dictionary",
        "cards",
        cards.CARD_STATUS_PREFIX,
        ".csv",
        cards.load_status_dictionary,
    ),
    FeedLoader(
        "refresh_refusal_list", "refusals", "", "", refusals.refresh_from_latest
    ),
)


def load_all(inboxes: Inboxes, target: Target, as_of: datetime) -> DataFrame:
    """Run the loaders sequentially and return every file with its ``load_name``, ``outcome`` and ``rows_loaded``.

    A file is ``ignored`` if its name matches no loader, ``superseded`` if its loader selected a newer file, and
    otherwise ``rejected`` or ``loaded``.
    """
    outcomes = union_all(
        loader.run(inboxes[loader.inbox], target, as_of).withColumn(
            "inbox", lit(loader.inbox)
        )
        for loader in FEED_LOADERS
    )
    loader_matches = (
        when(
            (col("inbox") == loader.inbox)
            & has_affixes("file_name", loader.prefix, loader.suffix),
            loader.name,
        )
        for loader in FEED_LOADERS
    )
    files = _union_inbox_files(inboxes).select(
        "inbox", *FILE_KEY, coalesce(*loader_matches).alias("load_name")
    )
    outcome_cols = named_exprs(
        outcome="coalesce(outcome, nvl2(load_name, 'superseded', 'ignored'))",
        rows_loaded="coalesce(rows_loaded, 0)",
    )
    return files.join(outcomes, ["inbox", *FILE_KEY], "left").select(
        *files.columns, *outcome_cols
    )


def find_rejected_files(inboxes: Inboxes, as_of: datetime) -> DataFrame:
    """Dry-run loader validation and return the category and detail of each rejected file's most severe error."""
    validators = {
        "offers": lambda: offers.validate_offers(inboxes["offers"], as_of.date()),
        "opt_outs": lambda: opt_outs.validate_opt_outs(
            opt_outs.get_latest_workbooks(inboxes["opt_outs"])
        ),
        "refusals": lambda: refusals.validate_pages(inboxes["refusals"]),
    }
    files = _union_inbox_files(inboxes)
    validations = run_concurrently(files.sparkSession, validators)
    rejections = union_all(
        validation.rejections(inbox) for inbox, validation in validations.items()
    )
    return files.join(
        rejections.withColumnRenamed("feed", "inbox"), ["inbox", *FILE_KEY]
    ).select(
        *files.columns,
        classify_error("reason").alias("reason"),
        col("reason").alias("detail"),
    )


def _union_inbox_files(inboxes: Inboxes) -> DataFrame:
    return union_all(
        files.select("file_id", lit(name).alias("inbox"), *FILE_KEY)
        for name, files in inboxes.items()
    )
