"""Jobs that analyse CSV files directly from their inboxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.columns import named_exprs
from tallyhouse.ingestion.feeds import (
    read_car_listings,
    read_coin_prices,
    read_visitor_series,
)
from tallyhouse.operators.charts import shares_of_total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.profiling import missing_profile
from tallyhouse.operators.regression import (
    FORECAST_HORIZON,
    backtest_shift_forecast,
    shift_forecast,
)
from tallyhouse.runtime import materialize
from tallyhouse.sources.delimited import infer_schema
from tallyhouse.sources.inbox import FILE_KEY, read_inbox
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

PROFILED_INBOXES = ("car_listings", "coin_prices", "sessions")


def clean_car_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the numeric fields of scraped car listings, and write a missing-value report.

    Units, currency signs and thousands separators are removed. Placeholders such as ``Not Priced`` become
    null, and no listing is dropped.
    """
    warehouse = Warehouse(spark, output_dir)
    listings = warehouse.replace(
        "car_listings", read_car_listings(read_inbox(spark, data_dir, "car_listings"))
    )
    warehouse.replace("car_listing_gaps", missing_profile(listings))
    return listings


def car_price_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total asking price per car name and its share of the grand total.

    Listings without a parseable price are excluded.
    """
    listings = read_car_listings(read_inbox(spark, data_dir, "car_listings"))
    shares = shares_of_total(
        listings.withColumnRenamed("price", "value"), "car_name"
    ).where("n > 0")
    return shares.withColumnsRenamed({"n": "n_listings", "total": "total_price"})


def visitor_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly visitors per region, with running totals.

    Every input column after the first is a region. Duplicate months are summed, and missing months are not
    filled in.
    """
    return read_visitor_series(read_inbox(spark, data_dir, "visitors"))


def infer_csv_schema(
    spark: SparkSession, data_dir: str, inboxes: Sequence[str] = PROFILED_INBOXES
) -> DataFrame:
    """Infer the column types of CSV files, and count their missing values.

    Each column is typed as integer, float or text, based on all of its values across all files in its inbox.
    """
    return infer_schema(
        read_table(spark, data_dir, "landed_files").where(col("inbox").isin(*inboxes)),
        ["inbox"],
    )


def coin_price_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast each coin's next opening prices from its latest ones, and write a missing-value report.

    Each file is one series in file order. Prices ``horizon`` records later are regressed on current ones, and
    the fitted model is applied to the last ``horizon`` records.
    """
    prices = materialize(read_coin_prices(read_inbox(spark, data_dir, "coin_prices")))
    Warehouse(spark, output_dir).replace(
        "coin_price_gaps", missing_profile(prices.drop(*FILE_KEY, "row_no"))
    )
    predictions = shift_forecast(
        prices.select(*FILE_KEY, "row_no", *named_exprs(value="open")),
        FILE_KEY,
        horizon,
    )
    row_counts = prices.groupBy(*FILE_KEY).agg(*named_exprs(length="count(*)"))
    return (
        lookup_join(predictions, row_counts, FILE_KEY)
        .where(col("row_no") > col("length") - horizon)
        .selectExpr(
            *FILE_KEY,
            "row_no",
            "value AS open_price",
            "predicted",
            "slope",
            "intercept",
            "n_fit AS n_pairs",
        )
    )


def coin_forecast_backtest(
    spark: SparkSession, data_dir: str, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Backtest the price forecast on each coin's history against a naive no-change baseline.

    Every trial is fitted on earlier records only. A file that is too short for any trial still gets an output row.
    """
    files = read_inbox(spark, data_dir, "coin_prices")
    prices = materialize(
        read_coin_prices(files).select(*FILE_KEY, "row_no", *named_exprs(value="open"))
    )
    metrics = backtest_shift_forecast(prices, FILE_KEY, horizon)
    return (
        files.select(*FILE_KEY)
        .join(metrics, list(FILE_KEY), "left")
        .fillna(0, ["n_trials"])
    )
