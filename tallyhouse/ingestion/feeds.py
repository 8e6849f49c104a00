"""Typed readers for CSV feeds that are analysed directly from the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trim

from tallyhouse.functions.columns import named_exprs
from tallyhouse.functions.numbers import (
    parse_decimal,
    parse_formatted_number,
    parse_integer,
)
from tallyhouse.functions.times import ISO_TIMESTAMP, parse_timestamp
from tallyhouse.sources.delimited import read_by_header, read_cells
from tallyhouse.sources.inbox import FILE_KEY

# The header names of each feed.
LISTING_COLUMNS = (
    "Car Names",
    "Mileages",
    "Ratings",
    "Reviews",
    "Used/Certified",
    "price drop",
    "Price",
)
PRICE_COLUMNS = ("open", "high", "low", "close")
SESSION_COLUMNS = (
    "pid",
    "usename",
    "datname",
    "application_name",
    "state",
    "query_start",
    "query",
)


def read_car_listings(files: DataFrame) -> DataFrame:
    """Read scraped car listings and parse their numeric fields. Placeholders such as ``Not Priced`` become null."""
    return read_by_header(files, LISTING_COLUMNS).select(
        *FILE_KEY,
        *named_exprs(car_name="`Car Names`", sale_type="`Used/Certified`"),
        parse_formatted_number("Ratings", comma=None).try_cast("int").alias("rating"),
        parse_formatted_number("Mileages", ["mi."]).alias("mileage"),
        parse_formatted_number("Reviews", ["(", ")", "reviews", "review"]).alias(
            "reviews"
        ),
        parse_formatted_number("price drop", ["price drop", "$"]).alias("price_drop"),
        parse_formatted_number("Price", ["$"]).alias("price"),
    )


def read_coin_prices(files: DataFrame) -> DataFrame:
    """Read one price series per file. ``row_no`` is the record's 1-based position in its file."""
    prices = (parse_decimal(trim(name)).alias(name) for name in PRICE_COLUMNS)
    records = read_by_header(files, ("date", *PRICE_COLUMNS))
    return records.select(
        *FILE_KEY, *named_exprs(row_no="bigint(record_no)"), "date", *prices
    )


def read_sessions(files: DataFrame) -> DataFrame:
    """Read exports of open database sessions. Each server exports to its own folder."""
    records = read_by_header(files, SESSION_COLUMNS).select(
        *named_exprs(server_name="folder"), *SESSION_COLUMNS
    )
    return records.withColumns(
        {
            "pid": parse_integer("pid"),
            "query_start": parse_timestamp("query_start", ISO_TIMESTAMP),
        }
    )


def read_visitor_series(files: DataFrame) -> DataFrame:
    """Unpivot wide monthly files into one series per file and region, with a ``running_total`` of ``visitors``."""
    monthly = (
        read_cells(files)
        .where("record_no > 0 AND column_no > 0 AND first_cell IS NOT NULL")
        .groupBy(
            *FILE_KEY, *named_exprs(region_name="column_name", yearmon="first_cell")
        )
        .agg(F.sum(parse_integer("cell")).alias("visitors"))
    )
    # Each window partition is a single region column from one file, with one row per month.
    cumulative_window = Window.partitionBy(*FILE_KEY, "region_name").orderBy("yearmon")
    return monthly.withColumn(
        "running_total", expr("sum(coalesce(visitors, 0))").over(cumulative_window)
    )
