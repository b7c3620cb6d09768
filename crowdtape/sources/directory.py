"""Readers for exchange symbol directories: pipe-delimited files whose columns vary by feed."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    posexplode,
    split,
)

from crowdtape.functions.symbols import has_symbol_shape, no_flag_set, root_symbol
from crowdtape.operators.joins import skew_safe_join, union_all

log = logging.getLogger(__name__)

# File format published by the exchanges.
FOOTER_PREFIX = "File Creation Time:"
SYMBOL_HEADER = "Symbol"
ALTERNATIVE_SYMBOL_HEADER = "Alt Symbol"
NAME_HEADER = "Security Name"
FLAG_HEADERS = {"etf": "ETF", "test_issue": "Test Issue", "next_shares": "NextShares"}


class EmptyFeedError(ValueError):
    """Raised when a symbol directory file has no data rows, which indicates a failed download."""


@dataclass(frozen=True)
class Feed:
    """Column names and data row count of one symbol directory file."""

    header: list[str]
    rows: int


def read_feed_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read downloaded directory files, keyed by feed name, into rows of `feed`, `line_no` and `line`."""

    def read_feed_lines(feed: str, path: str) -> DataFrame:
        content = spark.read.text(path, wholetext=True)
        if content.isEmpty():
            raise EmptyFeedError(f"No data rows in feed {feed}")
        lines = content.select(
            posexplode(split(make_valid_utf8("value"), r"\r\n|\r|\n"))
        )
        line_no = (col("pos") + 1).cast("long")
        return lines.select(
            lit(feed).alias("feed"),
            line_no.alias("line_no"),
            col("col").cast("binary").alias("line"),
        )

    return union_all(read_feed_lines(feed, path) for feed, path in paths.items())


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split lines into `fields` and add the feed's `header` and an `is_data` flag. Invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(col("line").cast("string"))
    with_fields = lines.withColumn("fields", split(text, r"\|"))
    headers = with_fields.groupBy("feed").agg(
        F.min("line_no").alias("header_no"), min_by("fields", "line_no").alias("header")
    )
    is_data = (
        (col("line_no") > col("header_no"))
        & (text != "")
        & ~text.startswith(FOOTER_PREFIX)
    )
    return skew_safe_join(with_fields, headers, "feed").withColumn("is_data", is_data)


def validate_feeds(lines: DataFrame) -> dict[str, Feed]:
    """Log row counts and return metadata per feed. Raise EmptyFeedError if there are no feeds or any has no data."""
    row_counts = (
        _split_lines(lines).groupBy("feed", "header").agg(count_if("is_data")).collect()
    )
    feeds = {
        name: Feed(header, row_count) for name, header, row_count in sorted(row_counts)
    }
    log.info("Raw rows per feed: %s", {name: feed.rows for name, feed in feeds.items()})
    empty_feeds = [name for name, feed in feeds.items() if not feed.rows]
    if empty_feeds or not feeds:
        raise EmptyFeedError(
            f"No data rows in feed {', '.join(empty_feeds)}"
            if empty_feeds
            else "There are no feeds"
        )
    return feeds


def _get_field_by_header(*names: str) -> Column:
    """Return the field for the first of `names` found in the header, or null if it is empty or missing."""
    position = coalesce(
        *(nullif(array_position("header", name), lit(0)) for name in names)
    )
    return nullif(get("fields", (position - 1).cast("int")), lit(""))


def parse_directory_rows(
    lines: DataFrame,
    symbol_headers: Sequence[str] = (SYMBOL_HEADER, ALTERNATIVE_SYMBOL_HEADER),
) -> DataFrame:
    """Parse the data rows of all feeds into one table, matching columns by name and preserving raw values."""
    rows = (
        _split_lines(lines)
        .filter("is_data")
        .select(
            "feed",
            "line_no",
            _get_field_by_header(*symbol_headers).alias("symbol"),
            _get_field_by_header(NAME_HEADER).alias("security_name"),
            *(
                _get_field_by_header(header).alias(column)
                for column, header in FLAG_HEADERS.items()
            ),
        )
    )
    return rows.withColumn("is_equity", no_flag_set(*FLAG_HEADERS))


def extract_equity_symbols(
    lines: DataFrame, symbol_headers: Sequence[str] = (SYMBOL_HEADER,)
) -> DataFrame:
    """Return distinct equity root symbols (suffixes stripped), excluding funds and test issues."""
    root_symbols = (
        parse_directory_rows(lines, symbol_headers)
        .filter("is_equity")
        .select(root_symbol("symbol").alias("symbol"))
    )
    return root_symbols.filter(has_symbol_shape(col("symbol"))).distinct()
