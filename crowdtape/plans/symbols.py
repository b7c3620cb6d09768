"""Queries on exchange symbol directories, and on the whitelist and stop list that filter false-positive tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from crowdtape.analytics.tickers import find_stop_list_candidates
from crowdtape.jobs.whitelist import write_whitelist
from crowdtape.operators.mentions import (
    SymbolFilter,
    extract_observed_tickers,
    split_by_stop_list,
)
from crowdtape.plans.inputs import ForumDataset, resolve_output_folder
from crowdtape.sources.directory import (
    validate_feeds,
    parse_directory_rows,
    extract_equity_symbols,
)
from crowdtape.sources.symbol_lists import read_symbol_list
from crowdtape.storage.scratch import materialize


def symbol_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all symbol directories into one table, logging row counts per feed and failing if any is empty."""
    lines = ForumDataset(spark, data_dir).read("symbol_feed_lines")
    validate_feeds(lines)
    return parse_directory_rows(lines)


def build_whitelist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted equity symbols to `whitelist.csv` and return each symbol with its position in the file."""
    path = f"{resolve_output_folder(spark, output_dir)}/whitelist.csv"
    write_whitelist(ForumDataset(spark, data_dir).read("symbol_feed_lines"), path)
    file_window = Window.partitionBy("file").orderBy("symbol")
    whitelist = read_symbol_list(spark, path).withColumn(
        "file", col("_metadata.file_path")
    )
    return whitelist.select(
        "symbol", row_number().over(file_window).cast("long").alias("position")
    )


def whitelist_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct mentions of listed equities."""
    forum = ForumDataset(spark, data_dir)
    equity_filter = SymbolFilter(
        whitelist=materialize(extract_equity_symbols(forum.read("symbol_feed_lines")))
    )
    return (
        equity_filter.apply(extract_observed_tickers(forum.observations()))
        .select("kind", "id", "ticker")
        .distinct()
    )


def stoplist_mentions(
    spark: SparkSession, data_dir: str, stop_list_csv: str | None = None
) -> DataFrame:
    """Split each item's tickers into kept and dropped, using the stop list from a CSV file or the dataset."""
    forum = ForumDataset(spark, data_dir)
    stop_list = (
        read_symbol_list(spark, stop_list_csv)
        if stop_list_csv
        else forum.read("stop_symbols")
    )
    return split_by_stop_list(extract_observed_tickers(forum.observations()), stop_list)


def stop_symbol_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop list candidates: frequent tickers that are almost never written with a dollar sign."""
    forum = ForumDataset(spark, data_dir)
    return find_stop_list_candidates(forum.items(), forum.read("stop_symbols"))
