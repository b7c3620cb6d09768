"""Read and write whitelists and stop lists as CSV files with a single `symbol` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from crowdtape.storage.files import Location, WorkFolder

# Common uppercase words and abbreviations that rarely refer to tickers.
DEFAULT_STOP_SYMBOLS = (
    "I",
    "A",
    "S",
    "P",
    "U",
    "US",
    "ETF",
    "AI",
    "THE",
    "FOR",
    "AND",
    "USA",
    "USD",
)


def default_stop_list(spark: SparkSession) -> DataFrame:
    """Return the built-in stop list, for use when no custom list is provided."""
    return spark.range(1).select(
        explode(lit(list(DEFAULT_STOP_SYMBOLS))).alias("symbol")
    )


def read_symbol_list(spark: SparkSession, path: str) -> DataFrame:
    """Read symbols verbatim, without parsing `NA` or `NULL` as null. Fails if the header is not `symbol`."""
    return spark.read.csv(
        path, schema="symbol string", header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_symbol_list(symbols_df: DataFrame, path: str) -> None:
    """Write a single sorted CSV file to `path`, creating its folder and atomically replacing any existing file.

    A single task is enough because the file size is bounded by the exchange listings, not by forum volume.
    """
    target = Location(symbols_df.sparkSession, path)
    if target.is_folder():
        raise IsADirectoryError(path)
    staging = WorkFolder(target.parent, "draft")
    try:
        symbols_df.select("symbol").repartition(1).sortWithinPartitions(
            "symbol"
        ).write.csv(staging.path, header=True)
        (part_file,) = (name for name in staging.names() if name.endswith(".csv"))
        (staging / part_file).move_to(target, replace=True)
    finally:
        staging.remove()
