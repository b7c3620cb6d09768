"""Build the whitelist of ticker symbols for listed companies."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crowdtape.sources.directory import (
    SYMBOL_HEADER,
    validate_feeds,
    extract_equity_symbols,
)
from crowdtape.sources.symbol_lists import read_symbol_list, write_symbol_list

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WhitelistReport:
    """The data row count per feed and the number of symbols written."""

    raw_rows: dict[str, int]
    symbols_written: int


def write_whitelist(
    lines: DataFrame, path: str, symbol_headers: Sequence[str] = (SYMBOL_HEADER,)
) -> WhitelistReport:
    """Extract equity symbols from the symbol directory lines and write them to a single sorted CSV file.

    An empty feed fails the job before the existing file is modified. A feed with none of the
    `symbol_headers` contributes no symbols and triggers a warning.
    """
    feeds = validate_feeds(lines)
    for name, feed in feeds.items():
        if not set(symbol_headers) & set(feed.header):
            log.warning(
                "Feed %s has no column %s and adds no symbols",
                name,
                " or ".join(symbol_headers),
            )
    write_symbol_list(extract_equity_symbols(lines, symbol_headers), path)
    symbol_count = read_symbol_list(lines.sparkSession, path).count()
    log.info("%d symbols written to %s", symbol_count, path)
    return WhitelistReport(
        {name: feed.rows for name, feed in feeds.items()}, symbol_count
    )
