"""Tests for symbol directories, the whitelist and the stop list. The feeds are synthetic and include invalid bytes."""

import pytest

from crowdtape.jobs.whitelist import WhitelistReport, write_whitelist
from crowdtape.operators.mentions import SymbolFilter
from crowdtape.plans import symbols
from crowdtape.sources.directory import EmptyFeedError, read_feed_files
from crowdtape.sources.symbol_lists import default_stop_list, write_symbol_list
from tests.support import (
    query_duckdb,
    make_input_df,
    write_input_tables,
    make_post,
    collect_tuples,
)

MAIN_LISTING = b"""Symbol|Security Name|Test Issue|ETF|NextShares\r
AAPL|Soci\xe9t\xe9|N|N|N\r
 msft |padded, lowercase, empty flag|N||N
BRK.B|dot suffix|N|N|N
BRK-A|same root|N|N|N

XY/WS|padded flag|N|Y |N|surplus
NA|must not become null|N|N|N
GME|short row
SPY|fund|N|Y|N
ZTST|lowercase flag|y|N|N
NXT|third flag|N|N|Y\r
TOOBIG|six letters|N|N|N
AB$C|not a separator|N|N|N
.W|empty root|N|N|N
File Creation Time: 0102202400:00||||
"""
OTHER_LISTING = b"Alt Symbol|Security Name|ETF\nIBM|other header|N\nQQQ|fund|Y\nFile Creation Time: 0102202400:00||"


@pytest.fixture
def feeds(spark, tmp_path):
    def make_feed_lines(**contents):
        for name, content in contents.items():
            (tmp_path / f"{name}.txt").write_bytes(content)
        return read_feed_files(
            spark, {name: f"{tmp_path}/{name}.txt" for name in contents}
        )

    return make_feed_lines


def test_write_whitelist_overwrites_with_single_sorted_file(feeds, tmp_path, caplog):
    lines = feeds(main=MAIN_LISTING, other=OTHER_LISTING)
    path = tmp_path / "new/folder/symbols.csv"

    assert (
        write_whitelist(lines, str(path), ["Symbol", "Alt Symbol"]).symbols_written == 7
    )
    assert "adds no symbols" not in caplog.text

    assert write_whitelist(lines, str(path)) == WhitelistReport(
        {"main": 13, "other": 2}, 6
    )
    assert "Feed other has no column Symbol" in caplog.text
    assert path.read_text() == "symbol\nAAPL\nBRK\nGME\nMSFT\nNA\nXY\n"
    assert [
        entry for entry in path.parent.iterdir() if not entry.name.startswith(".")
    ] == [path]


@pytest.mark.parametrize(
    "content", [b"Symbol|ETF\n\nFile Creation Time: 0102202400:00|\n", b""]
)
def test_empty_feed_raises_and_preserves_existing_file(feeds, tmp_path, content):
    path = tmp_path / "symbols.csv"
    path.write_text("symbol\nOLD\n")
    with pytest.raises(EmptyFeedError, match="hollow"):
        write_whitelist(feeds(main=MAIN_LISTING, hollow=content), str(path))
    assert path.read_text() == "symbol\nOLD\n"


def test_write_symbol_list_rejects_directory_path(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        write_symbol_list(default_stop_list(spark), str(tmp_path))


def test_symbol_directory_scan_matches_reference_parser(spark, sample_dir):
    headers, expected = {}, []
    for row in query_duckdb(
        sample_dir, "SELECT * FROM symbol_feed_lines ORDER BY feed, line_no"
    ):
        text = row["line"].decode(errors="replace")
        if row["feed"] not in headers:
            headers[row["feed"]] = text.split("|")
        elif text and not text.startswith("File Creation Time:"):
            header = headers[row["feed"]]
            fields = dict(zip(header, text.split("|")))
            column_names = [
                "Symbol" if "Symbol" in header else "Alt Symbol",
                "Security Name",
                "ETF",
                "Test Issue",
                "NextShares",
            ]
            values = [fields.get(name) or None for name in column_names]
            expected.append(
                (row["feed"], row["line_no"], *values, not {"Y", "y"} & set(values[2:]))
            )
    assert collect_tuples(symbols.symbol_directory_scan(spark, sample_dir)) == expected


def test_symbol_lists_are_optional_and_stop_list_takes_precedence(spark):
    mentions_df = spark.createDataFrame(
        [("AI",), ("GME",), ("I",), ("ZQX",)], "ticker string"
    )
    whitelist_df = make_input_df(
        spark, "stop_symbols", [{"symbol": symbol} for symbol in ("AI", "GME", "GME")]
    )

    def filter_tickers(**symbol_lists):
        return [
            ticker
            for (ticker,) in collect_tuples(
                SymbolFilter(**symbol_lists).apply(mentions_df)
            )
        ]

    assert filter_tickers() == ["AI", "GME", "I", "ZQX"]
    assert filter_tickers(whitelist=whitelist_df) == ["AI", "GME"]
    assert filter_tickers(stop_list=default_stop_list(spark)) == ["GME", "ZQX"]
    assert filter_tickers(
        whitelist=whitelist_df, stop_list=default_stop_list(spark)
    ) == ["GME"]
    assert filter_tickers(whitelist=whitelist_df.limit(0)) == []


def test_stop_list_file_uses_exact_matching(spark, tmp_path):
    (tmp_path / "stop.csv").write_text("symbol\nNA\n\n BUY\nwow\nNULL")
    data_dir = write_input_tables(
        tmp_path, raw_posts=[make_post(1, 1, "p1", "WOW BUY NULL NA")], raw_comments=[]
    )
    result_df = symbols.stoplist_mentions(spark, data_dir, f"{tmp_path}/stop.csv")
    assert collect_tuples(result_df) == [("post", "p1", ["BUY", "WOW"], ["NA", "NULL"])]
