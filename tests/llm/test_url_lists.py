"""Tests for effective-dated URL blocklists. All URLs are synthetic."""

import random
from collections import Counter

from crowdtape.llm.url_lists import (
    ACTIONS,
    build_validity_intervals,
    with_list_verdicts,
)
from crowdtape.operators.ordered import HOT_GROUP_ROWS_KEY
from tests.support import DAY, JAN_2, utc_datetime, get_physical_plan, collect_tuples


def day_to_timestamp(day_offset):
    return None if day_offset is None else utc_datetime(JAN_2 + DAY * day_offset)


def make_entries_df(spark, rows):
    timestamped_rows = [
        (pattern, action, day_to_timestamp(start), day_to_timestamp(end), "extra")
        for pattern, action, start, end in rows
    ]
    schema = "pattern string, action string, listed_at timestamp, expires_at timestamp, path string"
    return spark.createDataFrame(timestamped_rows, schema)


def make_captures_df(spark, rows):
    timestamped_rows = [
        (url, day_to_timestamp(fetch_day), "extra", "stale")
        for url, fetch_day, *_ in rows
    ]
    return spark.createDataFrame(
        timestamped_rows,
        "url string, fetched_at timestamp, domain string, blocked string",
    )


URL_LIST_ENTRIES = [
    ("bad.example", "block", 10, None),
    ("bad.example", "block", 10, None),
    ("bad.example", "allow", 10, None),
    ("Bad.Example.", "delist", 20, None),
    ("https://bad.example/", " BLOCK ", 30, 35),
    ("bad.example/docs", "allow", 12, None),
    ("shop.bad.example", "block", 0, None),
    ("never.example", "block", 5, 5),
    *[
        (None, "block", 0, None),
        ("", "block", 0, None),
        ("x.example", None, 0, None),
        ("x.example", "block", None, 9),
    ],
]


def test_entries_become_disjoint_intervals(spark):
    assert collect_tuples(
        build_validity_intervals(make_entries_df(spark, URL_LIST_ENTRIES))
    ) == [
        ("bad.example", "", "block", day_to_timestamp(10), day_to_timestamp(20)),
        ("bad.example", "", "block", day_to_timestamp(30), day_to_timestamp(35)),
        ("bad.example", "/docs", "allow", day_to_timestamp(12), None),
        ("shop.bad.example", "", "block", day_to_timestamp(0), None),
    ]


def test_captures_are_evaluated_as_of_fetch_time(spark):
    cases = [
        *(
            ("http://bad.example/a", day, day in (10, 19, 30))
            for day in (9, 10, 19, 20, 30, 35, 10, None)
        ),
        ("HTTPS://user@WWW.Bad.Example.:8080?q=/docs", 15, True),
        ("http://bad.example/docs/" + "deep/" * 50_000, 15, False),
        ("http://bad.example/docs/intro", 11, True),
        ("http://bad.example/docs-old", 15, True),
        ("http://shop.bad.example/docs", 15, True),
        *(
            (url, 15, False)
            for url in (
                "http://notbad.example",
                "http://bad.example@ok.example",
                "",
                None,
                "://",
            )
        ),
    ]
    result_df = with_list_verdicts(
        make_captures_df(spark, cases), make_entries_df(spark, URL_LIST_ENTRIES)
    )
    assert result_df.columns == ["url", "fetched_at", "domain", "listing", "blocked"]
    expected = Counter(
        (url, day_to_timestamp(day), "extra", blocked) for url, day, blocked in cases
    )
    assert (
        Counter(collect_tuples(result_df, "url", "fetched_at", "domain", "blocked"))
        == expected
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_skewed_host_with_long_history_matches_sequential_replay(spark, configure):
    configure({HOT_GROUP_ROWS_KEY: "20"})
    rng = random.Random(1)
    starts = sorted(rng.sample(range(2000), 300))
    history = [
        (
            "a.example",
            rng.choice(ACTIONS),
            start / 64,
            rng.choice([None, (start + 4) / 64]),
        )
        for start in starts
    ]
    fetches = [(f"http://a.example/{i}", i / 64) for i in range(-20, 2020)]

    def is_blocked_as_of(day):
        prior_entries = [entry for entry in history if entry[2] <= day]
        return (
            bool(prior_entries)
            and prior_entries[-1][1] == "block"
            and (prior_entries[-1][3] is None or day < prior_entries[-1][3])
        )

    result_df = with_list_verdicts(
        make_captures_df(spark, fetches), make_entries_df(spark, history)
    )
    assert dict(collect_tuples(result_df, "url", "blocked")) == {
        url: is_blocked_as_of(day) for url, day in fetches
    }


def test_handles_empty_tables(spark):
    unlisted_df = with_list_verdicts(
        make_captures_df(spark, [("http://a.example", 1)]), make_entries_df(spark, [])
    )
    assert collect_tuples(unlisted_df, "blocked") == [(False,)]
    assert (
        with_list_verdicts(
            make_captures_df(spark, []), make_entries_df(spark, URL_LIST_ENTRIES)
        ).collect()
        == []
    )
