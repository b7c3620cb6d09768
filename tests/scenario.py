"""Test data for two scraper batches, small enough to verify by hand. All posts and comments are synthetic."""

from datetime import date

from tests.support import JAN_2, make_comment, make_post, score

HOUR = 3600
JAN_1ST = date(2024, 1, 1)
JAN_2ND = date(2024, 1, 2)

_P1 = {"title": "AAPL is good", "created_utc": JAN_2 - 14 * HOUR}
POSTS = {
    1: [
        make_post(
            1,
            1,
            "p1",
            **_P1,
            author="ann",
            selftext="AAPL and MSFT",
            score=10,
            num_comments=2
        ),
        make_post(
            1,
            2,
            "p2",
            "I think GME is bad",
            listing="wallstreetbets",
            score=-5,
            created_utc=JAN_2 - 0.5,
        ),
        make_post(
            1,
            3,
            "p3",
            "BRK.B vs SPY",
            listing="investing",
            author="deleted",
            selftext="",
        ),
        make_post(
            1,
            4,
            "p4",
            None,
            author="bo",
            selftext="no symbols",
            score=3,
            created_utc=JAN_2 + HOUR,
        ),
    ],
    2: [make_post(2, 1, "p1", **_P1, selftext="now TSLA", score=30, num_comments=3)],
}
COMMENTS = {
    1: [
        make_comment(
            1,
            1,
            "c1",
            "AAPL is bad",
            author="bo",
            score=30,
            created_utc=JAN_2 - 13 * HOUR,
        ),
        make_comment(
            1,
            2,
            "c2",
            "agreed",
            parent_id="t1_c1",
            author="ann",
            score=7,
            created_utc=JAN_2 - 12 * HOUR,
        ),
        make_comment(1, 3, "m1", kind="more", parent_id="t1_c2", created_utc=None),
        make_comment(1, 4, "c3", "GME is good", "p2", score=4),
    ],
    2: [
        make_comment(
            2,
            1,
            "c1",
            "[removed]",
            author="bo",
            score=10,
            created_utc=JAN_2 - 13 * HOUR,
        ),
        make_comment(2, 2, "c4", author="cy", created_utc=JAN_2 + 2 * HOUR),
    ],
}
ALL_POSTS = POSTS[1] + POSTS[2]
ALL_COMMENTS = COMMENTS[1] + COMMENTS[2]

POST_SCORES = [score("p1", 0.5), score("p2", -0.5), score("p3", 0.0), score("p4", 0.0)]
COMMENT_SCORES = [
    score("c1", -0.5, "negative", 0.75, -0.75),
    score("c3", 0.5, "neutral", 0.875, 0.0),
]

_UNCHANGED_DAILY_ROWS = [
    ("I", JAN_1ST, None, 1, 0),
    ("GME", JAN_1ST, None, 1, 0),
    ("GME", JAN_2ND, 0.0, 1, 4),
    *((ticker, JAN_2ND, None, 1, 0) for ticker in ("BRK", "B", "SPY")),
]
EXPECTED_DAILY_AFTER_BATCH = {
    1: [
        ("AAPL", JAN_1ST, -0.4375, 2, 40),
        ("MSFT", JAN_1ST, 0.5, 1, 10),
        *_UNCHANGED_DAILY_ROWS,
    ],
    2: [
        ("AAPL", JAN_1ST, 0.1875, 2, 40),
        ("MSFT", JAN_1ST, 0.5, 1, 30),
        ("TSLA", JAN_1ST, 0.5, 1, 30),
        *_UNCHANGED_DAILY_ROWS,
    ],
}
