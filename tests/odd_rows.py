"""Edge-case rows that can occur in scraped data. All texts and names, including malformed ones, are synthetic."""

import json
import random
import string

from tests.support import DAY, JAN_2, utc_datetime, make_comment, make_post, score

LEXICON = [
    {"token": token, "kind": kind, "valence": valence}
    for token, kind, valence in [
        ("good", "word", 2.0),
        ("great", "word", 3.0),
        ("bad", "word", -2.5),
        ("loss", "word", -1.5),
        ("meh", "word", -0.1),
        ("very", "booster", 0.0),
        ("barely", "dampener", 0.0),
        ("not", "negator", 0.0),
    ]
]

_TEXT_FRAGMENTS = [
    *"QQA QQB QQC $QQA a$QQD QQE.B qqa QQA2 QQAQQA _QQB (QQC) I A".split(),
    *"good GOOD Bad, great! very VERY barely not but BUT, ... ?? ! ? x".split(),
    "\N{MATHEMATICAL BOLD CAPITAL A}QQF",
    "QQG\N{ROCKET}",
    "\N{ROCKET}",
    "QQH\N{COMBINING ACUTE ACCENT}",
    "QQI\N{SUPERSCRIPT TWO}",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}",
    'say "so" \\',
]
_SEPARATORS = [" "] * 8 + [
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "\x85",
    "",
]
_AUTHORS = [
    None,
    "",
    "deleted",
    "None",
    "ann",
    "Ann",
    " ann",
    "bo",
    "cy",
    "\N{ROCKET}",
    "\N{FULLWIDTH TILDE}",
]
_SCORES = [None, 0, -7, 1, 2, 60, 500, 2**31 - 1, -(2**31)]
_YEAR_2000 = 946684800.0
_END_OF_2099 = 4102444799.5

ARCHIVE_LINES = [
    '{"id": "x1", "community": "stocks", "created_utc": 1704153600.123, "score": -0, "title": "tab\\t\\u00e9 QQA"}',
    ' {"created_utc": 1.7041536e9, "id": "a2", "community": "investing", "score": null, "more": {"id": 5}} ',
    '{"id": "a2", "created_utc": 1704153601, "num_comments": 3}',
    '{"id": "a3", "created_utc": 1704153601}',
    '{"id": "a4", "community": "Stocks", "created_utc": 1704153601}',
    '{"id": "a5", "created_utc": 1704153600} and then some',
    '{"id": "a6", "created_utc": 1704153600}{"id": "a7", "created_utc": 1704153600}',
    '{"id": "a8", "created_utc": 1704153600}, 1',
    '{"id": "a9", "created_utc": 1704153600}]',
    '[{"id": "b1", "created_utc": 1704153600}]',
    "{'id': 'b2', 'created_utc': 1704153600}",
    '{"id": 7, "created_utc": 1704153600}',
    '{"id": "", "created_utc": 1704153600}',
    '{"ID": "b3", "created_utc": 1704153600}',
    '{"post": {"id": "b4"}, "created_utc": 1704153600}',
    '{"id": "b5", "created_utc": "1704153600"}',
    '{"id": "b6", "created_utc": true}',
    '{"id": "b7", "created_utc": 1704153600, "score": 5.0}',
    '{"id": "b8", "created_utc": 1704153600, "num_comments": 1e2}',
    '{"id": "b9", "created_utc": 1704153600, "score": "5"}',
    '{"id": "c1", "created_utc": 1704153600, "score": [5]}',
    '{"id": "c2", "created_utc": 17041',
    "{}",
    "null",
    "12",
    " ",
    "",
]


def make_comment_node(id, *replies, **fields):
    return {"kind": "comment", "id": id, "replies": list(replies), **fields}


THREADS = [
    json.dumps(
        [
            make_comment_node(
                "n1",
                make_comment_node(
                    None, make_comment_node("n3", created_utc=JAN_2 + 0.5)
                ),
                body="\N{ROCKET}\n",
                score=-1,
            )
        ]
    ),
    json.dumps(
        [
            make_comment_node("n4", make_comment_node("hidden"), kind="more"),
            None,
            5,
            [make_comment_node("wrapped")],
            {"id": "no kind"},
        ]
    ),
    json.dumps(
        [
            make_comment_node("n5", replies=""),
            make_comment_node("n6", replies=make_comment_node("not listed")),
            make_comment_node("n7", replies=None),
        ]
    ),
    json.dumps(make_comment_node("no array")),
    json.dumps([make_comment_node("n8"), make_comment_node("cut off")])[:-5],
    json.dumps([make_comment_node("n9")]) + "]",
    "",
    None,
]


def generate_edge_case_tables(seed=7):
    """Generate edge-case input tables. Posts and comments share ids, and any field can change between snapshots."""
    rng = random.Random(seed)
    ids = [f"x{i}" for i in range(120)]
    created_utc_by_id = {
        id: JAN_2
        + rng.randrange(58) * DAY
        + rng.choice([0, -0.25, 1800, 3600.125, 21600])
        for id in ids
    }

    def generate_text():
        return rng.choice(
            [
                None,
                "",
                *[
                    "".join(
                        rng.choice(_TEXT_FRAGMENTS) + rng.choice(_SEPARATORS)
                        for _ in range(8)
                    )
                ]
                * 3,
            ]
        )

    def generate_snapshot(id):
        created_utc = created_utc_by_id[id] + rng.choice([0] * 9 + [3 * DAY])
        fetched_at = utc_datetime(
            created_utc + rng.choice([-DAY, 0, 60, DAY, 7 * DAY, 30 * DAY])
        )
        attributes = {"author": rng.choice(_AUTHORS), "score": rng.choice(_SCORES)}
        return {**attributes, "created_utc": created_utc, "fetched_at": fetched_at}

    posts, comments = [], []
    for seq in range(150):
        id, listing = rng.choice(ids[:30]), rng.choice(
            ["stocks", "wallstreetbets", "investing", "Stocks"]
        )
        fields = {
            "selftext": generate_text(),
            "listing": listing,
            "num_comments": rng.choice(_SCORES),
            **generate_snapshot(id),
        }
        posts.append(
            make_post(rng.randrange(1, 6), seq * 5000, id, generate_text(), **fields)
        )
    for seq in range(300):
        id, parent_id = rng.choice(ids), rng.choice(
            ["t1_", "t1_", "t1_", "t3_", "t2_"]
        ) + rng.choice([*ids, "gone"])
        fields = {
            "parent_id": parent_id,
            **generate_snapshot(id),
            **rng.choice([{}] * 8 + [{"kind": "more"}, {"created_utc": None}]),
        }
        comments.append(
            make_comment(
                rng.randrange(1, 7),
                seq * 5000,
                id,
                generate_text(),
                rng.choice(ids[:35]),
                **fields,
            )
        )

    symbols = [
        f"W{first}{second}" for first in "ABCD" for second in string.ascii_uppercase
    ]
    symbol_lists = [
        symbols[:90],
        symbols[40:],
        symbols[30:70],
        symbols[30:70],
        symbols[:2],
        symbols[88:92],
    ]
    posts += [
        make_post(8, seq, f"screen{seq}", " ".join(symbol_list), score=3)
        for seq, symbol_list in enumerate(symbol_lists)
    ]
    posts += [
        make_post(9, 1, "ancient", "OLD", created_utc=_YEAR_2000),
        make_post(9, 2, "future", "NEW", created_utc=_END_OF_2099),
    ]
    posts.append(
        make_post(9, 3, "long", "not very good! " * 3000 + "but LAST is great", score=1)
    )
    parent_ids = {
        "self": "t1_self",
        "loop1": "t1_loop2",
        "loop2": "t1_loop1",
        "tail": "t1_loop1",
        "deep0": "t3_long",
    }
    parent_ids |= {f"deep{depth}": f"t1_deep{depth - 1}" for depth in range(1, 140)}
    for seq, (id, parent_id) in enumerate(parent_ids.items()):
        comments.append(
            make_comment(9, seq, id, "agreed", "long", parent_id=parent_id, score=seq)
        )

    def generate_scores(item_ids):
        predictions = [
            (),
            (),
            ("neutral", 0.5, 0.0),
            ("negative", 0.75, -0.75),
            ("odd", None, 0.0),
            ("positive", 0.5, None),
        ]
        compound_scores = [0.0, -0.0, 0.05, -0.05, 1.0, -0.5, 0.3]
        return [
            score(id, rng.choice(compound_scores), *rng.choice(predictions))
            for id in item_ids
            if rng.random() < 0.85
        ]

    return {
        "raw_posts": posts + rng.sample(posts, 30),
        "raw_comments": comments + rng.sample(comments, 60),
        "post_scores": generate_scores([*ids, "ancient", "future"]),
        "comment_scores": generate_scores([*ids, *parent_ids]),
        "archive_lines": [
            {"line_id": -i, "line": line} for i, line in enumerate(ARCHIVE_LINES)
        ],
        "raw_threads": [
            {"batch_id": 1, "post_id": "long", "replies": replies}
            for replies in THREADS * 2
        ],
        "stop_symbols": [
            {"symbol": symbol} for symbol in ("QQB", "QQB", " QQA", "qqc", None)
        ],
    }
