"""Tests for main text extraction by diffing pages. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crowdtape.llm import queries
from crowdtape.llm.alignment import find_lcs_indices
from crowdtape.llm.html_lines import extract_text_lines
from crowdtape.llm.main_text import extract_main_text
from tests.llm.corpus import generate_text

LINES = st.lists(st.integers(0, 2), max_size=70)


@given(LINES, LINES, st.sampled_from([1, 50, 10**6]))
def test_alignment_is_a_longest_common_subsequence(left, right, max_cells):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths = lengths.copy()
        for j, right_line in enumerate(right):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if left_line == right_line
                else max(prev_lengths[j + 1], lengths[j])
            )
    indices = find_lcs_indices(left, right, max_cells)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<p>A &amp; <b>b</b>old\n &#8364;5 &lt;p&gt;<P>1 < 2<br>next",
            ["A & bold €5 <p>", "1 < 2", "next"],
        ),
        (
            '<title>T</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<a title="a > b" href=x>link</a> text<div class="cookie-notice"><div>no</div>no</div>',
            ["link text"],
        ),
        (
            "<nav><ul><li>a<li><b>b</nav></div>body<form><p>no</form><footer>no",
            ["body"],
        ),
        (
            "<header>Site</header>out<article><header><h1>Title</h1>by me</header><p>in</article>",
            ["Title", "in"],
        ),
        (
            '<main class="sidebar"><div class="has-sidebar">in</div><div id="comments"><article>no',
            ["in"],
        ),
        ('<p hidden>no</p><p style="display: none">no</p><p>cut <a href="/o', ["cut"]),
        ("<div><a>Home</a> | <a>News</a></div><h1><a>Title</a></h1>", ["Title"]),
        ("a&#" + "9" * 5000 + ";b", ["a\ufffdb"]),
        (
            'no<h1>Title</h1><div class="entry-content"><p>The whole story</div>no',
            ["Title", "The whole story"],
        ),
        (
            '<p class="text">Short</p><p>The rest of the story',
            ["Short", "The rest of the story"],
        ),
        ("<form>no<main><p><a>A source</a></p></main></form>", ["A source"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_text_lines_from_html(source, lines):
    assert [line for line, _ in extract_text_lines(source)] == lines


def make_non_semantic_page(section, paragraphs):
    """Build a page whose markup does not distinguish boilerplate from content."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Welcome</div><div>All about {section}</div>{body}<div>More on {section}</div>"


def make_pages_df(spark, rows):
    schema = "page_id long, url string, html string, text string"
    return spark.createDataFrame([(*row[:3], "extra") for row in rows], schema)


def test_removes_section_boilerplate_across_partitions_and_edge_case_pages(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rows = []
    for i in range(60):
        section = f"topic{chr(65 + i // 2)}"
        paragraphs = [
            generate_text(12, 10**5 * i + j) for j in range(20_000 if i == 7 else 2)
        ]
        page = make_non_semantic_page(section, paragraphs)
        rows.append(
            (i, f"http://big.example/{section}/{i}", page, "\n".join(paragraphs))
        )
    quote_template = (
        "<article><p>A famous quote.</p><div>Print this</div><p>{}</p></article>"
    )
    for page_id, body in [(70, generate_text(9, 70)), (71, generate_text(9, 71))]:
        rows.append(
            (
                page_id,
                f"http://quotes.example/{page_id}",
                quote_template.format(body),
                f"A famous quote.\n{body}",
            )
        )
    rows += [
        *[(80, "http://copies.example/a", "<div>Same</div>", "Same")] * 2,
        *[(81, "http://big.example/topicA/0", *rows[0][2:])] * 3,
        (None, "http://alone.example", "<div>Welcome</div>", "Welcome"),
        *(
            (page_id, None, f"<div>Welcome</div>{page_id}", f"Welcome\n{page_id}")
            for page_id in (90, 91)
        ),
        (92, "http://big.example/topicB/2a", None, ""),
        (93, "", "", ""),
    ]
    actual = extract_main_text(make_pages_df(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_removes_boilerplate_when_adjacent_pages_are_near_duplicates(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = []

    def add_page(url, paragraphs, template_words=30, removed_lines=1):
        lines = [generate_text(template_words, 1), *paragraphs]
        source = "".join(f"<div>{line}</div>" for line in lines)
        rows.append(
            (len(rows), f"http://{url}", source, "\n".join(lines[removed_lines:]))
        )

    for i in range(40):
        add_page(
            f"runs.example/{i:02}", [generate_text(150, 2 + i // 25), f"Visit {i}"]
        )
    for i in range(3):
        add_page(
            f"copies.example/{i}",
            [generate_text(150, 2), f"Visit {i}"],
            removed_lines=0,
        )
    for i, word_count in enumerate([5, 5, 5, 200, 5, 200, 5]):
        add_page(
            f"short.example/{i}",
            [generate_text(word_count, 10 + i)],
            template_words=300,
        )
    # Each page contains all of the previous one, so the first must skip ten runs to find a page to diff against.
    for i in range(11):
        parts = [generate_text(int(100 * 1.3**j), 20 + j) for j in range(i + 1)]
        add_page(f"growing.example/{i:02}", parts, removed_lines=i + 1)
    add_page("growing.example/other", [generate_text(100, 40)])

    actual = {
        row.page_id: row.text
        for row in extract_main_text(make_pages_df(spark, rows)).collect()
    }
    mismatched_urls = [url for page_id, url, _, text in rows if actual[page_id] != text]
    assert len(actual) == len(rows) and len(mismatched_urls) == 0


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.main_texts(spark, sample_dir).collect()) == sorted(expected)
