"""Column expressions for extracting tickers and words from forum text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# A Unicode letter, number or underscore. U+10000 is already a letter, but is listed explicitly because Java
# lookbehinds use whole code points only when the pattern contains a character above U+FFFF.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"

WHITE_SPACE = r"\p{IsWhite_Space}"
LETTERS_PATTERN = "[A-Za-z]+"


def _short_word_pattern(letters: str, other_case: str) -> str:
    """Build a regex that matches a whole word of one to five characters from the class `letters`.

    The cheap checks on the first letter and for a case change run before the costlier Unicode lookarounds.
    """
    return f"{letters}(?!{other_case})(?<!{WORD_CHARACTER}{letters}){letters}{{0,4}}+(?!{WORD_CHARACTER})"


TICKER_PATTERN = _short_word_pattern("[A-Z]", "[a-z]")


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches of `pattern` in order. Null text yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(pattern), group)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def post_text(
    title: Column | str = "title", selftext: Column | str = "selftext"
) -> Column:
    """Concatenate a post's title and body with a space. The separator is kept even if either part is null."""
    return concat(or_empty(title), lit(" "), or_empty(selftext))


def tickers_in(text: Column | str) -> Column:
    """Extract distinct tickers: one to five uppercase letters A-Z with no adjacent letter, number or underscore.

    `$ZQX` gives ZQX and `ZQX.B` gives ZQX and B, while `zqx`, `ZQX2` and `Ré` give nothing.
    """
    return array_distinct(extract_matches(text, TICKER_PATTERN))


def cashtags_in(text: Column | str) -> Column:
    """Extract distinct cashtags (tickers prefixed with `$`), including the prefix."""
    return array_distinct(extract_matches(text, r"\$" + TICKER_PATTERN))


def lower_case_lookalikes_in(text: Column | str) -> Column:
    """Extract distinct lowercase words that would match the ticker pattern in uppercase."""
    return array_distinct(extract_matches(text, _short_word_pattern("[a-z]", "[A-Z]")))


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercased words of consecutive ASCII letters, preserving order."""
    return transform(extract_matches(text, LETTERS_PATTERN), lower)
