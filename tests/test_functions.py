"""Tests for column expressions."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from crowdtape.functions import fields, sentiment, symbols, text, times
from tests.support import utc_datetime, collect_dicts


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(col("value")).alias("result")))
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_tickers_are_short_uppercase_tokens_between_word_boundaries(spark):
    cases = {
        "$AAPL and AAPL, not aapl": ["AAPL"],
        "BRK.B vs S&P in the U.S.": ["BRK", "B", "S", "P", "U"],
        "I'm long TSLA's calls": ["I", "TSLA"],
        "GOOGLE AMD2 X_Y 3M": [],
        "Ré Aß ÉTÉ F²": [],
        "GME\N{ROCKET}AMC": ["GME", "AMC"],
        "\N{MATHEMATICAL BOLD CAPITAL A}GME GME\N{MATHEMATICAL BOLD CAPITAL A}": [],
        "RE\N{COMBINING ACUTE ACCENT}SUME": ["RE", "SUME"],
        "": [],
        None: [],
    }
    assert_maps(spark, text.tickers_in, cases)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ABZABZab1_ $.\né²́\U0001d400\U0001f680", max_size=14),
        min_size=60,
        max_size=100,
    )
)
def test_tickers_follow_unicode_word_boundaries(spark, texts):
    def reference_tickers(value):
        return list(
            dict.fromkeys(
                word
                for word in re.findall(r"\w+", value)
                if re.fullmatch("[A-Z]{1,5}", word)
            )
        )

    assert evaluate(spark, text.tickers_in, texts) == [
        reference_tickers(value) for value in texts
    ]


def test_extracts_cashtags_and_lowercase_ticker_candidates(spark):
    assert_maps(
        spark, text.cashtags_in, {"a$AB $CD $$CD $ EF $GH2 $ij": ["$AB", "$CD"]}
    )
    assert_maps(
        spark,
        text.lower_case_lookalikes_in,
        {"ab Ab aB abcdef né ab $cd": ["ab", "cd"]},
    )


def test_post_text_keeps_separator_when_title_or_body_is_null(spark):
    assert_maps(
        spark, lambda title: text.post_text(title, lit(None)), {"up": "up ", None: " "}
    )


def test_missing_authors_default_to_deleted_username(spark):
    cases = {
        "ann": "u_ann",
        " Ann": "u_ Ann",
        "deleted": "u_deleted",
        "": "u_deleted",
        None: "u_deleted",
    }
    assert_maps(spark, fields.username, cases)


def test_downvoted_items_have_zero_weight(spark):
    assert_maps(spark, fields.vote_weight, {7: 7, 0: 0, -3: 0, None: 0}, "long")


def test_from_epoch_preserves_fractional_seconds(spark):
    seconds = [1704153599.5, 1704153600.000001, 1073741824.000003, 4102444799.123]
    assert evaluate(spark, times.from_epoch, seconds, "double") == [
        utc_datetime(value) for value in seconds
    ]


def test_utc_date_ignores_session_timezone(spark):
    cases = {1704153599.5: date(2024, 1, 1), 1704153600.0: date(2024, 1, 2)}
    assert_maps(
        spark,
        lambda seconds: times.utc_date(times.from_epoch(seconds)),
        cases,
        "double",
    )


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal(datetime(2024, 1, 1))


def test_model_columns_return_lowercase_label_and_signed_score(spark):
    def concat_model_columns(label):
        return concat_ws(" ", *sentiment.model_columns(label, lit(0.75)))

    cases = {
        "Positive": "positive 0.75 0.75",
        "NEGATIVE": "negative 0.75 -0.75",
        "Other": "other 0.75 0.0",
    }
    assert_maps(spark, concat_model_columns, cases)


def test_root_symbols_are_trimmed_once_and_truncated_at_first_separator(spark):
    cases = {
        "\t msft\xa0": "MSFT",
        "BRK.B": "BRK",
        "a/b-c": "A",
        "AB .C": "AB ",
        "maß": "MASS",
        ".W": "",
        None: "",
    }
    assert_maps(spark, symbols.root_symbol, cases)
    assert_maps(
        spark,
        symbols.has_symbol_shape,
        {"ÖLW": True, "AB\n": False, "TOOBIG": False, "A$": False, "": False},
    )


def test_ticker_ids_round_trip(spark):
    tickers = ["A", "AA", "Z", "NAN", "ZZZZZ"]
    assert (
        evaluate(
            spark,
            lambda ticker: symbols.ticker_from_id(symbols.ticker_id(ticker)),
            tickers,
        )
        == tickers
    )
