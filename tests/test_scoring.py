"""Test lexicon scoring, the classifiers and the scoring job. Test texts and word lists are synthetic."""

import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from crowdtape.jobs import refresh
from crowdtape.jobs.daily import read_daily
from crowdtape.jobs.ingest import ingest
from crowdtape.jobs.scoring import import_scores, score_items
from crowdtape.operators.classifier import LinearClassifier, Scorer
from crowdtape.operators.lexicon import compute_lexicon_scores
from crowdtape.operators.pretrained import PretrainedClassifier
from crowdtape.storage import tables
from tests import scenario
from tests.odd_rows import LEXICON
from tests.support import (
    DAY,
    JAN_2,
    assert_rows_equal,
    utc_datetime,
    make_input_df,
    score,
    collect_tuples,
)

CLOCK = utc_datetime(JAN_2 + 14 * DAY)


@pytest.fixture
def scorer(spark):
    return Scorer(make_input_df(spark, "lexicon_words", LEXICON))


@pytest.fixture
def landed(spark):
    return make_input_df(spark, "raw_posts", scenario.ALL_POSTS), make_input_df(
        spark, "raw_comments", scenario.ALL_COMMENTS
    )


def make_numbered_texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, text string")


def test_lexicon_scores_match_reference_examples(spark, scorer):
    cases = {
        "is good": (0.75, 0.0, 0.25, 0.4588),
        "is bad": (0.0, 0.778, 0.222, -0.5423),
        "is not good": (0.0, 0.554, 0.446, -0.357),
        "is very good!": (0.642, 0.0, 0.358, 0.5551),
        "was great but now a loss": (0.286, 0.371, 0.343, -0.1901),
        "is GREAT today": (0.703, 0.0, 0.297, 0.694),
        "is flat!!": (0.0, 0.0, 1.0, 0.0),
        "a ! ?": (0.0, 0.0, 0.0, 0.0),
        None: (0.0, 0.0, 0.0, 0.0),
    }
    actual = collect_tuples(
        compute_lexicon_scores(
            make_numbered_texts_df(spark, cases), scorer.lexicon, ["number"]
        )
    )
    assert_rows_equal(
        actual,
        [(i, *values) for i, values in enumerate(cases.values())],
        tolerance=6e-4,
    )


def test_lexicon_rules_apply_published_valence_adjustments(spark, scorer):
    valence_sums = {
        "GOOD STUFF": 2,
        "(GOOD) stuff": 2.733,
        "very aa bb bad": -2.5 - 0.293 * 0.9,
        "very aa bb cc bad": -2.5,
        "not a a a a good": -1.48,
        "not .. .. .. good": 2,
        "barely not good": -1.48 + 0.293 * 0.95,
        "good BUT, bad but great": 1 - 3.75 + 4.5,
        "good? really": 2,
        "good???": 2.54,
        "bad???? !!!!!!": -2.5 - 0.96 - 4 * 0.292,
        "great loss loss!": 0,
        "so " * 20_000 + "good": 2,
    }
    actual = collect_tuples(
        compute_lexicon_scores(
            make_numbered_texts_df(spark, valence_sums), scorer.lexicon, ["number"]
        ),
        "number",
        "lex_compound",
    )
    assert_rows_equal(
        actual,
        [(i, x / math.sqrt(x * x + 15)) for i, x in enumerate(valence_sums.values())],
    )


def test_linear_classifier_sums_token_weights_up_to_token_limit(spark):
    weights = [
        ("[bias]", "neutral", 1.0),
        ("up", "Positive", 1.0),
        ("crash", "NEGATIVE", 900.0),
    ]
    classifier = LinearClassifier(
        spark.createDataFrame(weights, "token string, label string, weight double")
    )
    texts = [None, "UP2up", "up", "x " * 255 + "crash", "x " * 256 + "crash"]
    e = math.e
    assert_rows_equal(
        collect_tuples(
            classifier.classify(make_numbered_texts_df(spark, texts), ["number"])
        ),
        [
            (0, "neutral", e / (e + 2), 0.0),
            (1, "positive", e**2 / (e**2 + e + 1), e**2 / (e**2 + e + 1)),
            (2, "positive", e / (2 * e + 1), e / (2 * e + 1)),
            (3, "negative", 1.0, -1.0),
            (4, "neutral", e / (e + 2), 0.0),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_pretrained_classifier_aligns_predictions_with_rows_in_bounded_batches(
    spark, partitions
):
    class CaretCountModel:
        labels = ("Negative", "Positive")

        def logits(self, texts):
            assert len(texts) <= 4
            return np.array([[2.5, text.count("^")] for text in texts])

    caret_counts = [7, 0, 3, 9, 1, 4, 2, 8, 5, 6]
    texts = make_numbered_texts_df(
        spark, ["^" * count or None for count in caret_counts]
    ).repartition(partitions)
    predictions = PretrainedClassifier(spark, CaretCountModel(), batch_size=4).classify(
        texts, ["number"]
    )
    expected = [
        math.copysign(1 / (1 + math.exp(-abs(count - 2.5))), count - 2.5)
        for count in caret_counts
    ]
    assert_rows_equal(
        collect_tuples(predictions, "number", "model_signed"), enumerate(expected)
    )


def test_new_mode_adds_missing_scores_and_rescore_overwrites_recent_rows(
    spark, warehouse, landed, scorer
):
    def get_newly_scored_ids(table):
        return [
            id
            for id, scored_at in collect_tuples(
                warehouse.read(table), table.key[0], "scored_at"
            )
            if scored_at == CLOCK
        ]

    ingest(warehouse, *landed)
    existing_post_scores = make_input_df(
        spark, "post_scores", [score("p1", 0.5), score("p3", 0.9), score("orphan", 0.1)]
    )
    import_scores(
        warehouse,
        existing_post_scores,
        make_input_df(spark, "comment_scores", scenario.COMMENT_SCORES),
    )

    assert score_items(warehouse, "post", scorer, CLOCK, "rescore") == {
        "post_scores": 2
    }
    assert get_newly_scored_ids(tables.POST_SCORES) == ["p3", "p4"]
    assert score_items(
        warehouse, "comment", scorer, CLOCK, "rescore", timedelta(days=14)
    ) == {"comment_scores": 2}
    labels = collect_tuples(
        warehouse.read(tables.COMMENT_SCORES), "comment_id", "model_label"
    )
    assert labels == [("c1", "negative"), ("c3", None), ("c4", None)]

    assert score_items(warehouse, "post", scorer, CLOCK) == {"post_scores": 1}
    assert get_newly_scored_ids(tables.POST_SCORES) == ["p2", "p3", "p4"]
    assert warehouse.read(tables.POST_SCORES).count() == 5

    files_before = set(Path(warehouse.root.path).rglob("*"))
    assert score_items(warehouse, "post", scorer, CLOCK) == {"post_scores": 0}
    assert set(Path(warehouse.root.path).rglob("*")) == files_before


@pytest.mark.parametrize("kind, mode", [("posts", "new"), ("post", "all")])
def test_unknown_kinds_and_modes_are_rejected(warehouse, scorer, kind, mode):
    with pytest.raises(ValueError):
        score_items(warehouse, kind, scorer, CLOCK, mode)


def test_interrupted_refresh_resumes_without_rescoring(warehouse, landed, scorer):
    class FailingCommentScorer(Scorer):
        def score(self, texts, keys):
            if "comment_id" in keys:
                raise TimeoutError
            return super().score(texts, keys)

    with pytest.raises(TimeoutError):
        refresh.full_refresh(
            warehouse, *landed, FailingCommentScorer(scorer.lexicon), CLOCK
        )
    assert read_daily(warehouse).isEmpty()

    assert refresh.full_refresh(warehouse, *landed, scorer, CLOCK) == {
        "post_scores": 0,
        "comment_scores": 4,
    }
    expected = [
        (ticker, day, count, weight)
        for ticker, day, _, count, weight in scenario.EXPECTED_DAILY_AFTER_BATCH[2]
    ]
    assert_rows_equal(collect_tuples(read_daily(warehouse).drop("sentiment")), expected)
