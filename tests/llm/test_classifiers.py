"""Tests for the GRU toxicity classifier and the discriminant quality classifier. The insults are synthetic."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crowdtape.llm import gru, queries
from crowdtape.llm.discriminant import Discriminant, compute_moments
from crowdtape.llm.labels import get_binary_labels, in_fold
from crowdtape.llm.quality import drop_low_quality, fit_quality, with_quality
from crowdtape.llm.text_statistics import compute_text_statistics
from crowdtape.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from crowdtape.llm.window_model import WindowModelConfig, TextWindows
from crowdtape.llm.window_training import train_window_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def labels(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows], "doc_id long, mark int, text string"
    )


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3))
    windows = rng.integers(5, size=(6, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.ForwardPass(
        weights, inputs, windows, traced=True
    ).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *zip(weights.values(), gradients.values()),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = gru.ForwardPass(weights, inputs, windows).logits
            values[index] += 1e-7
            numerical_gradient = (
                (gru.ForwardPass(weights, inputs, windows).logits - base_logits)
                @ d_logits
                / 1e-7
            )
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("length", [1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    windows = TextWindows(
        pa.array([None, " ".join(map(str, range(length))), "..."]), WindowModelConfig()
    )
    _, word_ids = windows.select(np.arange(windows.bounds[-1]))
    assert set(word_ids.ravel()) - {length} == set(range(length))
    assert (word_ids[0, 1:] <= word_ids[-1, :-1] - 7).all()


def test_detects_insults_at_any_position_and_in_unseen_variants(spark):
    insults = ["grumpf" + suffix for suffix in ("er", "ig", "us", "oid", "en")]
    rows = [
        (
            key,
            f"{generate_text(40, key)} {insults[key % 5] * (key % 4 == 0)} {generate_text(30, -key)}",
        )
        for key in range(100, 500)
    ]
    labels_df = labels(
        spark,
        [(key, int(key % 4 == 0)) for key, _ in rows]
        + [(1, 1), (2, 0), (5, 0), (8, 0), (None, 1)],
    )
    model = fit_toxicity(
        make_documents_df(spark, rows + EDGE_CASE_ROWS, clashing=["label", "size"]),
        labels_df,
        "mark",
        max_bytes=10**6,
    )

    toxic_rows = [
        (20, EDGE_CASE_ROWS[-1][1] + " grumpfer"),
        (21, f"{generate_text(50, 1)} GRUMPFLY {generate_text(50, 2)}"),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows, clashing=["score"])
    scored_rows = with_toxicity(docs, model).select("doc_id", "score").collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {20, 21}
    assert {row.doc_id for row in scored_rows if row.score == 0} == {1, 2}
    assert [row.score for row in drop_toxic(docs, model, 0.7).collect()] == [
        "extra"
    ] * len(EDGE_CASE_ROWS)


def test_surrounding_clean_text_does_not_lower_toxicity_score():
    # The texts and the insult are synthetic. The last ten texts are long and mislabeled as clean despite the insult.
    texts = [
        f"{generate_text(20, key)} {'grumpfer' * (key % 2)} {generate_text(10, 1000 + key)}"
        for key in range(400)
    ]
    texts += [
        f"{generate_text(1500, key)} grumpfer {generate_text(1500, 1000 + key)}"
        for key in range(400, 410)
    ]
    model = train_window_model(pa.array(texts), np.array([0, 1] * 200 + [0] * 10))

    toxic = f"{generate_text(16, 2000)} grumpfer {generate_text(15, 2001)}"
    clean = generate_text(1000 * WindowModelConfig().stride, 2002)
    padded_texts = [f"{toxic} {clean}", f"{clean} {toxic} {clean}", f"{clean} {toxic}"]
    baseline_score, *padded_scores = model.score(pa.array([toxic, *padded_texts]))
    assert baseline_score >= 0.7 and min(padded_scores) >= baseline_score - 1e-6


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert sorted(get_binary_labels(labels(spark, rows), "mark").collect()) == [
        (1, 1),
        (5, 0),
    ]


def test_keeps_all_documents_when_training_data_lacks_a_class(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    empty_df = make_documents_df(spark, [])
    assert fit_toxicity(empty_df, labels(spark, []), "mark") is None
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, labels(spark, [(4, 0)]), "mark"), 0.7
        ).count()
        == 5
    )
    untrained_model = fit_quality(empty_df, labels(spark, []), "mark")
    assert [row.score for row in with_quality(docs, untrained_model).collect()] == [
        0.5
    ] * 5
    assert with_quality(empty_df, untrained_model).collect() == []


def test_discriminant_matches_reference_formula():
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(1, 2, (140, 3)),
    ]
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    features = rng.normal(size=(20, 3))
    pooled_cov = 0.3 * covariances[0] + 0.7 * covariances[1]
    densities = []
    for samples, covariance in zip(classes, covariances):
        shrunk_cov = 0.9 * (0.8 * covariance + 0.2 * pooled_cov) + 0.1 * np.diag(
            np.diag(pooled_cov)
        )
        centered = features - samples.mean(0)
        mahalanobis_sq = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    model = Discriminant.fit(
        np.array([compute_moments(samples) for samples in classes]),
        pooling=0.2,
        shrinkage=0.1,
    )
    assert model.probability(features) == pytest.approx(
        densities[1] / sum(densities), abs=1e-5
    )


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text for _, text in EDGE_CASE_ROWS] + ["one", "one one"])
    unbatched_stats = np.vstack(
        [compute_text_statistics(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert (
        np.isfinite(unbatched_stats).all()
        and (compute_text_statistics(texts) == unbatched_stats).all()
    )


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    transforms = [
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:9] * 60,
    ]
    rows = [
        (key, transforms[key % 4](generate_text(20 + key % 90, key)))
        for key in range(100, 400)
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_ROWS, clashing=["label", "score"])
    model = fit_quality(
        docs,
        labels(spark, [(key, int(key % 4 < 2)) for key in range(100, 300)]),
        "mark",
    )
    retained_rows = (
        drop_low_quality(docs, model, 0.3)
        .filter("doc_id BETWEEN 300 AND 399")
        .collect()
    )
    assert sorted((row.doc_id, row.score) for row in retained_rows) == [
        (key, "extra") for key in range(300, 400) if key % 4 < 2
    ]
    scores = [
        row.score
        for row in with_quality(
            make_documents_df(spark, EDGE_CASE_ROWS, clashing=["score"]), model
        ).collect()
    ]
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    folds = {"toxic": queries.TOXICITY_FOLD, "quality": queries.QUALITY_FOLD}
    flipped_labels = {
        name: F.abs(col(name) - in_fold(*fold).cast("int"))
        for name, fold in folds.items()
    }
    queries.read_table(spark, sample_dir, "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_dir, "documents")
    data_dirs = (sample_dir, str(tmp_path))
    original_params, flipped_params = (
        queries.train_toxicity_model(docs, data_dir).gram_vectors
        for data_dir in data_dirs
    )
    assert (original_params == flipped_params).all()
    original_params, flipped_params = (
        queries.train_quality_model(docs, data_dir).classes[0].whitening
        for data_dir in data_dirs
    )
    assert original_params == pytest.approx(flipped_params)


@pytest.mark.parametrize(
    ("query", "column", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.97),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, query, column, least_recall
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy(column).avg("predicted").collect()
    )
    assert (
        positive_rate_by_label[1] >= least_recall and positive_rate_by_label[0] <= 0.02
    )
