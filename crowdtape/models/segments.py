"""Commenter segmentation using k-means on activity, votes and sentiment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log, log1p, stddev_pop

from crowdtape.functions.sentiment import TOLERANCE
from crowdtape.storage.scratch import Checkpoint

MAX_ITERATIONS = 5000


def assign_clusters(
    points: DataFrame, k: int, output_col: str, seed: int = 1, **options: str
) -> DataFrame:
    """Replace `features` with the k-means cluster ID. Raise RuntimeError if k-means does not converge."""
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=5e-3,
        predictionCol=output_col,
        **options,
    ).fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"k-means did not converge in {MAX_ITERATIONS} steps")
    return model.transform(points).drop("features")


def segment_authors(
    scored_comments: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `comments`, `mean_weight`, `mean_s` and a zero-based `segment` for each non-null author."""
    features = {
        "activity": log("comments"),
        "votes": log1p("mean_weight"),
        "tone": col("mean_s"),
    }
    authors = Checkpoint(
        scored_comments.dropna(subset="author")
        .groupBy("author")
        .agg(
            count("*").alias("comments"),
            avg("weight").alias("mean_weight"),
            avg("s").alias("mean_s"),
        ),
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{f"{name}_spread": stddev_pop(feature) for name, feature in features.items()},
    )
    stats = authors.measures
    varying_features = [
        name for name in features if (stats[f"{name}_spread"] or 0.0) > TOLERANCE
    ]
    if not varying_features:
        return authors.rows.withColumn("segment", lit(0))
    standardized = [
        (features[name] - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name in varying_features
    ]
    points = authors.rows.withColumn("features", array_to_vector(array(*standardized)))
    return assign_clusters(points, num_segments, "segment", seed)
