"""Topic modelling and nearest-neighbour search for tickers, based on their context words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from crowdtape.models.contexts import compute_context_word_stats
from crowdtape.models.segments import assign_clusters
from crowdtape.operators.joins import skew_safe_join
from crowdtape.operators.ordered import top_n
from crowdtape.operators.tiles import RANKING_DECIMALS, top_n_indices
from crowdtape.session import register_pickle_by_value
from crowdtape.storage.scratch import Checkpoint, materialize

register_pickle_by_value(__name__)

# Number of feature hashing buckets, which bounds the vector size regardless of vocabulary size.
TOPIC_HASH_BUCKETS = 2**10
# Weight of the global topic mixture in each ticker's mixture, relative to one occurrence of an informative word.
TOPIC_PRIOR = 0.01
# Mean entries per block and words per matrix multiplication. Both bound task memory without affecting results.
BLOCK_ENTRIES, WORDS_AT_ONCE = 2**19, 2**12


def _build_hashed_vectors(words: DataFrame, num_buckets: int) -> DataFrame:
    """Return each ticker's sparse unit vector (`slots`, `values`) and its original L2 norm (`length`)."""
    bucket = pmod(xxhash64("word"), lit(num_buckets)).cast("int").alias("slots")
    entries = sort_array(collect_list(struct("slots", "weight"))).alias("entries")
    bucket_weights = words.groupBy("ticker", bucket).agg(
        F.sum("weight").alias("weight")
    )
    vectors = bucket_weights.groupBy("ticker").agg(
        entries, sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    values = transform("entries.weight", lambda weight: weight / col("length")).alias(
        "values"
    )
    return vectors.select("ticker", "entries.slots", values, "length")


def _assign_primary_topics(words: DataFrame, topics: int) -> DataFrame:
    """Assign each ticker a `topic` with k-means, weighted by vector norm so that tickers with more data count more."""
    sparse = _build_hashed_vectors(words, TOPIC_HASH_BUCKETS).withColumn(
        "entries", map_from_arrays("slots", "values")
    )
    bucket_ids = sequence(lit(0), lit(TOPIC_HASH_BUCKETS - 1))
    dense = transform(
        bucket_ids, lambda bucket: coalesce(try_element_at("entries", bucket), lit(0.0))
    )
    points = materialize(
        sparse.select("ticker", "length", dense.alias("features")).sortWithinPartitions(
            "ticker"
        )
    )
    clustered = assign_clusters(
        points.withColumn("features", array_to_vector("features")),
        topics,
        "topic",
        weightCol="length",
    )
    return clustered.select("ticker", "topic")


def compute_topic_mixtures(
    items: DataFrame, topics: int = 24, top_words: int = 10
) -> DataFrame:
    """Return one row per ticker and `topic`, with the topic's `share` of the ticker's mixture and its `top_words`.

    Each ticker is a document of excess context word counts, square-root scaled so that the most mentioned tickers
    do not each form their own topic. Topics are clusters of these documents. Each word is distributed across topics
    by its weight in each, and a ticker's mixture is the sum over its words. Tickers without context words fall back
    to the global mixture.
    """
    tickers, words = compute_context_word_stats(items, 10)
    if words.isEmpty():
        empty_words = array().cast("array<string>")
        return tickers.withColumns(
            {"topic": lit(0), "share": lit(1.0), "top_words": empty_words}
        )
    weight = col("weight")
    excess = greatest(col("uses") - col("expected"), lit(0.01))
    words = words.select(
        "ticker", "word", (sqrt(excess) * col("importance")).alias("weight")
    )

    words_with_topic = skew_safe_join(
        words, _assign_primary_topics(words, topics), "ticker"
    )
    word_topics = words_with_topic.groupBy("word", "topic").agg(
        F.sum(weight).alias("mass")
    )
    word_topics = materialize(
        word_topics.withColumn(
            "part", col("mass") / F.sum("mass").over(Window.partitionBy("word"))
        )
    )
    topic_masses = dict(word_topics.groupBy("topic").sum("mass").collect())
    priors = [
        TOPIC_PRIOR * mass / sum(topic_masses.values())
        for mass in topic_masses.values()
    ]
    prior_by_topic = map_from_arrays(lit(list(topic_masses)), lit(priors))
    mixtures = (
        words.join(word_topics, "word")
        .select("ticker", "topic", (weight * col("part")).alias("weight"))
        .union(tickers.select("ticker", explode(prior_by_topic)))
        .groupBy("ticker", "topic")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("share", weight / F.sum(weight).over(Window.partitionBy("ticker")))
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"].alias(
        "top_words"
    )
    topic_keywords = (
        top_n(word_topics, ["topic"], [desc("mass"), "word"], top_words)
        .groupBy("topic")
        .agg(ranked_words)
    )
    return mixtures.join(broadcast(topic_keywords), "topic").select(
        "ticker", "topic", "share", "top_words"
    )


def build_peer_buckets(words: DataFrame, num_probes: int, block_size: int) -> DataFrame:
    """Bucket each ticker by its `num_probes` highest-weighted shared words, splitting large buckets by `part`.

    Comparing within buckets takes linear time but can miss peers, so `find_nearest_by_context` does not use them.
    """
    ticker_counts = (
        words.groupBy("word")
        .agg(count("*").alias("tickers"))
        .filter(col("tickers") > 1)
    )
    shared_words = skew_safe_join(words, ticker_counts, "word", "left_semi")
    probe_words = materialize(
        top_n(shared_words, ["ticker"], [desc("weight"), "word"], num_probes).select(
            "ticker", "word"
        )
    )
    part_counts = probe_words.groupBy("word").agg(
        ceil(count("*") / block_size).alias("parts")
    )
    # Always add each word's two highest-weighted tickers to avoid single-ticker buckets.
    top_tickers = top_n(shared_words, ["word"], [desc("weight"), "ticker"], 2).select(
        "ticker", "word"
    )
    members = skew_safe_join(
        probe_words.union(top_tickers).distinct(), part_counts, "word"
    )
    return members.select(
        "ticker", "word", pmod(xxhash64("ticker", "word"), col("parts")).alias("part")
    )


def _build_vector_blocks(words: DataFrame, block_size: int) -> DataFrame:
    """Pack unit `vectors` into one row per `block` of about `block_size` tickers, or fewer if the vectors are large."""
    entries = sort_array(
        collect_list(struct(xxhash64("word").alias("words"), "weight"))
    ).alias("entries")
    vectors = words.groupBy("ticker").agg(
        entries, sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    values = transform("entries.weight", lambda weight: weight / col("length")).alias(
        "values"
    )
    checkpoint = Checkpoint(
        vectors.select("ticker", "entries.words", values),
        rows=count("*"),
        size=F.sum(size("words")),
    )
    num_blocks = math.ceil(
        max(
            checkpoint.measures["rows"] / block_size,
            (checkpoint.measures["size"] or 1) / BLOCK_ENTRIES,
        )
    )
    block_vectors = sort_array(collect_list(struct("ticker", "words", "values"))).alias(
        "vectors"
    )
    blocks = checkpoint.rows.groupBy(
        pmod(xxhash64("ticker"), lit(num_blocks)).alias("block")
    ).agg(block_vectors)
    return materialize(blocks, {"maxRecordsPerFile": "1"})


def _iter_dense_slices(
    vectors: pa.StructArray, vocab: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield dense column slices of a block's ticker-by-word matrix over `vocab`, which must be sorted."""
    words, values = (
        vectors.field(name).flatten().to_numpy() for name in ("words", "values")
    )
    rows = np.repeat(
        np.arange(len(vectors)), vectors.field("words").value_lengths().to_numpy()
    )
    columns = np.searchsorted(vocab, words)
    for start in range(0, len(vocab), WORDS_AT_ONCE):
        matrix = np.zeros((len(vectors), min(WORDS_AT_ONCE, len(vocab) - start)))
        mask = (
            (vocab.take(columns, mode="clip") == words)
            & (columns >= start)
            & (columns < start + WORDS_AT_ONCE)
        )
        matrix[rows[mask], columns[mask] - start] = values[mask]
        yield matrix


def _cosine_similarities(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Compute pairwise cosine similarities between two blocks, with NaN for tickers that share no words."""
    shared_vocab = np.intersect1d(
        *(block.field("words").flatten().unique().to_numpy() for block in (left, right))
    )
    cosine = np.zeros((len(left), len(right)))
    for left_slice, right_slice in zip(
        _iter_dense_slices(left, shared_vocab), _iter_dense_slices(right, shared_vocab)
    ):
        cosine += left_slice @ right_slice.T
    return np.where(cosine > 0, cosine.clip(max=1.0), np.nan)


def _find_block_neighbours(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, yield every ticker's `n` nearest neighbours in the other block."""
    for batch in batches:
        for is_same_block, left, right in zip(*batch.columns):
            cosine = _cosine_similarities(left.values, right.values)
            left_tickers = left.values.field("ticker")
            right_tickers = right.values.field("ticker")
            directions = [(left_tickers, right_tickers, cosine)]
            if is_same_block.as_py():
                np.fill_diagonal(cosine, np.nan)
            else:
                directions.append((right_tickers, left_tickers, cosine.T))
            for tickers, peers, scores in directions:
                rows, columns = top_indices = top_n_indices(scores, n)
                candidates = {
                    "ticker": tickers.take(rows),
                    "peer": peers.take(columns),
                    "similarity": scores[top_indices],
                }
                yield pa.record_batch(candidates)


def find_nearest_by_context(
    items: DataFrame, n: int = 5, block_size: int = 500
) -> DataFrame:
    """Return each ticker's `n` nearest peers by cosine `similarity`, among those that share a context word.

    A ticker's vector holds its smoothed pointwise mutual information with each context word, the quantity that
    skip-gram embeddings approximate (Levy and Goldberg, NIPS 2014). The search is exact, with ties broken by peer
    name. All pairs of blocks are compared, so computation is quadratic in the number of tickers. Tasks read the
    materialized blocks directly and shuffle only their top `n` candidates per ticker.
    """
    smoothed_pmi = log1p(col("uses") / col("expected"))
    words = compute_context_word_stats(items, 5)[1].withColumn(
        "weight", smoothed_pmi * col("importance")
    )
    blocks = _build_vector_blocks(words, block_size)
    left_id = col("low")
    right_id = col("high")
    candidates = (
        blocks.toDF("low", "left")
        .join(
            blocks.toDF("high", "right").hint("shuffle_replicate_nl"),
            left_id <= right_id,
        )
        .select((left_id == right_id).alias("same"), "left", "right")
        .mapInArrow(
            lambda batches: _find_block_neighbours(batches, n),
            "ticker string, peer string, similarity double",
        )
    )
    ranked = top_n(
        candidates,
        ["ticker"],
        [F.round("similarity", RANKING_DECIMALS).desc(), "peer"],
        n,
    )
    return ranked.select("ticker", "rank", "peer", "similarity")
