"""Corpus jobs with their production settings. Each job takes a SparkSession and a data directory."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from crowdtape.llm.decontamination import (
    build_index,
    compute_contamination,
    find_matches,
)
from crowdtape.llm.discriminant import Discriminant
from crowdtape.llm.labels import in_fold
from crowdtape.llm.main_text import extract_main_text
from crowdtape.llm.near_duplicates import find_near_duplicate_groups
from crowdtape.llm.packing import pack_documents, explode_pieces
from crowdtape.llm.quality import fit_quality, with_quality
from crowdtape.llm.sketches import SimilarityConfig
from crowdtape.llm.tasks import select_id_and_text
from crowdtape.llm.token_counts import with_token_counts
from crowdtape.llm.token_files import read_token_files, write_token_files
from crowdtape.llm.tokenizing import resolve_tokenizer_path
from crowdtape.llm.top_k import quantize, top_k_inner_products
from crowdtape.llm.toxicity import fit_toxicity, with_toxicity
from crowdtape.llm.window_model import WindowModel
from crowdtape.storage.scratch import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
QUERY_EVERY = 50

# (number of folds, held-out fold), and the minimum score for predicting label 1.
TOXICITY_FOLD, TOXICITY_THRESHOLD = (3, 1), 0.7
QUALITY_FOLD, QUALITY_THRESHOLD = (5, 0), 0.3


def get_duckdb_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. It expects views named after the input tables."""
    return (resources.files("crowdtape.llm") / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece's position, `ids` and checksum."""
    pieces = explode_pieces(
        pack_documents(
            docs,
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
            capacity=SEQUENCE_TOKENS,
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per piece."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    counts = with_token_counts(
        select_id_and_text(read_table(spark, data_dir, "documents")),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through encoded token files and return each one's offset, length and checksum."""
    scratch_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        scratch_dir.path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    scratch_dir.remove_on_exit()
    return read_token_files(spark, scratch_dir.path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), k=5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return compute_contamination(
        index, find_matches(index, read_table(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> WindowModel | None:
    """Train the toxicity model on `docs`, excluding labels in the held-out fold."""
    return fit_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*TOXICITY_FOLD)
        ),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> Discriminant:
    """Train the quality model on `docs`, excluding labels in the held-out fold."""
    return fit_quality(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*QUALITY_FOLD)
        ),
    )


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, and flag documents in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(
        select_id_and_text(docs), train_toxicity_model(docs, data_dir)
    )
    return _select_predictions(scored, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag documents in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(select_id_and_text(docs), train_quality_model(docs, data_dir))
    return _select_predictions(scored, QUALITY_FOLD, QUALITY_THRESHOLD)
