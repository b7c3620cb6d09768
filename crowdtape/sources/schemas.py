"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LEXICON_COLUMNS = {
    "lex_pos": DOUBLE,
    "lex_neg": DOUBLE,
    "lex_neu": DOUBLE,
    "lex_compound": DOUBLE,
}
MODEL_COLUMNS = {"model_label": STRING, "model_conf": DOUBLE, "model_signed": DOUBLE}
SCORE_COLUMNS = {**LEXICON_COLUMNS, **MODEL_COLUMNS, "scored_at": TIMESTAMP}

# One row per observation of a post. `listing` is the requested community and `community` is the one
# reported by the post. Rows with the same (batch_id, seq) are duplicates.
RAW_POSTS_SCHEMA = columns(
    batch_id=LONG,
    seq=LONG,
    listing=STRING,
    id=STRING,
    community=STRING,
    author=STRING,
    title=STRING,
    selftext=STRING,
    url=STRING,
    permalink=STRING,
    score=LONG,
    num_comments=LONG,
    created_utc=DOUBLE,
    fetched_at=TIMESTAMP,
)

# One row per observation of a comment (`kind` is `comment`) or of a "load more" placeholder (`more`).
RAW_COMMENTS_SCHEMA = columns(
    batch_id=LONG,
    seq=LONG,
    kind=STRING,
    id=STRING,
    post_id=STRING,
    parent_id=STRING,
    author=STRING,
    body=STRING,
    score=LONG,
    created_utc=DOUBLE,
    fetched_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "raw_posts": RAW_POSTS_SCHEMA,
    "raw_comments": RAW_COMMENTS_SCHEMA,
    "raw_threads": columns(batch_id=LONG, post_id=STRING, replies=STRING),
    "archive_lines": columns(line_id=LONG, line=STRING),
    "post_scores": columns(post_id=STRING, **SCORE_COLUMNS),
    "comment_scores": columns(comment_id=STRING, **SCORE_COLUMNS),
    "known_authors": columns(author_id=LONG, username=STRING),
    "comment_labels": columns(comment_id=STRING, label=STRING, holdout=BOOLEAN),
    "symbol_feed_lines": columns(feed=STRING, line_no=LONG, line=BINARY),
    "stop_symbols": columns(symbol=STRING),
    "lexicon_words": columns(token=STRING, kind=STRING, valence=DOUBLE),
    "classifier_weights": columns(token=STRING, label=STRING, weight=DOUBLE),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input files or has a different type."""


def validate_schema(table_name: str, df: DataFrame) -> None:
    """Validate a DataFrame against the table's declared schema. Extra columns are allowed.

    Reading with the declared schema would silently turn a renamed column into nulls.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in INPUT_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
