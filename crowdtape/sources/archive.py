"""Parsing and validation of bulk post archives in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from crowdtape.sources.schemas import RAW_POSTS_SCHEMA

ACCEPTED = "accepted"

# Archive lines contain the post fields without the scraper's metadata columns.
LINE_FIELDS = [
    field
    for field in RAW_POSTS_SCHEMA
    if field.name not in ("batch_id", "seq", "listing", "fetched_at")
]


def _parse_strict_json(lines: DataFrame) -> DataFrame:
    """Parse each line into a variant column `value`, which is null unless the line is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content, such as a concatenated record.
    To detect this, the line is parsed as the first of two array elements. The second is a sentinel: the
    line's own hash, which its content cannot spoof.
    """
    sentinel = xxhash64("line")
    wrapped = try_parse_json(
        concat(lit("["), "line", lit(","), sentinel.cast("string"), lit("]"))
    )
    value = when(
        try_variant_get("pair", "$[1]", "long") == sentinel,
        try_variant_get("pair", "$[0]", "variant"),
    )
    # Exploding a single-element array blocks predicate pushdown, so downstream filters do not repeat the parse.
    return (
        lines.withColumn("pair", explode(array(wrapped)))
        .withColumn("value", value)
        .drop("pair")
    )


def _json_type(field_name: str) -> Column:
    """Return a field's type: STRING, BIGINT (no point or exponent), DECIMAL, DOUBLE, etc.; VOID if null or missing."""
    field_schema = schema_of_variant(
        try_variant_get("value", f"$.{field_name}", "variant")
    )
    return coalesce(substring_index(field_schema, "(", 1), lit("VOID"))


def parse_archive(lines: DataFrame) -> DataFrame:
    """Add the post fields and a validation `outcome` to batch or streaming rows of `line_id` and `line`.

    The outcome is the first match among `malformed`, `bad_id`, `bad_time`, `bad_counter` and `accepted`.
    Types are validated without coercion: a quoted number is a string, and 5.0 is not an integer. `id` is
    null for the first two outcomes.
    """
    fields = {
        field.name: try_variant_get(
            "value", f"$.{field.name}", field.dataType.simpleString()
        )
        for field in LINE_FIELDS
    }
    is_object = col("value").isNotNull() & col("line").rlike(r"\A\s*\{")
    has_id = (_json_type("id") == "STRING") & (fields["id"] != "")
    outcome = (
        when(~is_object, "malformed")
        .when(~has_id, "bad_id")
        .when(
            ~_json_type("created_utc").isin("BIGINT", "DECIMAL", "DOUBLE"), "bad_time"
        )
        .when(~_json_type("score").isin("BIGINT", "VOID"), "bad_counter")
        .when(~_json_type("num_comments").isin("BIGINT", "VOID"), "bad_counter")
        .otherwise(ACCEPTED)
    )
    parsed_columns = {**fields, "id": when(has_id, fields["id"]), "outcome": outcome}
    return _parse_strict_json(lines).withColumns(parsed_columns).drop("value")


def filter_accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid posts."""
    return parsed_lines.filter(col("outcome") == ACCEPTED).drop("line", "outcome")


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and outcome."""
    return parsed_lines.filter(col("outcome") != ACCEPTED).select(
        "line_id", "line", "outcome", "id"
    )
