"""Flatten comment trees ingested as nested JSON.

Spark schemas cannot be recursive, and flattening one level per job would copy every subtree once per
ancestor. Instead, each document is traversed once, in Python, within the task that reads it.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from crowdtape.functions.times import from_epoch
from crowdtape.session import register_pickle_by_value
from crowdtape.sources.schemas import DOUBLE, INT, LONG, STRING, columns

register_pickle_by_value(__name__)

ROWS_PER_BATCH = 10_000

NODE_SCHEMA = columns(
    batch_id=LONG,
    post_id=STRING,
    id=STRING,
    parent_id=STRING,
    depth=INT,
    author=STRING,
    body=STRING,
    score=LONG,
    created_utc=DOUBLE,
    problem=STRING,
    replies=STRING,
)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decode_json(document: str) -> Any:
    """Parse strict JSON of any depth, falling back to the Python parser if the C parser hits the recursion limit."""
    decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
    try:
        return decoder.decode(document)
    except RecursionError:
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(
        original_limit + 2 * (document.count("[") + document.count("{"))
    )
    try:
        return decoder.decode(document)
    finally:
        sys.setrecursionlimit(original_limit)


def _parse_string(value: Any) -> str | None:
    """Return a string value, or None for other types.

    JSON allows unpaired surrogates, which UTF-8 cannot encode, so they are replaced with U+FFFD.
    """
    if not isinstance(value, str):
        return None
    return (
        value
        if value.isascii()
        else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _parse_number(value: Any, *allowed_types: type) -> int | float | None:
    """Return a numeric value, or None if it has the wrong type or is implausibly large."""
    return value if type(value) in allowed_types and abs(value) < 2**53 else None


def _walk_comment_tree(
    batch_id: int, post_id: str, replies: str | None
) -> Iterator[dict[str, Any]]:
    thread_key = {"batch_id": batch_id, "post_id": post_id}
    try:
        root_nodes = _decode_json(replies or "")
        parse_error = None if isinstance(root_nodes, list) else "not_an_array"
    except ValueError:
        parse_error = "missing" if replies is None else "malformed"
    if parse_error:
        yield {**thread_key, "problem": parse_error, "replies": replies}
        return
    stack = [(root_nodes, f"t3_{post_id}", 1)]
    while stack:
        siblings, parent_id, depth = stack.pop()
        for node in siblings:
            if isinstance(node, dict) and node.get("kind") == "comment":
                strings = {
                    name: _parse_string(node.get(name))
                    for name in ("id", "author", "body")
                }
                numbers = {
                    "score": _parse_number(node.get("score"), int),
                    "created_utc": _parse_number(node.get("created_utc"), int, float),
                }
                yield {
                    **thread_key,
                    **strings,
                    **numbers,
                    "parent_id": parent_id,
                    "depth": depth,
                }
                if isinstance(node.get("replies"), list):
                    stack.append(
                        (
                            node["replies"],
                            None if strings["id"] is None else f"t1_{strings['id']}",
                            depth + 1,
                        )
                    )


def flatten_threads(threads_df: DataFrame) -> DataFrame:
    """Return one row per comment at any depth, plus one row with `problem` set per invalid document.

    Placeholders and other non-comment nodes are dropped with their descendants. Invalid documents yield no comments.
    """
    arrow_schema = to_arrow_schema(NODE_SCHEMA)

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for thread in batch.to_pylist()
            for row in _walk_comment_tree(**thread)
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    nodes_df = threads_df.select("batch_id", "post_id", "replies").mapInArrow(
        flatten_batches, NODE_SCHEMA
    )
    return nodes_df.withColumn("created_at", from_epoch(col("created_utc")))
