"""Helpers for building test inputs and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from crowdtape.plans.catalog import with_shared_definitions
from crowdtape.sources.schemas import INPUT_SCHEMAS

DAY = 86400
JAN_2 = 1704153600.0


def utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def make_post(batch_id, seq, id, title=None, **fields):
    defaults = {
        "listing": "stocks",
        "created_utc": JAN_2,
        "fetched_at": utc_datetime(JAN_2 + 3600 * batch_id),
    }
    return {
        **defaults,
        "batch_id": batch_id,
        "seq": seq,
        "id": id,
        "title": title,
        **fields,
    }


def make_comment(batch_id, seq, id, body=None, post_id="p1", **fields):
    defaults = {"kind": "comment", "parent_id": f"t3_{post_id}", "created_utc": JAN_2}
    batch_metadata = {
        "batch_id": batch_id,
        "seq": seq,
        "fetched_at": utc_datetime(JAN_2 + 3600 * batch_id),
    }
    return {
        **defaults,
        **batch_metadata,
        "id": id,
        "post_id": post_id,
        "body": body,
        **fields,
    }


def score(id, compound, label=None, confidence=None, signed_score=None):
    """Build a row that is valid for both the post and comment score tables."""
    lexicon_scores = {
        "lex_pos": 0.0,
        "lex_neg": 0.0,
        "lex_neu": 1.0,
        "lex_compound": compound,
    }
    return {
        "post_id": id,
        "comment_id": id,
        **lexicon_scores,
        "model_label": label,
        "model_conf": confidence,
        "model_signed": signed_score,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the given input table. Missing fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_input_tables(data_dir, **tables):
    """Append one Parquet file to each given input table in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`. Missing tables are empty."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        if not (Path(data_dir) / f"{table_name}.parquet").exists():
            connection.register(table_name, make_arrow_table(table_name, []))
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(data_dir, sql):
    """Run a DuckDB query with the shared definitions available and return its rows as dictionaries."""
    return (
        connect_duckdb(data_dir)
        .sql(with_shared_definitions(sql))
        .to_arrow_table()
        .to_pylist()
    )


def collect_dicts(df):
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def _sort_rows(rows):
    def sort_key(row):
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [round(value, 6) for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action on the same DataFrame, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that two collections of tuples are equal, ignoring row order and comparing floats within `tolerance`."""

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if both_floats
            else a == b
        )

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame matches the columns, types and rows of a DuckDB query, and return the row count."""

    def normalize_schema(table):
        generic_types = {pa.types.is_timestamp: "timestamp", pa.types.is_list: "list"}
        return [
            (
                f.name,
                next(
                    (
                        name
                        for is_type, name in generic_types.items()
                        if is_type(f.type)
                    ),
                    f.type,
                ),
            )
            for f in table.schema
        ]

    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert normalize_schema(actual) == normalize_schema(expected)
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
    return actual.num_rows
