"""Key-based write operations. Each scans only key columns to find matches and minimizes rewrites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count

from crowdtape.operators.joins import MAX_BROADCAST_BYTES, estimate_row_bytes
from crowdtape.operators.key_filter import KeyFilter
from crowdtape.storage.files import COMPRESSION_OPTIONS
from crowdtape.storage.scratch import Checkpoint, scratch_scope, staged
from crowdtape.storage.warehouse import WriteResult, Snapshot, Table, Transaction

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def get_affected_partitions(table: Table, rows: DataFrame) -> set[str]:
    """Return the partitions that `rows` belong to. There is at most one per calendar day."""
    return {name for (name,) in rows.select(table.partition()).distinct().collect()}


def overwrite(transaction: Transaction, table: Table, rows: DataFrame) -> WriteResult:
    """Overwrite the entire table with `rows`."""
    return transaction.write(table, rows, replacing=transaction.partitions(table))


def find_existing_rows(
    snapshot: Snapshot, table: Table, rows: DataFrame, among: Column | None = None
) -> DataFrame:
    """Return the existing rows whose key is in `rows`. `among` is a cheap pre-filter that all matches must satisfy."""
    existing_df = snapshot.read(table)
    key = list(table.key)
    return (existing_df if among is None else existing_df.filter(among)).join(
        rows.select(key), key, "left_semi"
    )


def find_new_rows(
    snapshot: Snapshot, table: Table, rows: DataFrame, among: Column | None = None
) -> DataFrame:
    """Return the rows whose key is not yet in the table.

    The existing keys are first semi-joined to the incoming keys. For a small batch, Spark broadcasts the
    incoming keys and scans the large table without shuffling it, which a plain anti join cannot do.
    """
    return rows.join(
        find_existing_rows(snapshot, table, rows, among), list(table.key), "left_anti"
    )


def insert_missing(
    transaction: Transaction, table: Table, rows: DataFrame, among: Column | None = None
) -> WriteResult:
    """Append rows with new keys, leaving existing rows unchanged. Keys in `rows` must be unique."""
    if not transaction.partitions(table):
        return transaction.write(table, rows)
    with staged(transaction.spark, rows.select(table.schema.names)) as incoming_df:
        return transaction.write(
            table, find_new_rows(transaction, table, incoming_df, among)
        )


def _checkpoint_matches(df: DataFrame, key: list[str], partition: Column) -> Checkpoint:
    """Checkpoint matched rows, recording their `count`, `partitions` and estimated key `size` in bytes."""
    key_bytes = F.sum(estimate_row_bytes(df.select(key)))
    return Checkpoint(
        df,
        COMPRESSION_OPTIONS,
        count=count("*"),
        partitions=collect_set(partition),
        size=key_bytes,
    )


def _read_unmatched_rows(
    snapshot: Snapshot, table: Table, matches: Checkpoint, key: list[str]
) -> DataFrame:
    """Read the unmatched rows of the affected partitions, clustered for writing. Nearly all avoid a shuffle."""
    existing_df = snapshot.read(table, matches.measures["partitions"])
    keys_df = matches.rows.select(key)
    if (matches.measures["size"] or 0) <= MAX_BROADCAST_BYTES:
        return existing_df.join(broadcast(keys_df), key, "left_anti")
    candidates_df, unmatched_df = KeyFilter(keys_df, matches.measures["count"]).split(
        existing_df
    )
    return unmatched_df.unionByName(
        table.gather(candidates_df.join(keys_df, key, "left_anti"))
    )


def merge(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    combine: MergeFunction,
    among: Column | None = None,
) -> WriteResult:
    """Replace existing rows whose key is in `rows` with `combine(matched, rows)`, rewriting their partitions.

    Rows with new keys are appended to their partition without rewriting it. Keys in `rows` must be unique.
    """
    if not transaction.partitions(table):
        return transaction.write(table, rows)
    key = list(table.key)
    with scratch_scope():
        matches = _checkpoint_matches(
            find_existing_rows(transaction, table, rows, among), key, table.partition()
        )
        combined_df = table.gather(
            combine(matches.rows, rows).select(table.schema.names).to(table.schema)
        )
        merged_df = _read_unmatched_rows(transaction, table, matches, key).unionByName(
            combined_df
        )
        return transaction.write(
            table, merged_df, replacing=matches.measures["partitions"], gathered=True
        )


def upsert(
    transaction: Transaction, table: Table, rows: DataFrame, among: Column | None = None
) -> WriteResult:
    """Upsert `rows` by key: replace matching rows (including with nulls), insert new rows and keep all others."""
    if not transaction.partitions(table):
        return transaction.write(table, rows)

    def replace_matched(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return existing_df.join(incoming_df, list(table.key), "left_anti").unionByName(
            incoming_df
        )

    with staged(transaction.spark, rows.select(table.schema.names)) as incoming_df:
        return merge(transaction, table, incoming_df, replace_matched, among)


def delete(transaction: Transaction, table: Table, keys_df: DataFrame) -> int:
    """Delete rows matching `keys_df` on all its columns by rewriting their partitions. Return the number deleted."""
    if not transaction.partitions(table):
        return 0
    key = keys_df.columns
    df = (
        transaction.read(table)
        .join(keys_df, key, "left_semi")
        .select(*key, table.partition().alias("_partition"))
    )
    with scratch_scope():
        matches = _checkpoint_matches(df, key, col("_partition"))
        if matches.measures["count"]:
            unmatched_df = _read_unmatched_rows(transaction, table, matches, key)
            transaction.write(
                table,
                unmatched_df,
                replacing=matches.measures["partitions"],
                gathered=True,
            )
    return matches.measures["count"]


def compact(
    transaction: Transaction, table: Table, max_folders: int = 8
) -> WriteResult:
    """Compact partitions that small appends have fragmented across more than `max_folders` folders."""
    fragmented = [
        name
        for name in transaction.partitions(table)
        if len(transaction.paths(table, [name])) > max_folders
    ]
    if not fragmented:
        return WriteResult()
    df = transaction.read(table, fragmented)
    if not table.period:
        # Range partitioning by key lets later lookups skip files outside the requested key range.
        df = df.repartitionByRange(*table.key) if table.key else df.hint("rebalance")
    return transaction.write(table, df, replacing=fragmented)
