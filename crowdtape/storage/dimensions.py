"""Stable surrogate keys for (id, name) dimension tables.

An id is a 64-bit hash of the name, so tasks and jobs do not need a shared counter. There are two
exceptions: ids imported from an existing table, and ids rehashed after a rare hash collision.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    row_number,
    when,
    xxhash64,
)

from crowdtape.operators.joins import broadcast_if_small
from crowdtape.storage.merge import find_new_rows
from crowdtape.storage.scratch import staged
from crowdtape.storage.warehouse import WriteResult, Snapshot, Table, Transaction


class DuplicateKeyError(ValueError):
    """Raised when a dimension table contains a duplicate id or name."""


def hashed_id(name: str, attempt: int = 0) -> Column:
    """Hash the given name column into a candidate id. Null names produce null ids."""
    return when(col(name).isNotNull(), xxhash64(name, lit(attempt)))


def _id_collision_marker(table: Table) -> str:
    """Return the key of the marker that is set once the table may contain an id that is not its name's hash."""
    return f"{table.name}_has_exceptions"


def register(transaction: Transaction, table: Table, rows: DataFrame) -> WriteResult:
    """Assign an unused id to each name in `rows` that is not yet in the table. Existing ids never change.

    A non-empty table is first filtered to the incoming names and ids, so a small batch does not shuffle it.
    """
    names_df = rows.select(table.key[0]).dropna().distinct()
    if not transaction.partitions(table):
        return _assign_ids(transaction, table, names_df)
    with staged(transaction.spark, names_df) as incoming_df:
        return _assign_ids(transaction, table, incoming_df)


def _generate_candidate_ids(
    snapshot: Snapshot, table: Table, names_df: DataFrame, attempt: int
) -> DataFrame:
    """Return a candidate id for each new name, with `granted` indicating whether it can be assigned."""
    (id_column, name_column), existing_df = table.schema.names, snapshot.read(table)
    candidates_df = names_df.withColumn(id_column, hashed_id(name_column, attempt))
    used_ids_df = existing_df.join(
        candidates_df, id_column, "left_semi"
    ).withColumnRenamed(name_column, "holder")
    is_first_for_id = (
        row_number().over(Window.partitionBy(id_column).orderBy(name_column)) == 1
    )
    new_candidates_df = find_new_rows(snapshot, table, candidates_df).join(
        used_ids_df, id_column, "left"
    )
    return new_candidates_df.withColumn(
        "granted", col("holder").isNull() & is_first_for_id
    )


def _assign_ids(
    transaction: Transaction, table: Table, names_df: DataFrame
) -> WriteResult:
    result = WriteResult()
    for attempt in itertools.count():
        observation = Observation()
        collisions = count_if(~col("granted")).alias("refused")
        candidates_df = _generate_candidate_ids(
            transaction, table, names_df, attempt
        ).observe(observation, collisions)
        result += transaction.write(table, candidates_df.filter("granted"))
        if not observation.get["refused"]:
            return result
        transaction.marks[_id_collision_marker(table)] = True


def adopt(transaction: Transaction, table: Table, known: DataFrame) -> WriteResult:
    """Import externally assigned ids. Fails if they conflict with each other or with existing rows."""
    result = transaction.write(
        table, known.join(transaction.read(table), table.schema.names, "left_anti")
    )
    verify_unique(transaction, table)
    transaction.marks[_id_collision_marker(table)] = True
    return result


def verify_unique(snapshot: Snapshot, table: Table) -> None:
    """Raise DuplicateKeyError if any id or name is duplicated."""
    df = snapshot.read(table).select(
        *(col(column).cast("string") for column in table.schema.names)
    )
    duplicate = (
        df.unpivot([], None, "column", "value")
        .groupBy("column", "value")
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"{table.name}.{duplicate.column} holds {duplicate.value!r} more than once"
        )


def with_ids(rows: DataFrame, snapshot: Snapshot, table: Table) -> DataFrame:
    """Add the surrogate key for each row's registered name.

    Only names whose id differs from their hash need a lookup. There are usually none, which avoids
    shuffling wide rows on a skewed join key such as the author.
    """
    id_column, name_column = table.schema.names
    if not snapshot.marks.get(_id_collision_marker(table)):
        return rows.withColumn(id_column, hashed_id(name_column))
    lookup_df = broadcast_if_small(
        snapshot.read(table).filter(col(id_column) != hashed_id(name_column))
    )
    return rows.join(lookup_df, name_column, "left").withColumn(
        id_column, coalesce(id_column, hashed_id(name_column))
    )
