"""Tests for transactions, merge operations, dimension tables and scratch storage."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from crowdtape.jobs.daily import read_daily
from crowdtape.operators.joins import fits_broadcast
from crowdtape.session import run_concurrently
from crowdtape.sources.schemas import DATE, LONG, STRING, columns
from crowdtape.storage import dimensions, scratch
from crowdtape.storage.files import Location
from crowdtape.storage.merge import compact, insert_missing, overwrite, upsert
from crowdtape.storage.tables import AUTHORS, DAILY_SENTIMENT
from crowdtape.storage.warehouse import ConcurrentWriteError, Table, Warehouse
from tests.support import collect_tuples

PRICES = Table(
    "prices", columns(key=STRING, day=DATE, value=LONG), ("key",), lambda: col("day")
)
NOTES = Table("notes", PRICES.schema, ("key",))
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), PRICES.schema).coalesce(
        1
    )


def apply(warehouse, operation, table, df):
    with warehouse.transaction() as transaction:
        return operation(transaction, table, df)


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(PRICES).schema == PRICES.schema
    assert warehouse.read(PRICES).isEmpty()


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(
    warehouse, rows
):
    apply(warehouse, upsert, PRICES, rows(("a", MON, 1), ("b", TUE, 2), ("c", TUE, 3)))
    before = warehouse.snapshot()
    change = apply(warehouse, upsert, PRICES, rows(("b", WED, None), ("d", None, 4)))

    assert collect_tuples(warehouse.read(PRICES)) == [
        ("a", MON, 1),
        ("b", WED, None),
        ("c", TUE, 3),
        ("d", None, 4),
    ]
    assert change.partitions == {"2024-01-02", "2024-01-03", "undated"}
    assert warehouse.snapshot().paths(PRICES, ["2024-01-01"]) == before.paths(
        PRICES, ["2024-01-01"]
    )
    assert collect_tuples(before.read(PRICES)) == [
        ("a", MON, 1),
        ("b", TUE, 2),
        ("c", TUE, 3),
    ]


def test_insert_missing_preserves_existing_rows_and_is_idempotent(warehouse, rows):
    apply(warehouse, insert_missing, NOTES, rows(("a", MON, 1)))
    for expected in (1, 0):
        assert (
            apply(
                warehouse, insert_missing, NOTES, rows(("a", TUE, 9), ("b", TUE, 2))
            ).rows
            == expected
        )
    assert collect_tuples(warehouse.read(NOTES)) == [("a", MON, 1), ("b", TUE, 2)]
    assert warehouse.snapshot().version == 2


def test_failed_write_rolls_back_all_tables(warehouse, rows):
    apply(warehouse, upsert, PRICES, rows(("a", MON, 1)))
    files_before = set(Path(warehouse.root.path).rglob("*.parquet"))
    failing_df = rows(("a", MON, 0)).withColumn("value", expr("1 div value"))
    with pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ), warehouse.transaction() as transaction:
        transaction.write(NOTES, rows(("n", MON, 5)))
        assert transaction.read(NOTES).count() == 1
        assert warehouse.read(NOTES).isEmpty()
        overwrite(transaction, PRICES, failing_df)

    assert collect_tuples(warehouse.read(PRICES)) == [("a", MON, 1)]
    assert warehouse.read(NOTES).isEmpty()
    assert set(Path(warehouse.root.path).rglob("*.parquet")) == files_before


def test_concurrent_writes_publish_only_the_first_commit(warehouse, rows):
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.transaction() as slow_transaction:
        slow_transaction.write(NOTES, rows(("slow", MON, 1)))
        apply(warehouse, insert_missing, NOTES, rows(("fast", MON, 2)))
    assert collect_tuples(warehouse.read(NOTES)) == [("fast", MON, 2)]


def test_reader_sees_new_commits_without_relisting_version_history(
    spark, warehouse, monkeypatch
):
    writer = Warehouse(spark, warehouse.root.path)

    def publish_versions(*numbers):
        for number in numbers:
            with writer.transaction() as transaction:
                transaction.marks["number"] = number

    publish_versions(1, 2)
    assert warehouse.snapshot().version == 2
    monkeypatch.setattr(
        Location, "names", lambda folder: pytest.fail(f"{folder.path} was listed")
    )
    publish_versions(3, 4, 5)
    assert (warehouse.snapshot().version, warehouse.snapshot().marks) == (
        5,
        {"number": 5},
    )


def test_date_range_read_prunes_monthly_partitions(spark, warehouse):
    days = [date(2024, month, day) for month in (1, 2, 3, 4) for day in (1, 20)]
    daily_df = spark.createDataFrame(
        [("ZQX", day, 0.5, 1, 1, 1) for day in days], DAILY_SENTIMENT.schema
    )
    apply(warehouse, overwrite, DAILY_SENTIMENT, daily_df)

    range_df = read_daily(warehouse, date(2024, 2, 10), date(2024, 3, 1))
    assert collect_tuples(range_df, "date") == [
        (date(2024, 2, 20),),
        (date(2024, 3, 1),),
    ]
    assert {Path(file).parent.name for file in range_df.inputFiles()} == {
        "period=2024-02-01",
        "period=2024-03-01",
    }
    assert (
        read_daily(warehouse, first=days[-1]).count()
        == read_daily(warehouse, last=days[0]).count()
        == 1
    )
    assert read_daily(warehouse, last=date(2023, 12, 31)).isEmpty()


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "sequence(1, 125)",
        "array(struct(text))",
        "map(id, text)",
    ],
)
def test_broadcast_size_estimate_includes_nested_values(spark, value):
    df = (
        spark.range(11)
        .withColumn("text", lit("x" * 1000))
        .selectExpr(f"if(id > 0, {value}, null) AS value")
    )
    assert fits_broadcast(df, 12_000) and not fits_broadcast(df, 10_000)


def test_compaction_preserves_rows_and_supersedes_old_folders(warehouse, rows):
    for number in range(3):
        apply(warehouse, insert_missing, NOTES, rows((str(number), MON, number)))
    uncompacted_paths = warehouse.snapshot().paths(NOTES)
    with warehouse.transaction() as transaction:
        compact(transaction, NOTES, max_folders=2)

    assert warehouse.snapshot().superseded_paths() == uncompacted_paths
    for path in uncompacted_paths:
        shutil.rmtree(path)
    assert len(warehouse.snapshot().paths(NOTES)) == 1
    assert collect_tuples(warehouse.read(NOTES), "value") == [(0,), (1,), (2,)]


def test_register_assigns_unique_ids_on_hash_collision(spark, warehouse, monkeypatch):
    original_hash = dimensions.hashed_id

    def collide_on_first_attempt(name, attempt=0):
        return original_hash(name, attempt) if attempt else length(name).cast("long")

    monkeypatch.setattr(dimensions, "hashed_id", collide_on_first_attempt)
    names_df = spark.createDataFrame(
        [("a",), ("bb",), ("cc",), ("cc",), ("old",), (None,)], "username string"
    )
    apply(
        warehouse,
        dimensions.adopt,
        AUTHORS,
        spark.createDataFrame([(1, "old")], AUTHORS.schema),
    )
    assert apply(warehouse, dimensions.register, AUTHORS, names_df).rows == 3
    assert apply(warehouse, dimensions.register, AUTHORS, names_df).rows == 0

    ids = dict(collect_tuples(warehouse.read(AUTHORS), "username", "author_id"))
    assert (ids["old"], ids["bb"], len(set(ids.values()))) == (1, 2, 4)
    assert dict(
        collect_tuples(dimensions.with_ids(names_df, warehouse.snapshot(), AUTHORS))
    ) == {**ids, None: None}


@pytest.mark.parametrize("known", [[(1, "a"), (1, "b")], [(1, "a"), (2, "a")]])
def test_adopt_rejects_conflicting_id_mappings(spark, warehouse, known):
    with pytest.raises(dimensions.DuplicateKeyError):
        apply(
            warehouse,
            dimensions.adopt,
            AUTHORS,
            spark.createDataFrame(known, AUTHORS.schema),
        )
    assert warehouse.snapshot().version == 0


def test_checkpoint_keeps_only_latest_state_in_shared_folder(spark):
    checkpoint = scratch.Checkpoint(spark.range(3, numPartitions=1))
    (first_file,) = checkpoint.rows.inputFiles()
    checkpoint.advance(
        checkpoint.rows.withColumn("id", col("id") * 2), total=F.sum("id")
    )

    assert checkpoint.measures == {"total": 6}
    assert scratch.get_shared_folder(spark).removeprefix("file:") in first_file
    assert not Path(first_file.removeprefix("file:")).exists()


def test_scratch_scope_cleans_up_its_files_from_any_thread(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(1))
        )
    assert not Path(scoped_df.inputFiles()[0].removeprefix("file:")).exists()
    assert unscoped_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
