"""Tests that table maintenance is idempotent, recovers from failures and avoids needless file rewrites."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from starload.functions.frames import create_local_df
from starload.maintenance.changes import DailySummary, TransactionTable
from starload.maintenance.dimension import RegistrationDimension
from starload.maintenance.erasure import erase_consumers
from starload.maintenance.history import HISTORY_TABLE, fact_point_in_time_load
from starload.maintenance.monthly_fact import (
    append_new_transactions,
    get_monthly_fact_table,
)
from starload.retail.tables import parse_registrations
from starload.storage.increments import IncrementalExtract
from starload.storage.table import ParquetTable
from tests.support import (
    assert_rows,
    data_files,
    with_failing_task,
    make_raw_df,
    collect_rows,
    simulate_restart,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


def make_sales(spark, *rows):
    return make_raw_df(
        spark,
        "sb_txns",
        [
            {"txn_id": txn_id, "txn_date": txn_date, "amount": Decimal(1)}
            for txn_id, txn_date in rows
        ],
    )


def make_change_log(spark, *entries):
    columns = ("change_id", "op", "txn_id", "txn_date")
    return make_raw_df(
        spark,
        "sb_txn_changes",
        [dict(zip(columns, entry), amount=Decimal(5)) for entry in entries],
    )


def test_interrupted_extract_recovers_on_next_run(spark, staging):
    timestamps = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
        datetime(2024, 3, 1),
    ]
    source_df = create_local_df(
        spark, enumerate(timestamps), "id int, created timestamp_ntz"
    )
    extract = IncrementalExtract(staging, "SB", "created")
    extract.run(source_df, JANUARY)
    extract.write_rows(source_df, FEBRUARY)
    assert extract.mark == datetime(2024, 1, 1)

    restarted = IncrementalExtract(staging, "SB", "created")
    assert [
        restarted.run(source_df, load_date) for load_date in (MARCH, MARCH, JANUARY)
    ] == [1, 0, 0]
    assert restarted.mark == datetime(2024, 3, 1)
    assert_rows(
        staging.read("SB").drop("created"), [(0, JANUARY), (1, FEBRUARY), (2, MARCH)]
    )


def test_extract_to_latest_resumes_after_last_extracted_row(spark, staging):
    timestamps = [datetime(2024, 1, 1, 9), datetime(2024, 1, 1, 9, 0, 0, 1)]
    source_df = create_local_df(
        spark, enumerate(timestamps), "id int, created timestamp_ntz"
    )
    extract = IncrementalExtract(staging, "SB", "created", to_latest=True)
    runs = [
        (source_df.filter("id = 0"), JANUARY),
        (source_df.filter("id = 0"), FEBRUARY),
        (source_df, MARCH),
    ]
    assert [extract.run(*run_args) for run_args in runs] == [1, 0, 1]
    assert_rows(staging.as_of("SB", FEBRUARY).drop("created"), [(0, JANUARY)])


def test_extract_raises_on_null_creation_time(spark, staging):
    source_df = create_local_df(spark, [(1, None)], "id int, created timestamp_ntz")
    with pytest.raises(SparkRuntimeException, match="without a creation time"):
        IncrementalExtract(staging, "SB", "created").run(source_df, JANUARY)


def test_incremental_extract_rejects_table_staged_as_full_snapshot(spark, staging):
    source_df = create_local_df(
        spark, [(datetime(2023, 1, 1),)], "created timestamp_ntz"
    )
    staging.stage("SB", source_df, JANUARY)
    with pytest.raises(ValueError, match="staged in full"):
        IncrementalExtract(staging, "SB", "created").run(source_df, FEBRUARY)


def test_append_adds_files_only_to_partitions_with_new_rows(spark, warehouse):
    fact_table = get_monthly_fact_table(warehouse)
    fact_table.replace(make_sales(spark, (1, JANUARY), (2, FEBRUARY), (3, None)))
    files_before = data_files(fact_table.path)
    batch_df = make_sales(
        spark, (1, JANUARY), (3, None), (4, None), (5, MARCH), (5, MARCH)
    )
    assert append_new_transactions(fact_table, batch_df) == 2
    files_after = data_files(fact_table.path)
    assert files_before < files_after and not any(
        "2024-01" in file or "2024-02" in file for file in files_after - files_before
    )
    assert (
        append_new_transactions(fact_table, batch_df) == 0
        and data_files(fact_table.path) == files_after
    )


def test_merge_is_idempotent_and_does_not_rewrite_files(spark, warehouse):
    transactions = TransactionTable(warehouse, keep_deleted=False)
    transactions.load(make_sales(spark, (1, JANUARY), (1500, JANUARY), (2500, JANUARY)))
    files_before = data_files(transactions.table.path)
    changes_df = make_change_log(
        spark,
        (2, "U", 1, MARCH),
        (1, "D", 1),
        (3, "D", 1500),
        (4, "D", 2501),
        (5, "I", 2, None),
    )
    assert transactions.merge(changes_df) == 3
    files_after = data_files(transactions.table.path)
    assert files_before < files_after
    assert (
        transactions.merge(changes_df) == 0
        and data_files(transactions.table.path) == files_after
    )
    assert_rows(
        transactions.table.read().select("txn_id", "txn_date"),
        [(1, MARCH), (2, None), (2500, JANUARY)],
    )


def test_sparse_updates_write_only_changed_rows(spark, warehouse):
    transactions = TransactionTable(warehouse)
    transactions.load(
        make_sales(spark, *((txn_id, JANUARY) for txn_id in range(20_000)))
    )
    files_before = collect_rows(transactions.table.stored_files())
    transactions.merge(
        make_change_log(
            spark, *((txn_id, "U", txn_id, MARCH) for txn_id in range(0, 20_000, 1_000))
        )
    )
    files_after = collect_rows(transactions.table.stored_files())
    assert (
        files_before < files_after
        and sum(row_count for _, row_count in files_after - files_before) == 20
    )
    assert collect_rows(transactions.current(), "txn_date") == {
        (JANUARY,): 19_980,
        (MARCH,): 20,
    }


@pytest.mark.parametrize("stopped_table", ["DAILY_SUMMARY", "DAILY_SUMMARY_TXNS"])
def test_summary_recovers_from_failure_between_table_writes(
    spark, warehouse, monkeypatch, stopped_table
):
    summary = DailySummary(warehouse)
    summary.load(make_sales(spark, (1, JANUARY), (2, FEBRUARY)))
    newer_changes_df = make_change_log(spark, (8, "U", 1, FEBRUARY), (9, "D", 3))
    older_changes_df = make_change_log(spark, (7, "I", 3, MARCH))
    original_change = ParquetTable.change

    def change_or_fail(table, rows, *args):
        return original_change(
            table,
            with_failing_task(rows) if table.path.endswith(stopped_table) else rows,
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="boom"):
        patch.setattr(ParquetTable, "change", change_or_fail)
        summary.apply(newer_changes_df)
    assert summary.transactions.current().count() == 2

    DailySummary(warehouse).apply(newer_changes_df.union(older_changes_df))
    assert_rows(summary.table.read(), [(None, FEBRUARY, 2, 6)])


def test_surrogate_key_is_stable_from_placeholder_to_latest_update(spark, warehouse):
    def make_updates(*rows):
        columns = ("consumer_id", "country", "updated_at")
        return parse_registrations(
            make_raw_df(
                spark, "cp_registrations", [dict(zip(columns, row)) for row in rows]
            )
        )

    dimension = RegistrationDimension(warehouse)
    assert (
        dimension.add_placeholders(
            create_local_df(spark, [(1,), (1,), (None,)], "consumer_id bigint")
        )
        == 1
    )
    ((surrogate_key,),) = collect_rows(dimension.read(), "regis_key")
    assert dimension.merge(make_updates(("1", None, None))) == 1
    latest_df = make_updates(("01", "DE", "2024-01-02 00:00:00"), ("x", "FR", None))
    assert dimension.merge(latest_df) == 1
    files_before = data_files(dimension.table.path)
    assert (
        dimension.merge(
            latest_df.union(make_updates(("1", "ZA", "2024-01-01 00:00:00")))
        )
        == 0
    )
    assert data_files(dimension.table.path) == files_before
    assert_rows(
        dimension.read().select("regis_key", "country", "registered"),
        [(surrogate_key, "DE", True)],
    )


def test_point_in_time_fact_references_stored_version_keys(
    spark, warehouse, awkward_dir
):
    fact_point_in_time_load(spark, awkward_dir, warehouse)
    columns = ("version_key", "consumer_id", "version")
    stored_versions = collect_rows(warehouse.read(HISTORY_TABLE), *columns)
    referenced_versions = collect_rows(
        warehouse.read("POINT_IN_TIME_FACT").filter("version IS NOT NULL"), *columns
    )
    assert referenced_versions and referenced_versions.keys() <= stored_versions.keys()
    assert len({key for key, _, _ in stored_versions}) == stored_versions.total()


def test_erasure_fully_removes_only_requested_consumers(spark, warehouse):
    consumers_df = create_local_df(
        spark, [("k1", 1), ("k2", 2)], "regis_key string, consumer_id bigint"
    )
    fact_rows = [
        ("t1", "k1", 1, "a"),
        ("t2", None, 3, "a"),
        ("t3", "k2", 2, "a"),
        ("t4", "k2", 2, "b"),
    ]
    fact_df = create_local_df(
        spark,
        fact_rows,
        "txn_key string, regis_key string, consumer_id bigint, feed string",
    )
    warehouse.replace("REGIS_DIM", consumers_df)
    warehouse.replace("CHILD_DIM", consumers_df.filter("consumer_id = 1"))
    warehouse.replace("RTL_TXN_FACT", fact_df, partition_by="feed")
    files_before = data_files(warehouse.root)

    requests_df = create_local_df(spark, [(1,), (3,)], "consumer_id bigint")
    expected_counts = {"RTL_TXN_FACT": (4, 2), "CHILD_DIM": (1, 1), "REGIS_DIM": (2, 1)}
    assert erase_consumers(warehouse, requests_df) == expected_counts
    files_after = data_files(warehouse.root)
    assert [file.split("/")[-2] for file in files_before & files_after] == ["feed=b"]
    assert_rows(
        warehouse.read("RTL_TXN_FACT"),
        [("t1", None, None, "a"), ("t2", None, None, "a"), *fact_rows[2:]],
    )
    assert_rows(warehouse.read("REGIS_DIM"), [("k2", 2)])
    assert warehouse.read("CHILD_DIM").isEmpty()
    assert not any(
        result.rows_affected
        for result in erase_consumers(warehouse, requests_df).values()
    )
    assert data_files(warehouse.root) == files_after


def test_erasure_purges_stale_files_from_previous_runs(spark, warehouse):
    consumers_df = create_local_df(
        spark, [("k1", 1), ("k2", 2)], "regis_key string, consumer_id bigint"
    )
    for table_name in ("REGIS_DIM", "CHILD_DIM", "RTL_TXN_FACT"):
        warehouse.replace(table_name, consumers_df)
    simulate_restart()
    warehouse.replace("CHILD_DIM", consumers_df.filter("consumer_id = 2"))
    simulate_restart()
    erase_consumers(warehouse, consumers_df.filter("consumer_id = 1"))
    stored_df = spark.read.parquet(warehouse.root, recursiveFileLookup=True)
    assert_rows(stored_df, [("k2", 2)] * 3 + [(None, None)])
