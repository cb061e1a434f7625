"""Test each stream with two input batches, a restart in between, and a replay of the last micro-batch."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from starload.functions.frames import create_local_df
from starload.maintenance.changes import TransactionTable
from starload.maintenance.dimension import RegistrationDimension
from starload.retail.tables import SCHEMAS
from starload.streaming import feeds, live_tables, postings
from starload.streaming.batches import Progress, read_file_stream
from tests.support import assert_rows, make_raw_df, collect_rows

DAY = date(2023, 3, 10)
NOON = datetime(2023, 3, 10, 12)


class StreamHarness:
    def __init__(self, spark, root: Path):
        self.spark, self.root, self.count = spark, root, 0
        self.progress = Progress(
            str(root / "progress"), settings={"spark.sql.shuffle.partitions": "2"}
        )

    def add(self, table: str, columns: str, *rows: tuple):
        """Write rows to the table's landing directory and return a streaming DataFrame that reads it."""
        self.count += 1
        df = make_raw_df(
            self.spark, table, [dict(zip(columns.split(), row)) for row in rows]
        )
        df.coalesce(1).write.parquet(str(self.root / table / str(self.count)))
        return read_file_stream(self.spark, str(self.root / table), SCHEMAS[table])

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
        commits_dir = self.root / "progress/commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def deliveries(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_each_landed_file_is_staged_once(staging, deliveries, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(load_date: date):
        monkeypatch.setattr(feeds, "today", lambda _: load_date)
        query = feeds.start_feed_staging(
            staging, "OL", str(landing_dir), ["a", "b"], deliveries.progress
        )
        query.awaitTermination()

    (landing_dir / "1.csv").write_text("a|b\n1|2\n1|2\n")
    run_stream(DAY)
    (landing_dir / "2.csv").write_text("b|a\n9|9\n")
    (landing_dir / "3.csv").write_text("\na|b\n3\n")
    os.utime(landing_dir / "3.csv", (1e9, 1e9))
    run_stream(DAY + timedelta(1))
    deliveries.forget_last_batch()
    run_stream(DAY + timedelta(2))
    assert_rows(
        staging.read("OL"),
        [("1.csv", "1", "2", DAY)] * 2 + [("3.csv", "3", None, DAY + timedelta(1))],
    )
    assert_rows(staging.rejected_files("OL").read().select("file_name"), [("2.csv",)])


def test_duplicates_are_dropped_regardless_of_lateness(warehouse, deliveries):
    def run_stream(*rows):
        online_df = deliveries.add("ol_txns", "txn_id sent_at amount", *rows)
        feeds.start_online_dedup(
            online_df, warehouse, deliveries.progress
        ).awaitTermination()

    run_stream(
        ("1", str(NOON), None),
        ("1", str(NOON), None),
        ("2", "2030-01-01 00:00:00", "1"),
    )
    run_stream((" 01", str(NOON), "N/A"), ("1", str(NOON), "2.5"), ("3", "soon", "1"))
    deliveries.forget_last_batch()
    run_stream()
    assert_rows(
        warehouse.read("ONLINE_VERSIONS").select("txn_id", "amount"),
        [(1, None), (1, 2.5), (2, 1)],
    )
    assert_rows(
        warehouse.read("ONLINE_VERSIONS_QUARANTINE").select("txn_id", "sent_at"),
        [("3", "soon")],
    )


@pytest.mark.parametrize("large_dimension", [False, True])
def test_appended_fact_rows_keep_their_keys(
    request, spark, warehouse, deliveries, large_dimension
):
    if large_dimension:
        request.getfixturevalue("as_if_large")

    def run_stream(*rows):
        sales_df = deliveries.add("sb_txns", "txn_id consumer_id", *rows)
        live_tables.start_fact_append(
            sales_df, warehouse, deliveries.progress
        ).awaitTermination()
        return collect_rows(
            warehouse.read(live_tables.LIVE_FACT_TABLE),
            "txn_id",
            "regis_key",
            "txn_key",
        )

    warehouse.replace(
        "REGIS_DIM",
        create_local_df(spark, [("k7", 7)], "regis_key string, consumer_id bigint"),
    )
    initial_rows = run_stream((1, 7), (2, None))
    final_rows = run_stream((3, 8), (4, 7))
    deliveries.forget_last_batch()
    assert initial_rows < final_rows == run_stream()
    assert sorted(row[:2] for row in final_rows.elements()) == [
        (1, "k7"),
        (2, None),
        (3, None),
        (4, "k7"),
    ]
    assert len({key for _, _, key in final_rows}) == 4


def test_late_row_updates_revenue_for_its_business_date(warehouse, deliveries):
    def run_stream(*rows):
        sales_df = deliveries.add(
            "sb_txns", "merchant_id txn_date amount created_at", *rows
        )
        live_tables.start_daily_revenue(
            sales_df, warehouse, deliveries.progress
        ).awaitTermination()

    run_stream(
        (None, DAY, Decimal(2), NOON), (1, DAY, None, NOON), (1, None, Decimal(9), NOON)
    )
    run_stream((None, DAY, Decimal(-5), NOON + timedelta(400)))
    deliveries.forget_last_batch()
    run_stream()
    assert_rows(
        warehouse.read(live_tables.LIVE_REVENUE_TABLE),
        [(None, DAY, 2, -3, 1), (1, DAY, 1, 0, 0)],
    )


def test_dimension_upsert_ignores_stale_updates(warehouse, deliveries):
    dimension = RegistrationDimension(warehouse)

    def run_stream(*rows):
        updates_df = deliveries.add(
            "cp_registrations", "consumer_id country updated_at", *rows
        )
        live_tables.start_dimension_upsert(
            updates_df, dimension, deliveries.progress
        ).awaitTermination()
        return collect_rows(dimension.read(), "consumer_id", "regis_key")

    initial_keys = run_stream(("1", "DE", str(NOON)), ("2", "FR", None))
    final_keys = run_stream(
        ("1", "ZA", "2020-01-01 00:00:00"), ("2", "AT", str(NOON)), ("3", None, None)
    )
    deliveries.forget_last_batch()
    assert initial_keys < final_keys == run_stream()
    assert_rows(
        dimension.read().select("consumer_id", "country"),
        [(1, "DE"), (2, "AT"), (3, None)],
    )


def test_cdc_merge_restores_deleted_row_only_for_newer_change(warehouse, deliveries):
    transactions = TransactionTable(warehouse)

    def run_stream(*rows):
        changes_df = deliveries.add(
            "sb_txn_changes", "change_id op txn_id merchant_id", *rows
        )
        live_tables.start_cdc_merge(
            changes_df, transactions, deliveries.progress
        ).awaitTermination()

    run_stream((5, "D", 1, 9), (6, "D", 2, None))
    run_stream((4, "I", 1, 7), (7, "I", 2, 8), (7, "I", 2, 8))
    deliveries.forget_last_batch()
    run_stream()
    stored_df = transactions.table.read().select(
        "txn_id", "last_change_id", "deleted", "merchant_id"
    )
    assert_rows(stored_df, [(1, 5, True, None), (2, 7, False, 8)])


def test_posting_match_window_is_exactly_seven_days_across_dst_change(
    warehouse, deliveries
):
    def run_stream(sales, ledger_entries):
        sales_df = deliveries.add("sb_txns", "txn_id created_at", *sales)
        postings_df = deliveries.add("txn_fct", "id txn_id posted_at", *ledger_entries)
        postings.start_ledger_match(
            sales_df, postings_df, warehouse, deliveries.progress
        ).awaitTermination()

    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    run_stream(
        [(1, NOON), (2, NOON + week - microsecond)],
        [
            (10, 1, NOON),
            (11, 1, NOON - microsecond),
            (12, 1, NOON + week - microsecond),
        ],
    )
    late_entries = [
        (12, 1, NOON + week - microsecond),
        (13, 1, NOON + week),
        (14, 1, NOON + week + microsecond),
        (15, None, NOON + week),
    ]
    run_stream([], [*late_entries, (16, 1, None)])
    deliveries.forget_last_batch()
    run_stream([], [])
    matches_df = warehouse.read(postings.LEDGER_MATCHES).select(
        "posting_id", "lag_seconds"
    )
    assert_rows(matches_df, [(10, 0), (12, 604_799), (13, 604_800)])


def test_pre_epoch_timestamps_are_not_dropped_as_late(warehouse, deliveries):
    times = [datetime(1, 1, 1), datetime(1970, 1, 1), NOON]
    sales_df = deliveries.add("sb_txns", "txn_id created_at", *enumerate(times))
    postings_df = deliveries.add(
        "txn_fct", "id txn_id posted_at", *((i, i, ts) for i, ts in enumerate(times))
    )
    postings.start_ledger_match(
        sales_df, postings_df, warehouse, deliveries.progress
    ).awaitTermination()
    assert_rows(
        warehouse.read(postings.LEDGER_MATCHES).select("posting_id"), [(0,), (1,), (2,)]
    )


@pytest.mark.parametrize(
    "job",
    [
        feeds.stream_online_dedup,
        live_tables.stream_fact_append,
        live_tables.stream_merchant_daily_revenue,
        live_tables.stream_regis_dim_upsert,
        live_tables.stream_txn_change_apply,
        postings.stream_ledger_match,
    ],
)
def test_streaming_job_handles_empty_input(spark, warehouse, tmp_path, job):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    warehouse.replace("REGIS_DIM", RegistrationDimension(warehouse).read())
    assert job(spark, str(tmp_path), warehouse).isEmpty()


def test_backlog_can_be_processed_one_file_per_batch(spark, deliveries):
    for i in range(3):
        deliveries.add("merchants", "id", (i,))
    stream_df = read_file_stream(
        spark, str(deliveries.root / "merchants"), "id bigint", files_per_batch=1
    )
    row_counts = {}
    query = deliveries.progress.start(
        stream_df, lambda df, name: row_counts.update({name: df.count()})
    )
    query.awaitTermination()
    assert list(row_counts.values()) == [1, 1, 1]


def test_late_row_from_either_stream_is_matched_exactly_once(warehouse, deliveries):
    def run_stream(sales, ledger_entries):
        sales_df = deliveries.add("sb_txns", "txn_id created_at", *sales)
        postings_df = deliveries.add("txn_fct", "id txn_id posted_at", *ledger_entries)
        postings.start_ledger_match(
            sales_df, postings_df, warehouse, deliveries.progress
        ).awaitTermination()

    sales = [(i, NOON + timedelta(i)) for i in range(40)]
    ledger_entries = [(i, i, ts + timedelta(7)) for i, ts in sales]
    future_ts = NOON + timedelta(900)
    run_stream(
        [*sales[::2], (99, future_ts)], [*ledger_entries[1::2], (99, 99, future_ts)]
    )
    run_stream(
        sales[1::2],
        [
            *ledger_entries[::2],
            ledger_entries[0],
            ledger_entries[1],
            (99, 99, future_ts),
        ],
    )
    deliveries.forget_last_batch()
    run_stream([], [])
    assert_rows(
        warehouse.read(postings.LEDGER_MATCHES).select("posting_id"),
        zip([*range(40), 99]),
    )
