"""Tests for the disk and memory footprint of loads and reports, in addition to their correctness."""

import time
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from starload.maintenance.dimension import add_surrogate_keys
from starload.operators.joins import estimate_salt_counts
from starload.retail import mart
from starload.session import session_settings
from starload.storage.scratch import materialize
from starload.streaming.batches import Progress
from starload.streaming.live_tables import LIVE_FACT_TABLE, start_fact_append
from tests.support import (
    assert_rows,
    count_jobs,
    largest_task_share,
    make_raw_df,
    collect_rows,
)

MONDAY = date(2024, 1, 1)


@pytest.mark.parametrize(
    ("codec", "bytes_per_key"), [(None, range(16, 24)), ("snappy", range(30, 45))]
)
def test_random_keys_are_stored_compactly_by_default(
    spark, staging, warehouse, codec, bytes_per_key
):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr("uuid() AS key")
    with session_settings(
        spark, {"spark.sql.parquet.compression.codec": codec} if codec else {}
    ):
        staging.stage("KEYS", keys_df, MONDAY)
        warehouse.replace("KEYS", keys_df)
        stored_dfs = [
            staging.read("KEYS"),
            warehouse.read("KEYS"),
            materialize(keys_df),
        ]
    for stored_df in stored_dfs:
        size_bytes = sum(
            Path(urlparse(file).path).stat().st_size for file in stored_df.inputFiles()
        )
        assert stored_df.count() == 20_000 and size_bytes // 20_000 in bytes_per_key


def test_load_summary_aggregates_fact_only_once(spark, warehouse, as_if_large):
    key_expr = "CASE id WHEN 0 THEN uuid() WHEN 1 THEN 'plain' END AS regis_key"
    consumers_df = materialize(
        spark.range(100).selectExpr(
            "id AS consumer_id", key_expr, "'c' || id AS country"
        )
    )
    sales_df = spark.range(3).selectExpr(
        "'SB' AS feed", f"DATE '{MONDAY}' AS ins_ts", "2.00 AS amount"
    )
    warehouse.replace("REGIS_DIM", consumers_df.dropna())
    warehouse.replace("CHILD_DIM", consumers_df.filter("consumer_id IN (1, 2)"))
    warehouse.replace("RTL_TXN_FACT", consumers_df.drop("country").crossJoin(sales_df))
    assert (
        count_jobs(spark, lambda: mart.summarize_transactions_by_load(warehouse)) == 0
    )
    expected = [("c0", 3, 0, 6), ("c1", 3, 3, 6), (None, 294, 3, 588)]
    assert_rows(
        mart.summarize_transactions_by_load(warehouse),
        [("SB", MONDAY, *row) for row in expected],
    )


def test_full_load_writes_without_buffering_all_rows(spark, warehouse):
    table_dir = Path(warehouse.location("SALES"))

    def yield_then_wait_for_file(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(table_dir.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds all its rows before it writes one")
            time.sleep(0.05)

    df = spark.range(200_000, numPartitions=1).mapInArrow(
        yield_then_wait_for_file, "id bigint"
    )
    assert warehouse.replace("SALES", df) == warehouse.read("SALES").count() == 200_000


@pytest.fixture
def sales(spark):
    """Return skewed sales: consumer 1 has a third of the rows, and every other consumer has one row."""
    id_exprs = [f"id AS {name}" for name in ("txn_id", "merchant_id", "product_id")]
    return spark.range(60_000, numPartitions=2).selectExpr(
        *id_exprs,
        "IF(id % 3 = 1, 1, id) AS consumer_id",
        f"DATE '{MONDAY}' AS txn_date",
        "1.00 AS amount",
    )


@pytest.fixture
def consumers(spark):
    return spark.range(3).selectExpr(
        "'k' || id AS regis_key", "id AS consumer_id", "'c' || id AS country"
    )


def test_load_parallelism_scales_with_staged_data_size(
    spark, sales, consumers, as_if_large, monkeypatch
):
    monkeypatch.setattr("starload.session.BYTES_PER_TASK", 8_000, raising=False)
    plan = mart.build_scratch_plan(spark, [], mart.read_target_settings("RTL_TXN_FACT"))
    plan.staging.stage("SB", sales, MONDAY)
    plan.staging.stage("OL", make_raw_df(spark, "ol_txns", [{}]), MONDAY)
    plan.warehouse.replace("REGIS_DIM", consumers)
    original_conf = spark.conf.getAll
    plan.refresh_mart(MONDAY)
    fact_df = plan.warehouse.read("RTL_TXN_FACT")
    assert collect_rows(fact_df, "regis_key") == {
        ("k0",): 1,
        ("k1",): 20_000,
        ("k2",): 1,
        (None,): 39_999,
    }
    assert max(collect_rows(fact_df.selectExpr("input_file_name()")).values()) < 4_000
    assert spark.conf.getAll == original_conf


@pytest.fixture
def small_tasks(as_if_large, monkeypatch):
    monkeypatch.setattr("starload.operators.joins.ROWS_PER_TASK", 2_000, raising=False)


@pytest.mark.parametrize(("key", "hot_rows"), [("consumer_id", 20_000), ("txn_id", 1)])
def test_dimension_join_parallelism_scales_with_fact_size(
    sales, consumers, small_tasks, key, hot_rows
):
    joined_df = mart.with_registration(
        sales.selectExpr("*", f"'k' || {key} AS regis_key"), consumers
    )
    expected = {("c0",): 1, ("c1",): hot_rows, ("c2",): 1, (None,): 59_998 - hot_rows}
    assert collect_rows(joined_df, "country") == expected
    assert largest_task_share(joined_df) < 0.07


def test_salts_every_key_exceeding_rows_per_task(sales, small_tasks):
    assert estimate_salt_counts(sales, col("txn_id") % 12).keys() == set(range(12))


def test_surrogate_key_lookup_parallelism_scales_with_row_count(
    sales, consumers, small_tasks
):
    fact_df = add_surrogate_keys(sales, consumers)
    assert collect_rows(fact_df, "regis_key") == {
        ("k0",): 1,
        ("k1",): 20_000,
        ("k2",): 1,
        (None,): 39_998,
    }
    assert largest_task_share(fact_df) < 0.07


def test_append_parallelism_scales_with_batch_size(
    spark, warehouse, sales, consumers, small_tasks, tmp_path
):
    warehouse.replace("REGIS_DIM", consumers)
    sales.write.parquet(str(tmp_path / "arrivals"))
    stream_df = spark.readStream.schema(sales.schema).parquet(
        str(tmp_path / "arrivals")
    )
    start_fact_append(
        stream_df, warehouse, Progress(str(tmp_path / "progress"))
    ).awaitTermination()
    fact_df = warehouse.read(LIVE_FACT_TABLE)
    assert collect_rows(fact_df, "regis_key") == {
        ("k0",): 1,
        ("k1",): 20_000,
        ("k2",): 1,
        (None,): 39_998,
    }
    assert max(collect_rows(fact_df.selectExpr("input_file_name()")).values()) < 4_000
