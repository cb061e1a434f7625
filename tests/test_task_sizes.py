"""Test that report and merge parallelism scales with table size instead of using the session's fixed setting."""

import pytest

from starload.maintenance import dimension
from starload.plans.plan import LoadPlan
from starload.plans.targets import Target
from starload.quality.keys import mart_key_audit
from starload.retail import mart
from starload.retail.tables import AS_OF
from starload.session import session_settings, small_splits
from starload.storage.scratch import materialize
from starload.streaming.batches import Progress
from starload.streaming.live_tables import LIVE_FACT_TABLE, start_fact_append
from tests.support import (
    assert_rows,
    run_in_job_group,
    count_jobs,
    largest_task_share,
    collect_rows,
    get_stage_task_counts,
)

SESSION_TASKS = 11
CONSUMERS = 20_000


@pytest.fixture(autouse=True)
def small_tasks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("starload.session.BYTES_PER_TASK", 12_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(SESSION_TASKS)}):
        original_conf = spark.conf.getAll
        yield
        assert spark.conf.getAll == original_conf


@pytest.fixture
def consumers(spark):
    profile_exprs = ["'n' AS consumer_name", "'DE' AS country", "'VALUE' AS segment"]
    ids_df = spark.range(CONSUMERS, numPartitions=1)
    return ids_df.selectExpr(
        "sha2(string(id), 256) AS regis_key",
        "xxhash64(id) AS consumer_id",
        *profile_exprs,
    )


@pytest.fixture
def star(warehouse, consumers):
    """Build a star schema with one child and two identical sale rows per consumer."""
    children_df = consumers.selectExpr(
        "consumer_id AS child_key", "consumer_id", "1 AS child_no"
    )
    sale_exprs = [
        "consumer_id AS txn_key",
        "regis_key",
        "consumer_id",
        "'SB' AS feed",
        "1.50 AS amount",
    ]
    warehouse.replace("REGIS_DIM", consumers)
    warehouse.replace("CHILD_DIM", children_df)
    warehouse.replace(
        "RTL_TXN_FACT", consumers.union(consumers).selectExpr(*sale_exprs)
    )
    return warehouse


def assert_parallelism_increased(spark, job_group):
    task_counts = get_stage_task_counts(spark, job_group)
    assert SESSION_TASKS not in task_counts and max(task_counts) > SESSION_TASKS


def assert_rows_and_parallelism_increased(spark, build_report, expected):
    assert_parallelism_increased(
        spark, run_in_job_group(spark, lambda: assert_rows(build_report(), expected))
    )


def test_key_audit_scales_parallelism(spark, star):
    expected = [
        ("REGIS_DIM", "unique key", CONSUMERS, 0),
        ("REGIS_DIM", "one row per consumer", CONSUMERS, 0),
        ("CHILD_DIM", "unique key", CONSUMERS, 0),
        ("CHILD_DIM", "one row per child", CONSUMERS, 0),
        ("CHILD_DIM", "consumer found", CONSUMERS, 0),
        ("RTL_TXN_FACT", "unique key", 2 * CONSUMERS, 2 * CONSUMERS),
        ("RTL_TXN_FACT", "consumer found", 2 * CONSUMERS, 0),
        ("RTL_TXN_FACT", "consumer keyed", 2 * CONSUMERS, 0),
    ]
    assert_rows_and_parallelism_increased(
        spark, lambda: mart_key_audit(spark, "", star), expected
    )


@pytest.mark.parametrize("any_warehouse", ["database"], indirect=True)
def test_tables_of_unknown_size_are_not_treated_as_large(spark, any_warehouse):
    columns = ("regis_key", "child_key", "txn_key", "consumer_id", "child_no")
    for table in ("REGIS_DIM", "CHILD_DIM", "RTL_TXN_FACT"):
        any_warehouse.replace(
            table, spark.range(1).selectExpr(*(f"id AS {name}" for name in columns))
        )
    jobs_per_read = count_jobs(spark, lambda: any_warehouse.read("REGIS_DIM"))
    assert (
        count_jobs(spark, lambda: mart_key_audit(spark, "", any_warehouse))
        == 3 * jobs_per_read
    )


def test_revenue_by_country_scales_parallelism(spark, star):
    expected = [("DE", "SB", 2 * CONSUMERS, 3 * CONSUMERS)]
    assert_rows_and_parallelism_increased(
        spark, lambda: mart.revenue_by_country(star), expected
    )


def test_segment_overview_scales_parallelism(spark, star):
    expected = [("VALUE", CONSUMERS, CONSUMERS, 2 * CONSUMERS, 3 * CONSUMERS)]
    assert_rows_and_parallelism_increased(
        spark, lambda: mart.segment_overview(star), expected
    )


@pytest.fixture
def sales(consumers):
    """Return one sale for each consumer."""
    id_exprs = [
        f"consumer_id AS {name}"
        for name in ("txn_id", "consumer_id", "merchant_id", "product_id")
    ]
    return consumers.selectExpr(
        *id_exprs, "DATE '2024-01-01' AS txn_date", "CAST(1 AS decimal(18,2)) AS amount"
    )


def test_placeholder_load_and_resolution_scale_parallelism(
    spark, warehouse, consumers, sales, tmp_path
):
    sales.write.parquet(str(tmp_path / "sb_txns.parquet"))
    warehouse.replace(
        "EDITS", consumers.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS updated_at")
    )
    consumer_ids = [row.consumer_id for row in consumers.collect()]

    def load_and_resolve():
        dimension.placeholder_fact_load(spark, str(tmp_path), warehouse)
        return dimension.resolve_placeholders(
            warehouse, warehouse.read("EDITS").filter("consumer_id > 0")
        )

    expected = [
        (consumer_id, "resolved" if consumer_id > 0 else "placeholder", None, 1)
        for consumer_id in consumer_ids
    ]
    assert_rows_and_parallelism_increased(spark, load_and_resolve, expected)


def test_streaming_dimension_lookup_scales_parallelism(
    spark, star, consumers, sales, tmp_path
):
    sales.limit(50).write.parquet(str(tmp_path / "arrivals"))
    sales_stream_df = spark.readStream.schema(sales.schema).parquet(
        str(tmp_path / "arrivals")
    )
    query = start_fact_append(
        sales_stream_df, star, Progress(str(tmp_path / "progress"))
    )
    query.awaitTermination()
    key_columns = ["consumer_id", "regis_key"]
    assert_rows(
        star.read(LIVE_FACT_TABLE).select(*key_columns),
        consumers.select(*key_columns).take(50),
    )
    assert_parallelism_increased(spark, str(query.runId))


def test_single_large_file_is_split_across_tasks(spark, staging, warehouse, consumers):
    staging.stage("CONSUMERS", consumers, AS_OF)
    warehouse.replace("CONSUMERS", consumers)
    for stored_df in (
        staging.read("CONSUMERS"),
        warehouse.read("CONSUMERS"),
        materialize(consumers),
    ):
        assert len(stored_df.inputFiles()) == 1 and stored_df.count() == CONSUMERS
        with small_splits(spark):
            assert largest_task_share(stored_df) < 0.05


def test_materialize_respects_session_row_group_size(spark, consumers):
    with session_settings(spark, {"parquet.block.size": str(2**27)}), small_splits(
        spark
    ):
        assert largest_task_share(materialize(consumers)) == 1


def test_load_scales_staging_read_parallelism(staging, warehouse, consumers):
    staging.stage("EDITS", consumers, AS_OF)
    target = Target(
        "READERS", "SELECT spark_partition_id() AS task FROM EDITS", staged="EDITS"
    )
    LoadPlan(staging, warehouse, targets=[target]).refresh_mart(AS_OF)
    rows_by_task = collect_rows(warehouse.read("READERS"))
    assert (
        rows_by_task.total() == CONSUMERS
        and max(rows_by_task.values()) < 0.05 * CONSUMERS
    )


def test_load_scales_dimension_join_parallelism(staging, warehouse, consumers, sales):
    warehouse.replace("DIM", consumers)
    staging.stage("SB", sales.limit(200).select("consumer_id"), AS_OF)
    query = "SELECT regis_key, spark_partition_id() AS task FROM SB LEFT JOIN DIM USING (consumer_id)"
    target = Target("KEYED", query, staged="SB", stored="DIM")
    LoadPlan(staging, warehouse, targets=[target]).refresh_mart(AS_OF)
    matched_rows_by_task = collect_rows(warehouse.read("KEYED").dropna(), "task")
    assert (
        matched_rows_by_task.total() == 200
        and len(matched_rows_by_task) > SESSION_TASKS
    )
