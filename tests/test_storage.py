from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import isnull, lit

from starload.functions.frames import create_local_df
from starload.maintenance.housekeeping import table_compaction
from starload.operators.merge import append_batch_idempotently, upsert
from starload.storage import table as table_module
from starload.storage.compaction import required_file_count, write_compacted
from starload.storage.files import Folder
from starload.storage.scratch import materialize, scratch_root, scratch_scope
from starload.storage.staging import StagingArea
from starload.storage.table import Layout, ParquetTable
from starload.storage.warehouse import UnstorableColumns, build_table_swap_statements
from tests.support import (
    assert_rows,
    data_files,
    with_failing_task,
    count_jobs,
    simulate_restart,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_load_replaces_all_previous_partitions_and_schema(spark, staging):
    staging.stage("OL", spark.range(2), MONDAY)
    assert (
        staging.stage("OL", spark.sql("SELECT 'stale' AS INS_TS, 'x' AS name"), TUESDAY)
        == 1
    )
    for staged_df in (staging.read("OL"), spark.read.parquet(f"{staging.root}/OL")):
        assert staged_df.dtypes == [("name", "string"), ("ins_ts", "date")]
        assert_rows(staged_df, [("x", TUESDAY)])
    assert [path.name for path in Path(staging.root, "OL").glob("ins_ts=*")] == [
        "ins_ts=2024-01-02"
    ]


def test_empty_source_remains_readable(spark, staging):
    staging.stage("OL", spark.range(2), MONDAY)
    assert staging.stage("OL", spark.range(0), MONDAY) == 0
    assert staging.read("OL").dtypes == [("id", "bigint"), ("ins_ts", "date")]
    assert staging.read("OL").isEmpty()


@pytest.mark.parametrize("day", [MONDAY, TUESDAY])
def test_failed_write_preserves_previous_load(spark, staging, day):
    staging.stage("OL", spark.range(1), MONDAY)
    with pytest.raises(SparkRuntimeException):
        staging.stage(
            "OL", with_failing_task(spark.range(50).withColumn("new", lit(1))), day
        )
    assert_rows(staging.read("OL"), [(0, MONDAY)])


@pytest.mark.parametrize(
    ("owner", "step", "expected"),
    [(StagingArea, "_record", (0, MONDAY)), (StagingArea, "_keep_only", (5, TUESDAY))],
)
def test_crash_after_write_leaves_exactly_one_load_visible(
    spark, staging, monkeypatch, owner, step, expected
):
    staging.stage("OL", spark.range(1), MONDAY)
    monkeypatch.setattr(owner, step, lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        staging.stage("OL", spark.range(5, 6), TUESDAY)
    assert_rows(staging.read("OL"), [expected])


def test_control_file_survives_interrupted_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_json("note", 1)
    folder.write_json("note", 2)
    (tmp_path / "note").write_bytes(b"")
    assert folder.read_json("note") == 2 and folder.entries() == ["note"]
    assert folder.read_json("absent") is None


def test_keep_history_overwrites_only_loaded_partition(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path), keep_history=True)
    staging.stage("SB", spark.range(1), MONDAY)
    monday_files = data_files(tmp_path)
    staging.stage("SB", spark.range(5), TUESDAY)
    staging.stage("SB", spark.range(7, 8), TUESDAY)
    assert_rows(staging.read("SB"), [(0, MONDAY), (7, TUESDAY)])
    assert all(
        "2024-01-02" in file for file in staging.read("SB", TUESDAY).inputFiles()
    )
    staging.stage("SB", spark.range(0), TUESDAY)
    assert staging.read("SB", TUESDAY).isEmpty()
    assert data_files(tmp_path) == monday_files
    assert staging.load_dates("SB") == [MONDAY, TUESDAY]


def test_schema_evolution_preserves_earlier_partition_schemas(spark, tmp_path):
    staging = StagingArea(spark, str(tmp_path), keep_history=True)
    staging.stage(
        "OL",
        spark.sql("SELECT 1 AS code, 2 AS size, 'x' AS dropped, array(1) AS tags"),
        MONDAY,
    )
    staging.stage(
        "OL",
        spark.sql("SELECT 'A1' AS CODE, 2.5D AS size, 'none' AS tags, 3 AS added"),
        TUESDAY,
    )
    assert_rows(staging.read("OL", MONDAY), [(1, 2, "x", [1], MONDAY)])
    assert_rows(staging.read("OL", TUESDAY), [("A1", 2.5, "none", 3, TUESDAY)])
    assert_rows(
        staging.read("OL"),
        [("1", 2.0, "x", "[1]", MONDAY, None), ("A1", 2.5, None, "none", TUESDAY, 3)],
    )


def test_rerun_interrupted_during_partition_overwrite_loses_no_data(
    spark, staging, monkeypatch
):
    staging.stage("OL", spark.range(1), MONDAY)
    original_read = StagingArea.read
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(
            StagingArea, "read", lambda *args: with_failing_task(original_read(*args))
        )
        staging.stage("OL", spark.range(5, 6), MONDAY)
    assert_rows(staging.read("OL"), [(5, MONDAY)])
    staging.stage("OL", staging.read("OL").selectExpr("id + 1 AS id"), MONDAY)
    assert_rows(spark.read.parquet(f"{staging.root}/OL"), [(6, MONDAY)])


def test_externally_staged_directory_can_be_read_and_replaced(spark, staging):
    external_df = spark.range(2).withColumn("ins_ts", lit(MONDAY))
    external_df.write.partitionBy("ins_ts").parquet(f"{staging.root}/OL")
    assert_rows(staging.read("OL", MONDAY), [(0, MONDAY), (1, MONDAY)])
    staging.stage("OL", staging.read("OL").filter("id = 1"), TUESDAY)
    assert_rows(staging.read("OL"), [(1, TUESDAY)])


@pytest.mark.parametrize("name", ["", ".", "..", "../OL", "a/b", "_runs", "*"])
def test_staging_rejects_unsafe_source_names(spark, staging, name):
    with pytest.raises(ValueError, match="not a usable name"):
        staging.stage(name, spark.range(1), MONDAY)


def test_replace_handles_special_characters_and_nulls_in_partition_values(
    spark, tmp_path
):
    values = ["a b", "a/b", "it's", "100%", "x=y", "[*]", "back\\slash", None]
    df = create_local_df(spark, enumerate(values), "id int, kind string")
    table = ParquetTable(spark, str(tmp_path), Layout("kind"))
    table.replace(df)
    assert_rows(table.read({"[*]", "a/b"}), [(1, "a/b"), (5, "[*]")])
    table.replace(table.read().filter("id IN (1, 3)"))
    assert_rows(table.read(), [(1, "a/b"), (3, "100%")])


def test_rewrite_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), Layout("half", "id DIV 2"))
    table.replace(spark.range(4))
    with pytest.raises(ValueError, match="outside the partitions"):
        table.rewrite(spark.range(1, 3), {"0"})
    assert table.read().count() == 4


def test_batch_append_is_idempotent(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    for _ in range(2):
        table.append(spark.range(5, 6), "one")
    assert table.has_batch("one") and not table.has_batch("two")
    assert_rows(table.read(), [(0,), (5,)])
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.sql("SELECT 'x' AS id"))
    table.replace(spark.range(9, 10))
    assert_rows(table.read(), [(9,)])


def test_replace_runs_one_job_regardless_of_batch_count(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    for i in range(5):
        table.append(spark.range(i, i + 1))
    assert (
        count_jobs(spark, lambda: table.replace(spark.range(9, 10, numPartitions=1)))
        == 1
    )
    assert len(data_files(tmp_path)) == 1


def test_previous_run_snapshot_remains_readable_after_replace(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    simulate_restart()
    table.replace(spark.range(9, 10))
    assert_rows(snapshot_df, [(0,), (1,), (2,)])
    table.purge()
    assert_rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [(9,)])


def test_plain_parquet_directory_is_read_only(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "T"))
    table = ParquetTable(spark, str(tmp_path / "T"))
    with pytest.raises(ValueError, match="not a table"):
        table.replace(spark.range(5))
    assert_rows(table.read(), [(0,)])


def test_upsert_keeps_latest_change_and_compaction_removes_superseded_rows(
    spark, tmp_path
):
    def make_df(*rows):
        return create_local_df(spark, rows, "id int, value string")

    table = ParquetTable(spark, str(tmp_path), Layout(order="id"))
    table.replace(make_df((1, "a"), (2, "a"), (3, "a"), (None, "a")))
    for batch_df in (
        make_df((1, "b"), (2, None), (None, "b")),
        make_df((1, None), (2, "c"), (4, "c")),
    ):
        upsert(table, batch_df, ["id"], remove=isnull("value"))
    table.append(make_df((5, "d")))
    expected = [(2, "c"), (3, "a"), (4, "c"), (5, "d"), (None, "b")]
    assert_rows(table.read(), expected)
    simulate_restart()
    assert_rows(
        table_compaction(spark, table.path).drop("data_files"),
        [("before", 11), ("after", 5)],
    )
    assert_rows(table.read(), expected)
    assert len(data_files(tmp_path)) == 1


def test_compaction_limits_batch_directories_and_preserves_idempotency(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_BATCHES", 3)
    table = ParquetTable(spark, str(tmp_path))
    for i in range(5):
        appended_counts = [
            append_batch_idempotently(table, spark.range(i, i + 1), f"b{i}")
            for _ in range(2)
        ]
        assert (
            appended_counts == [1, 0]
            and len(list(tmp_path.glob("*/load_batch=*"))) <= 3
        )
    assert_rows(table.read(), zip(range(5)))


def test_table_swap_uses_one_statement_without_transactional_renames():
    first_statement, *_ = build_table_swap_statements(
        "jdbc:mysql://host/shop", "T_side", "T", replaces=True
    )
    assert first_statement == "RENAME TABLE T TO T_side_old, T_side TO T"


@pytest.mark.parametrize(("rows", "files"), [(0, 1), (100, 1), (101, 2), (250, 3)])
def test_compaction_writes_requested_file_count(spark, tmp_path, rows, files):
    write_compacted(spark.range(500), str(tmp_path), 5)
    result_df = write_compacted(
        spark.range(rows), str(tmp_path), required_file_count(rows, rows_per_file=100)
    )
    assert len(data_files(tmp_path)) == files
    assert_rows(result_df, [(i,) for i in range(rows)])


def test_refresh_overwrites_rows_and_schema(spark, any_warehouse):
    assert not any_warehouse.holds("T")
    any_warehouse.replace("T", spark.sql("SELECT 'old' AS A, 1 AS B"))
    assert any_warehouse.holds("T")
    assert any_warehouse.replace("T", spark.range(3).toDF("ID")) == 3
    assert_rows(any_warehouse.query("SELECT MAX(ID) AS TOP FROM T"), [(2,)])
    any_warehouse.replace("T", any_warehouse.read("T").filter("ID > 0"))
    assert_rows(any_warehouse.read("T"), [(1,), (2,)])
    assert any_warehouse.replace("T", spark.range(0).toDF("OTHER")) == 0
    assert (
        any_warehouse.read("T").columns == ["OTHER"]
        and any_warehouse.read("T").isEmpty()
    )


def test_rejected_or_failed_refresh_leaves_table_unchanged(spark, any_warehouse):
    any_warehouse.replace("T", spark.range(1))
    for columns in ("array(make_interval(1)) AS a", "NULL AS a", "1 AS a, 2 AS A"):
        with pytest.raises(UnstorableColumns):
            any_warehouse.replace("T", spark.sql(f"SELECT {columns}"))
    with pytest.raises(SparkRuntimeException):
        any_warehouse.replace("T", with_failing_task(spark.range(5)))
    assert_rows(any_warehouse.read("T"), [(0,)])


def test_scratch_scope_cleans_up_only_its_own_materializations(spark):
    def get_input_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_input_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_input_dir(materialize(spark.range(1)))
        assert scoped_dir.is_relative_to(urlparse(scratch_root(spark)).path)
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
