"""Helpers for comparing results and building small test inputs."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from starload.functions.frames import create_local_df
from starload.retail.tables import SCHEMAS
from starload.storage import files

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_spark_session(temp_dir: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        # Use a time zone with DST transitions; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    spark.sparkContext.setLogLevel("OFF")
    return spark


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the raw tables in ``input_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir) / f"{table}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{pattern}'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""

    def sort_key(row):
        return [(value is not None, value) for value in row]

    actual_rows = sorted(map(tuple, df.collect()), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for got, want in zip(actual_rows, expected_rows):
        matches = (
            a == b or isinstance(a, float) and math.isclose(a, b)
            for a, b in zip(got, want, strict=True)
        )
        assert all(matches), f"found {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """The frame has the columns, types and rows of the query."""
    with connect_duckdb(input_dir) as connection:
        result = connection.sql(sql)
        types = [str(type_).lower() for type_ in result.types]
        expected = [
            (name, _SPARK_TYPES.get(type_, type_))
            for name, type_ in zip(result.columns, types)
        ]
        assert df.dtypes == expected, f"found {df.dtypes}, expected {expected}"
        assert_rows(df, result.fetchall())


def make_raw_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a raw table's schema, filling omitted columns with null."""
    column_names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    assert all(row.keys() <= set(column_names) for row in rows)
    return create_local_df(
        spark,
        ([row.get(name) for name in column_names] for row in rows),
        SCHEMAS[table],
    )


def write_tables(spark: SparkSession, output_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table to ``output_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        make_raw_df(spark, table, tables.get(table, [])).write.parquet(
            str(output_dir / f"{table}.parquet")
        )
    return str(output_dir)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition to ``df`` whose task raises an error."""
    failing_df = df.sparkSession.range(1, numPartitions=1).select(
        raise_error(lit("boom"))
    )
    return df.unionByName(failing_df.toDF(df.columns[0]), allowMissingColumns=True)


def data_files(directory) -> set[str]:
    """Return the relative paths of all Parquet files under ``directory``, including hidden ones."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def simulate_restart() -> None:
    """Reset directory ownership so that everything in storage appears to come from an earlier process."""
    files._own_folders.clear()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    return len(
        spark.sparkContext.statusTracker().getJobIdsForGroup(
            run_in_job_group(spark, action)
        )
    )


def get_stage_task_counts(spark: SparkSession, group_id: str) -> set[int]:
    """Return the distinct task counts of the stages in a job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return {stage.numTasks for stage in stages if stage}


def run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` in a new job group and return the group ID."""
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files left by ``action``. Spark may clean some up at any time."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, executing ``df`` first so that it reflects adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition of ``df``."""
    partition_counts = collect_rows(df.select(spark_partition_id()))
    return max(partition_counts.values()) / partition_counts.total()


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
