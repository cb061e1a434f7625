"""Helpers for the caller's Spark session: configuration, task sizing and concurrent actions."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starload.jvm import estimated_bytes, setting_in_bytes

Result = TypeVar("Result")

# Compressed input per task. Sorting it takes about ten times as much memory.
BYTES_PER_TASK = 16 * 2**20
# Above this task count, shuffle overhead costs more than letting each task spill.
MAX_TASKS = 20_000
# Spark estimates sources without size statistics, such as database tables, at exabytes.
_UNKNOWN_BYTES = 2**55

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ROW_GROUP_SIZE_KEY = "parquet.block.size"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with Zstandard and small row groups, unless the session overrides them.

    Spark's default, Snappy, cannot compress random keys, which make up most of a fact table's size. A row
    group is read by a single task regardless of split size, so it is sized to about one task's input.
    """
    conf, writer = df.sparkSession.conf, df.write
    if not (
        conf.get(_ROW_GROUP_SIZE_KEY, None)
        or conf.get(f"spark.hadoop.{_ROW_GROUP_SIZE_KEY}", None)
    ):
        writer = writer.option(_ROW_GROUP_SIZE_KEY, BYTES_PER_TASK)
    if conf.get("spark.sql.parquet.compression.codec", None):
        return writer
    return writer.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings. A stream started inside the block keeps the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def task_count_for_work(total_work: float, work_per_task: int) -> int:
    """Return the task count needed for at most ``work_per_task`` each, capped at ``MAX_TASKS``."""
    return min(math.ceil(total_work / work_per_task), MAX_TASKS)


def task_count_for_scans(scans: Iterable[DataFrame]) -> int:
    """Return the task count for the estimated size of ``scans``, ignoring scans of unknown size."""
    sizes = map(estimated_bytes, scans)
    return task_count_for_work(
        sum(size for size in sizes if size < _UNKNOWN_BYTES), BYTES_PER_TASK
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size to limit the memory each task needs for aggregation."""
    split_size = min(BYTES_PER_TASK, setting_in_bytes(spark, _MAX_PARTITION_BYTES_KEY))
    with session_settings(spark, {_MAX_PARTITION_BYTES_KEY: str(split_size)}):
        yield


@contextmanager
def shuffles_sized_for(
    spark: SparkSession, scans: Iterable[DataFrame]
) -> Iterator[None]:
    """Temporarily scale the shuffle partition count with the size of ``scans`` to keep partitions small."""
    num_tasks = task_count_for_scans(scans)
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        ),
        _ADVISORY_PARTITION_SIZE_KEY: str(
            min(BYTES_PER_TASK, setting_in_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY))
        ),
    }
    with session_settings(spark, settings if num_tasks > 1 else {}):
        yield


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns the results in order or raises the first error.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
