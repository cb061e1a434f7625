"""Intermediate results stored in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starload.jvm import file_system, hadoop_path, qualified_uri
from starload.session import (
    compressed_parquet_writer,
    shuffles_sized_for,
    small_splits,
    task_count_for_scans,
)

_scope_steps: ContextVar[list[str] | None] = ContextVar("scope_steps", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return qualified_uri(spark, root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's scratch folder."""
    return f"{scratch_root(spark)}/starload-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage, freezes nondeterministic values and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "step")
    compressed_parquet_writer(rows).parquet(path, mode="errorifexists")
    if (scratch_paths := _scope_steps.get()) is not None:
        scratch_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, collecting its row count (as ``rows``) and the given metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def compute_with_bounded_task_size(
    report_df: DataFrame, scans: Sequence[DataFrame]
) -> DataFrame:
    """Compute a report over ``scans``, scaling the task count with the input to keep task size bounded.

    The sizing settings must be active during an action, so the report is materialized unless its input fits one task.
    """
    if task_count_for_scans(scans) <= 1:
        return report_df
    with shuffles_sized_for(report_df.sparkSession, scans), small_splits(
        report_df.sparkSession
    ):
        return materialize(report_df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch data that ``materialize`` wrote inside the block.

    Use for work that persists its output elsewhere, such as a single load or streaming micro-batch.
    """
    scratch_paths: list[str] = []
    token = _scope_steps.set(scratch_paths)
    try:
        yield
    finally:
        _scope_steps.reset(token)
        for scratch_path in scratch_paths:
            path = hadoop_path(spark, scratch_path)
            file_system(spark, path).delete(path, True)


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Observe the row count (as ``rows``) and the given metrics during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, count("*").alias("rows"), *metric_exprs),
        observation,
    )
