"""Skew-resistant joins."""

import math
from collections.abc import Hashable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from starload.functions.frames import create_local_df
from starload.functions.text import quoted
from starload.jvm import is_broadcastable
from starload.session import get_shuffle_partitions, task_count_for_work

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# A join sorts each task's rows, which takes 100-200 MB at this row count.
ROWS_PER_TASK = 1_000_000
HOT_KEY_SAMPLE = 0.01
# A key with fewer samples than this has too few rows to cause a straggler task.
MIN_HOT_SAMPLES = 10
# Salts are hash partitioned, so a single salt per task's worth of rows would load the tasks unevenly.
_SALTS_PER_SHARE = 32

# Excludes floating-point types, whose sums can differ when a task is retried.
_SALTABLE_TYPES = (IntegralType, DecimalType, StringType, DateType, TimestampNTZType)


def salted_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Compute ``rows.join(table, key, how)``, handling hot keys (including null) in ``rows`` but not ``table``.

    A table within the session's broadcast threshold is left for Spark to broadcast. Otherwise, sampling
    identifies keys with more rows than an average task. Their rows are salted, with more salts for hotter
    keys, and the matching table rows are replicated for each salt. Sampling never affects the result,
    but it requires an extra pass: materialize ``rows`` first if it is expensive to compute. The sample also
    estimates the row count, so larger inputs get more tasks instead of larger ones.

    Adaptive query execution (AQE) does not handle this reliably. It won't split a skewed join if one side
    is an aggregate or its partitioning is reused, and above 2,000 partitions it sees only average sizes.
    """
    key = list(key)
    if is_broadcastable(table) or (how == "inner" and is_broadcastable(rows)):
        return rows.join(table, key, how)
    key_hash = xxhash64(*map(quoted, key))
    # Equal values of different types hash differently, so keys with mismatched types are not salted.
    key_types_match = all(
        rows.schema[name].dataType == table.schema[name].dataType for name in key
    )
    num_tasks, salt_counts = (
        _estimate_tasks_and_salts(rows, key_hash) if key_types_match else (0, {})
    )
    if not salt_counts:
        return _join_with_min_partitions(rows, table, key, how, num_tasks)

    # Safe to broadcast: there are fewer hot keys than tasks, regardless of data size.
    hot_keys_df = broadcast(
        create_local_df(
            rows.sparkSession, salt_counts.items(), "_hot bigint, _salts int"
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = df.join(hot_keys_df, key_hash == col("_hot"), "left")
        return flagged_df.withColumn("_salt", salt).drop("_hot", "_salts")

    # The salt doesn't depend on row order, so a retried task sends each row to the same partition.
    salt_columns = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _SALTABLE_TYPES)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = with_salt(
        rows, pmod(F.hash(spark_partition_id(), *salt_columns), num_salts)
    )
    replicated_df = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return _join_with_min_partitions(
        salted_df, replicated_df, [*key, "_salt"], how, num_tasks
    ).drop("_salt")


def _join_with_min_partitions(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: JoinType,
    min_partitions: int,
) -> DataFrame:
    """Join using at least ``min_partitions`` partitions, which AQE might otherwise coalesce to one per core."""
    spark = rows.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    if min_partitions > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        rows, table = (
            df.repartition(max(min_partitions, shuffle_partitions), *map(quoted, key))
            for df in (rows, table)
        )
    return rows.join(table, key, how)


def estimate_salt_counts(rows: DataFrame, key_expr: Column) -> dict[Hashable, int]:
    """Return the salt count for each key, including null, with more sampled rows than an average task."""
    return _estimate_tasks_and_salts(rows, key_expr)[1]


def _estimate_tasks_and_salts(
    rows: DataFrame, key_expr: Column
) -> tuple[int, dict[Hashable, int]]:
    """Estimate the minimum task count and the salt count for each hot key from a single sample."""
    shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
    sample_df = rows.select(key_expr.alias("value")).sample(
        fraction=HOT_KEY_SAMPLE, seed=0
    )
    counts_df = sample_df.rollup("value").agg(
        count("*").alias("times"), grouping("value").alias("is_total")
    )
    ranked_df = counts_df.orderBy(desc("is_total"), desc("times"), "value")
    top_counts = ranked_df.take(shuffle_partitions)
    if not top_counts:
        return 0, {}
    num_tasks = task_count_for_work(top_counts[0].times / HOT_KEY_SAMPLE, ROWS_PER_TASK)
    samples_per_task = top_counts[0].times / max(num_tasks, shuffle_partitions)
    if num_tasks > shuffle_partitions and top_counts[-1].times > samples_per_task:
        top_counts = ranked_df.take(num_tasks)
    return num_tasks, {
        row.value: math.ceil(_SALTS_PER_SHARE * row.times / samples_per_task)
        for row in top_counts[1:]
        if row.times > max(samples_per_task, MIN_HOT_SAMPLES)
    }


def join_and_drop_ids(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, suffix: str = ""
) -> DataFrame:
    """Inner join on ``left_key = right_key`` and drop all ``id`` columns (case-insensitive), even join keys.

    Null keys never match and duplicate keys fan out. Pass the skewed side as ``left``.
    Self-joins are supported. ``suffix`` is appended to right-side column names that collide with
    left-side names, so the result can be written.
    """
    left_columns = [name for name in left.columns if name.lower() != "id"]
    right_columns = [name for name in right.columns if name.lower() != "id"]

    def prepare_join_side(
        df: DataFrame, key: str, columns: list[str], prefix: str
    ) -> DataFrame:
        prefixed_columns = (
            f"{quoted(name)} AS {quoted(prefix + name)}" for name in columns
        )
        return df.selectExpr(f"{quoted(key)} AS join_key", *prefixed_columns)

    joined_df = salted_join(
        prepare_join_side(left, left_key, left_columns, "left_"),
        prepare_join_side(right, right_key, right_columns, "right_"),
        ["join_key"],
    )
    existing_names = {name.lower() for name in left_columns}
    right_columns = [
        name + suffix if name.lower() in existing_names else name
        for name in right_columns
    ]
    return joined_df.drop("join_key").toDF(*left_columns, *right_columns)


def null_safe_semi_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows with a null-safe key match in ``other_df``. ``rows`` must have one row per key."""
    return _join_on_key_presence(rows, other_df, key, "inner").drop("_present")


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows with no null-safe key match in ``other_df``. ``rows`` must have one row per key."""
    return (
        _join_on_key_presence(rows, other_df, key, "left")
        .filter("_present IS NULL")
        .drop("_present")
    )


def anti_join_unique_keys(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``other_df``. Assumes unique keys on both sides, so there is no skew."""
    return rows.join(
        other_df.select(struct(*key).alias("_other")),
        null_safe_key_condition(key, "_other"),
        "left_anti",
    )


def _join_on_key_presence(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str], how: JoinType
) -> DataFrame:
    # Avoid semi and anti joins: Spark would optimize away the distinct and shuffle every duplicate of a hot key.
    distinct_keys_df = (
        other_df.select(*key).distinct().select(struct(*key).alias("_present"))
    )
    return rows.join(distinct_keys_df, null_safe_key_condition(key, "_present"), how)


def null_safe_key_condition(key: Sequence[str], struct_column: str) -> list[Column]:
    """Build a null-safe join condition between the key columns and the matching fields of ``struct_column``."""
    return [col(name).eqNullSafe(col(struct_column)[name]) for name in key]


def join_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Full outer join two snapshots into one row per key, with ``old`` and ``new`` value structs.

    A struct is null if its snapshot lacks the key. Structs compare field by field, with null equal to null.
    """
    before_df = old_df.select(*key, struct(*value_columns).alias("old"))
    after_df = new_df.select(*key, struct(*value_columns).alias("new"))
    return before_df.join(after_df, list(key), "full")
