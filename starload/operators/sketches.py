"""Approximate quantiles and frequent values using fixed-size sketches.

Each task builds a sketch of its own rows. A large scan produces enough sketches to overload a
single reducer, so they are merged in two stages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from starload.functions.measures import sum_counts
from starload.functions.text import quoted

_PARTIAL_MERGE_GROUPS = 256
# A KLL sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_MAX_TRACKED_VALUES = 4000
_COUNT_ERROR = 0.001


def quantiles(
    df: DataFrame, key: Sequence[str], value: Column, probabilities: Sequence[float]
) -> DataFrame:
    """Return each key's ``count`` of non-null integers and their approximate ``quantiles`` at ``probabilities``.

    Each quantile is an actual input value with full integer precision, even where a double would lose it.
    """
    partial_sketches_df = (
        df.select(*key, value.cast("bigint").alias("value"), _merge_group_id())
        .groupBy(*key, "_merger")
        .agg(
            count("value").alias("count"),
            kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantile_values = when(
        F.sum("count") > 0,
        kll_sketch_get_quantile_bigint(merged_sketch, lit(list(probabilities))),
    )
    return partial_sketches_df.groupBy(*key).agg(
        sum_counts("count").alias("count"), quantile_values.alias("quantiles")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null values in at least a ``min_support`` fraction of rows. May include some just below it.

    Returns ``column``, ``value``, ``estimate`` (the value's estimated row count) and ``count`` (the exact total).
    All columns must have the same type and are sketched in a single scan.
    """
    if min_support <= 3 * _COUNT_ERROR:
        raise ValueError(
            f"shares of {3 * _COUNT_ERROR} or less are within the sketch's error"
        )
    threshold = min_support - _COUNT_ERROR
    max_items = int(1 / (threshold - _COUNT_ERROR)) + 2
    sketch_exprs = (
        expr(f"approx_top_k_accumulate({quoted(name)}, {_MAX_TRACKED_VALUES})").alias(
            name
        )
        for name in columns
    )
    partial_sketches_df = (
        df.select("*", _merge_group_id())
        .groupBy("_merger")
        .agg(count("*").alias("_count"), *sketch_exprs)
    )
    top_k_exprs = (
        struct(
            lit(name).alias("column"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({quoted(name)}), {max_items})"
            ).alias("top"),
        )
        for name in columns
    )
    return (
        partial_sketches_df.groupBy(col("_count") > 0)
        .agg(array(*top_k_exprs).alias("tops"), F.sum("_count").alias("count"))
        .select(inline("tops"), "count")
        .select("column", inline("top").alias("value", "estimate"), "count")
        .filter(
            col("value").isNotNull() & (col("estimate") >= threshold * col("count"))
        )
    )


def _merge_group_id() -> Column:
    return pmod(spark_partition_id(), lit(_PARTIAL_MERGE_GROUPS)).alias("_merger")
