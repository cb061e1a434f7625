"""Profile sources before loading: column statistics, hot keys and partition bounds."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, struct, when

from starload.functions.frames import create_local_df, union_by_name
from starload.functions.measures import sum_counts
from starload.functions.text import quoted
from starload.operators.sketches import frequent_values, quantiles
from starload.retail.tables import ONLINE_FORMATS, REGISTRATION_FORMATS, RetailTables
from starload.sources.inferred import describe_columns, read_inferred_csv
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

log = logging.getLogger(__name__)

JOIN_KEYS = ("consumer_id", "merchant_id", "product_id")


def profile_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, maximum length and most frequent value for each string column of each source.

    Each source is scanned once to count its values, and all statistics are derived from those counts.
    """
    unpivoted_dfs = [
        df.unpivot(
            [], [quoted(name) for name in df.columns], "column_name", "value"
        ).select(lit(source).alias("source"), "*", lit(1).alias("times"))
        for source, df in sources.items()
    ]
    # Add a zero-count row per column so that the columns of an empty source still appear in the profile.
    zero_counts = [
        (source, name, 0) for source, df in sources.items() for name in df.columns
    ]
    zero_counts_df = create_local_df(
        unpivoted_dfs[0].sparkSession,
        zero_counts,
        "source string, column_name string, times int",
    )
    grouped_by_value = union_by_name([*unpivoted_dfs, zero_counts_df]).groupBy(
        "source", "column_name", "value"
    )
    value_counts_df = grouped_by_value.agg(F.sum("times").alias("times"))

    value, frequency = col("value"), col("times")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    return value_counts_df.groupBy("source", "column_name").agg(
        sum_counts(frequency).alias("row_count"),
        sum_counts(when(value.isNull(), frequency)).alias("null_count"),
        sum_counts(when(value.startswith(" ") | value.endswith(" "), frequency)).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
    )


def compute_key_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Split an integer key into consecutive ranges with roughly equal row counts, reporting exact counts.

    The ``first_id`` values can be used as the ``cut_points`` of a database extract. One scan estimates the
    bounds and a second counts the rows in each range, so no sort is needed.
    """
    keys_df = df.select(col(key).cast("bigint").alias("id")).dropna()
    probabilities = [step / ranges for step in range(1, ranges + 1)]
    upper_bounds = sorted(
        set(quantiles(keys_df, [], col("id"), probabilities).first().quantiles or [0])
    )
    return keys_df.groupBy(
        expr(_range_lookup_sql(upper_bounds, 0, len(upper_bounds) - 1)).alias(
            "range_no"
        )
    ).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("row_count"),
    )


def _range_lookup_sql(upper_bounds: Sequence[int], low: int, high: int) -> str:
    """Build a SQL expression that binary searches ranges ``low`` to ``high`` for the one containing ``id``."""
    if low == high:
        return f"CAST({low + 1} AS INT)"
    mid = (low + high) // 2
    lower_sql = _range_lookup_sql(upper_bounds, low, mid)
    upper_sql = _range_lookup_sql(upper_bounds, mid + 1, high)
    return f"IF(id <= {upper_bounds[mid]}L, {lower_sql}, {upper_sql})"


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the online and registration feeds as raw text."""
    tables = RetailTables(spark, data_dir)
    return profile_columns(
        {"OL": tables.raw("ol_txns"), "1CP": tables.raw("cp_registrations")}
    )


def inferred_csv_load(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse | None = None,
    table: str = "ADHOC",
    delimiter: str = ",",
) -> DataFrame:
    """Load delimited files into a table using schema inference, and describe its columns.

    Files whose header differs from the first file's are listed in the table ``<table>_REJECTED``.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    records_df, rejected_df = read_inferred_csv(spark, path, delimiter)
    if rejected_count := warehouse.replace(f"{table}_REJECTED", rejected_df):
        log.warning("%s: %d files rejected", table, rejected_count)
    return describe_columns(
        publish(records_df, table, warehouse) if records_df.columns else records_df
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find consumer, merchant and product IDs that are frequent enough in the store table to skew a join."""
    hot_keys_df = frequent_values(
        RetailTables(spark, data_dir).store(), JOIN_KEYS, share
    )
    return hot_keys_df.toDF("key_column", "key_value", "estimated_rows", "table_rows")


def balanced_split_bounds(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Compute transaction ID ranges that evenly partition the next extract of the store table."""
    return compute_key_ranges(RetailTables(spark, data_dir).store(), "txn_id", ranges)


def _column_profile_sql(source: str, table: str, name: str) -> str:
    top_value_sql = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"""
SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(*) FILTER ({name} <> trim({name}, ' ')) AS padded_count,
       count(DISTINCT {name}) AS distinct_count, CAST(max(length({name})) AS INTEGER) AS max_length,
       (SELECT {name} {top_value_sql}) AS top_value, coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
FROM {table}
"""


COLUMN_PROFILE_SQL = "UNION ALL".join(
    [_column_profile_sql("OL", "ol_txns", name) for name in ONLINE_FORMATS]
    + [
        _column_profile_sql("1CP", "cp_registrations", name)
        for name in REGISTRATION_FORMATS
    ]
)
