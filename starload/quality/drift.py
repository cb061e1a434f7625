"""Data drift metrics comparing a new delivery with the data it would replace."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from starload.functions.frames import create_local_df, union_by_name
from starload.functions.measures import sum_counts
from starload.functions.text import is_blank
from starload.functions.typed import DATE, TIME, TypeFormat, cast_columns
from starload.operators.ordered import OrderedGroups, running_total
from starload.retail.tables import ONLINE_FORMATS, REGISTRATION_FORMATS, RetailTables
from starload.retail.typed_sql import FEED_FILE_CTES, accepted_records_sql, cast_sql
from starload.storage.scratch import materialize_with_metrics

# Maps each source to (stored table, new delivery folder, column formats).
FEEDS = {
    "OL": ("ol_txns", "ol", ONLINE_FORMATS),
    "1CP": ("cp_registrations", "1cp", REGISTRATION_FORMATS),
}

_COLUMN_KEY = ["source", "column_name"]
_SIDES = ("old", "new")


def value_counts(
    source: str,
    old_df: DataFrame,
    new_df: DataFrame,
    formats: Mapping[str, TypeFormat | None],
) -> DataFrame:
    """Count the occurrences of each typed value per column in the old and new data.

    Each value is stored in either ``number`` or ``text``, preserving its sort order. Both are null for
    blank or unparseable values.
    """

    def to_struct(name: str, fmt: TypeFormat | None) -> Column:
        is_text = fmt in (None, DATE, TIME)
        number = (lit(None) if is_text else col(name)).cast("decimal(20,2)")
        text = col(name).cast("string") if is_text else lit(None).cast("string")
        non_blank_text = when(~is_blank(text), text)
        return struct(
            lit(name).alias("column_name"),
            number.alias("number"),
            non_blank_text.alias("text"),
        )

    union_df = union_by_name(
        df.select(*formats, lit(side).alias("side"))
        for side, df in zip(_SIDES, (old_df, new_df))
    )
    values_df = cast_columns(union_df, formats).select(
        "side", inline(array(*map(to_struct, formats, formats.values())))
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in _SIDES)
    return (
        values_df.groupBy("column_name", "number", "text")
        .agg(*count_exprs)
        .withColumn("source", lit(source))
    )


def compute_column_drift(counts_df: DataFrame) -> DataFrame:
    """Compute old and new row counts, null rates and ``distance`` per column from ``value_counts`` output.

    ``distance`` is the Kolmogorov-Smirnov statistic of the non-null values, or null if either side has none.
    """
    counts_df, metrics = materialize_with_metrics(counts_df)
    has_value = expr("number IS NOT NULL OR text IS NOT NULL")
    totals_df = counts_df.groupBy(*_COLUMN_KEY).agg(
        *(sum_counts(side).alias(f"{side}_rows") for side in _SIDES),
        *(
            sum_counts(when(has_value, col(side))).alias(f"{side}_filled")
            for side in _SIDES
        ),
    )
    non_null_df = counts_df.filter(has_value)
    cumulative_df = OrderedGroups(
        non_null_df, _COLUMN_KEY, ["number", "text"], metrics["rows"]
    ).calculate(
        non_null_df, **{f"{side}_so_far": running_total(col(side)) for side in _SIDES}
    )
    cdf_diff = F.abs(
        try_divide("old_so_far", "old_filled") - try_divide("new_so_far", "new_filled")
    )
    # Safe to broadcast: the totals have only one row per column.
    ks_df = (
        cumulative_df.join(broadcast(totals_df), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(F.max(cdf_diff).alias("distance"))
    )
    null_rate_exprs = (
        f"try_divide({side}_rows - {side}_filled, {side}_rows) AS {side}_null_share"
        for side in _SIDES
    )
    drift_df = totals_df.join(ks_df, _COLUMN_KEY, "left")
    return drift_df.selectExpr(
        *_COLUMN_KEY, "old_rows", "new_rows", *null_rate_exprs, "distance"
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift between the landed feeds and the data they would replace."""
    tables = RetailTables(spark, data_dir)
    count_dfs = [
        value_counts(
            source,
            tables.raw(table),
            tables.delivery(folder).accept(list(formats)).records,
            formats,
        )
        for source, (table, folder, formats) in FEEDS.items()
    ]
    # Add zero counts so that every column is reported even if both datasets are empty.
    zero_counts = [
        (source, name, 0, 0)
        for source, (_, _, formats) in FEEDS.items()
        for name in formats
    ]
    zero_counts_df = create_local_df(
        spark, zero_counts, "source string, column_name string, old bigint, new bigint"
    )
    return compute_column_drift(union_by_name([*count_dfs, zero_counts_df]))


def _column_drift_sql(source: str, name: str, fmt: TypeFormat | None) -> str:
    table, folder, _ = FEEDS[source]
    value = (
        cast_sql(name, fmt)
        if fmt
        else f"CASE WHEN trim({name}, ' ') <> '' THEN {name} END"
    )
    return f"""(
WITH cells AS (SELECT 1 AS old, {value} AS value FROM {table} UNION ALL SELECT 0, {value} FROM new_{folder}),
shares AS (
    SELECT sum(old) OVER (ORDER BY value) / nullif(sum(old) OVER (), 0) AS old_share,
           sum(1 - old) OVER (ORDER BY value) / nullif(sum(1 - old) OVER (), 0) AS new_share
    FROM cells WHERE value IS NOT NULL)
SELECT '{source}' AS source, '{name}' AS column_name,
       count(*) FILTER (old = 1) AS old_rows, count(*) FILTER (old = 0) AS new_rows,
       avg(CAST(value IS NULL AS INT)) FILTER (old = 1) AS old_null_share,
       avg(CAST(value IS NULL AS INT)) FILTER (old = 0) AS new_null_share,
       (SELECT max(abs(old_share - new_share)) FROM shares) AS distance
FROM cells)"""


COLUMN_DRIFT_SQL = f"""
WITH {FEED_FILE_CTES},
new_ol AS MATERIALIZED ({accepted_records_sql("ol", list(ONLINE_FORMATS))}),
new_1cp AS MATERIALIZED ({accepted_records_sql("1cp", list(REGISTRATION_FORMATS))})
""" + "\nUNION ALL ".join(
    _column_drift_sql(source, *column)
    for source, (_, _, formats) in FEEDS.items()
    for column in formats.items()
)
