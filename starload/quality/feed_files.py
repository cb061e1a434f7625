"""Detect schema drift in landed feed files and load files with differing schemas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from starload.functions.frames import union_by_name
from starload.functions.measures import sum_counts
from starload.functions.text import folded, is_blank
from starload.retail import typed_sql
from starload.retail.tables import AS_OF, FEED_COLUMNS, RetailTables
from starload.sources.delimited import DelimitedFeed, field_count, parse_header_names
from starload.sources.origin import FILE_NAME, FILE_PATH
from starload.storage.scratch import new_scratch_folder
from starload.storage.staging import LOAD_DATE, StagingArea

# Columns read by the online load queries. The shop has started sending a coupon column in some files.
ONLINE_COLUMNS = [*FEED_COLUMNS["ol"], "coupon"]


def audit_files(feed: DelimitedFeed, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with ``expected_columns`` and count records that do not match that header.

    The header status is 'exact', 'compatible' (same names, different order, case or padding), 'changed'
    or 'none' (all lines are blank). A single scan aggregates the lines by file and field count.
    """
    is_non_blank = ~is_blank("line")
    num_fields = when(is_non_blank, field_count(col("line"), feed.delimiter))
    line_counts_df = feed.lines.groupBy(
        FILE_PATH, FILE_NAME, num_fields.alias("width")
    ).agg(
        count("*").alias("lines"),
        F.min(when(is_non_blank, struct("position", "line"))).alias("first"),
    )
    line_counts_df = line_counts_df.withColumn(
        "header", expr(f"min(first) OVER (PARTITION BY {FILE_PATH})")["line"]
    )

    def count_lines_where(condition: Column) -> Column:
        return sum_counts(when(condition, col("lines")))

    header = col("header")
    num_header_fields = field_count(header, feed.delimiter)
    actual_names = sort_array(parse_header_names(header, feed.delimiter))
    expected_names = sort_array(transform(lit(list(expected_columns)), folded))
    status = (
        when(header.isNull(), "none")
        .when(header == feed.delimiter.join(expected_columns), "exact")
        .when(actual_names == expected_names, "compatible")
        .otherwise("changed")
    )
    audit_df = line_counts_df.groupBy(
        FILE_PATH, col(FILE_NAME).alias("file_name"), "header"
    ).agg(
        status.alias("header_status"),
        greatest(count_lines_where(col("width").isNotNull()) - 1, lit(0)).alias(
            "records"
        ),
        count_lines_where(col("width") < num_header_fields).alias("short_records"),
        count_lines_where(col("width") > num_header_fields).alias("long_records"),
        count_lines_where(col("width").isNull()).alias("blank_lines"),
    )
    return audit_df.drop(FILE_PATH, "header")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header and record field counts of every landed online and registration file."""
    tables = RetailTables(spark, data_dir)
    return union_by_name(
        audit_files(tables.delivery(folder), columns).select(
            lit(folder).alias("folder"), "*"
        )
        for folder, columns in FEED_COLUMNS.items()
    )


def feed_schema_drift_load(
    spark: SparkSession,
    data_dir: str,
    staging: StagingArea | None = None,
    load_date: date = AS_OF,
) -> DataFrame:
    """Parse each online file using its own header and stage the records with the merged schema.

    Returns the columns read by the load queries. Columns missing from every file are filled with nulls.
    """
    staging = staging or StagingArea(spark, new_scratch_folder(spark, "staging"))
    staging.stage("OL", RetailTables(spark, data_dir).delivery("ol").align(), load_date)
    staged_df = staging.read("OL", load_date)
    missing_cols = {
        name: lit(None).cast("string")
        for name in ONLINE_COLUMNS
        if name not in staged_df.columns
    }
    return staged_df.withColumns(missing_cols).select(
        col(FILE_NAME).alias("file_name"), *ONLINE_COLUMNS, LOAD_DATE
    )


_NORMALIZED_NAMES_SQL = f"[{typed_sql.normalize_text_sql('n')} FOR n IN names]"

FILE_AUDIT_SQL = f"""
WITH {typed_sql.FEED_FILE_CTES},
expected(folder, wanted) AS (VALUES ('ol', {FEED_COLUMNS["ol"]}), ('1cp', {FEED_COLUMNS["1cp"]})),
files AS (
    SELECT folder, file_name, count(*) FILTER (trim(line, ' ') = '') AS blank_lines
    FROM feed_lines GROUP BY 1, 2),
shapes AS (
    SELECT folder, file_name, count(*) AS records,
           count(*) FILTER (len(fields) < len(names)) AS short_records,
           count(*) FILTER (len(fields) > len(names)) AS long_records
    FROM records GROUP BY 1, 2)
SELECT folder, file_name,
       CASE WHEN header IS NULL THEN 'none'
            WHEN header = array_to_string(wanted, '|') THEN 'exact'
            WHEN len(names) = len(wanted) AND list_has_all({_NORMALIZED_NAMES_SQL}, wanted) THEN 'compatible'
            ELSE 'changed' END AS header_status,
       coalesce(shapes.records, 0) AS records, coalesce(short_records, 0) AS short_records,
       coalesce(long_records, 0) AS long_records, blank_lines
FROM files JOIN expected USING (folder)
LEFT JOIN headers USING (folder, file_name) LEFT JOIN shapes USING (folder, file_name)
"""

_FIELDS_BY_NAME_SQL = ", ".join(
    f"fields[list_position({_NORMALIZED_NAMES_SQL}, '{name}')] AS {name}"
    for name in ONLINE_COLUMNS
)

ALIGNED_ONLINE_FEED_SQL = f"""
WITH {typed_sql.FEED_FILE_CTES}
SELECT file_name, {_FIELDS_BY_NAME_SQL}, DATE '{AS_OF}' AS ins_ts FROM records WHERE folder = 'ol'
"""
