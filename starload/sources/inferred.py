"""Column type inference for delimited files without a schema.

Inference considers every value in a column, and the result does not depend on row or file order.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
)

from starload.functions.frames import create_local_df
from starload.functions.text import quoted
from starload.functions.typed import CLOCK_PATTERN, DAY_PATTERN
from starload.sources.delimited import ValidatedFeed, FeedFiles
from starload.sources.origin import FILE_NAME
from starload.storage.scratch import materialize

# Candidate types in order of preference, with the value kinds each accepts. The fallback is string.
COMPATIBLE_KINDS_BY_TYPE = {
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "bigint", "double"},
    "boolean": {"boolean"},
    "date": {"date"},
    "timestamp_ntz": {"date", "time"},
}

_VALUE_KIND_SQL = rf"""
CASE WHEN value RLIKE r'\A[-+]?[0-9]++\z' THEN
         CASE try_cast(value AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1}
             WHEN true THEN 'int' WHEN false THEN 'bigint' ELSE 'double' END
     WHEN value RLIKE r'\A[-+]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z' THEN 'double'
     WHEN value RLIKE r'\A(?i:true|false)\z' THEN 'boolean'
     WHEN value RLIKE r'\A{DAY_PATTERN}\z' AND try_cast(value AS DATE) IS NOT NULL THEN 'date'
     WHEN value RLIKE r'\A{DAY_PATTERN}[ T]{CLOCK_PATTERN}(?:\.[0-9]{{1,6}})?\z'
          AND try_cast(value AS TIMESTAMP_NTZ) IS NOT NULL THEN 'time'
     ELSE 'text' END
"""

_DESCRIPTION_SCHEMA = "column_no int, column_name string, inferred_type string, filled_count bigint, distinct_count bigint"


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of each string column, collecting its distinct value kinds in a single scan."""
    if not df.columns:
        return {}
    values_df = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("place", "value")
    ).dropna()
    kinds_by_index = defaultdict(set)
    for index, kind in (
        values_df.selectExpr("place", _VALUE_KIND_SQL).distinct().collect()
    ):
        kinds_by_index[index].add(kind)
    return {
        name: _narrowest_type(kinds_by_index[index])
        for index, name in enumerate(df.columns)
    }


def _narrowest_type(kinds: set[str]) -> str:
    return next(
        (
            type_
            for type_, allowed in COMPATIBLE_KINDS_BY_TYPE.items()
            if kinds and kinds <= allowed
        ),
        "string",
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. The input is read once."""
    df = materialize(df) if df.columns else df
    types = infer_types(df)
    return df.select(
        *(
            col(quoted(name)).try_cast(type_).alias(name)
            for name, type_ in types.items()
        )
    )


def read_inferred_csv(
    spark: SparkSession, path: str, delimiter: str = ","
) -> ValidatedFeed:
    """Read CSV files with inferred types, rejecting any whose header differs from that of the first file by name."""
    feed = FeedFiles(spark, path, delimiter).accept()
    return ValidatedFeed(
        with_inferred_types(feed.records.drop(FILE_NAME)), feed.rejected
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, non-null count and distinct count."""
    if not df.columns:
        return create_local_df(df.sparkSession, [], _DESCRIPTION_SCHEMA)
    column_stats = [
        struct(
            lit(position).alias("column_no"),
            lit(name).alias("column_name"),
            lit(type_.removesuffix("_ntz")).alias("inferred_type"),
            count(quoted(name)).alias("filled_count"),
            count_distinct(quoted(name)).alias("distinct_count"),
        )
        for position, (name, type_) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
