"""Staging area metrics, computed from the staged files rather than from run metadata."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from starload.functions.frames import union_by_name
from starload.functions.text import quoted
from starload.plans.runs import RunReport
from starload.storage.staging import LOAD_DATE, StagingArea, with_load_date


def count_staged_non_nulls(
    staging: StagingArea, datasets: Sequence[str], load_date: date
) -> DataFrame:
    """Return the row count and non-null count for each column of each dataset staged for ``load_date``."""

    def count_non_nulls(dataset: str) -> DataFrame:
        df = staging.read(dataset, load_date).drop(LOAD_DATE)
        non_null_counts = [
            struct(
                lit(column).alias("column_name"),
                count(quoted(column)).alias("filled_count"),
            )
            for column in df.columns
        ]
        counts_df = df.agg(
            count("*").alias("row_count"), array(*non_null_counts).alias("columns")
        )
        return counts_df.select(
            lit(dataset).alias("source"), "row_count", inline("columns")
        )

    all_counts_df = with_load_date(
        union_by_name(map(count_non_nulls, datasets)), load_date
    )
    return all_counts_df.select(
        "source", "column_name", LOAD_DATE, "row_count", "filled_count"
    )


def get_staging_status(staging: StagingArea, report: RunReport) -> DataFrame:
    """Return each source's run outcome with its current staged row count per load date.

    After a failed run, this shows which sources still contain data from an earlier load.
    """
    return union_by_name(
        staging.read(load.name, load_date).agg(
            lit(load.name).alias("source"),
            lit(load.outcome).alias("outcome"),
            lit(load_date).alias(LOAD_DATE),
            count("*").alias("row_count"),
        )
        for load in report.loads
        if load.layer == "staging"
        for load_date in staging.load_dates(load.name)
    )
