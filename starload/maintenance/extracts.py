"""Stage the store table as daily snapshots or incremental extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starload.functions.measures import sum_money, start_of_day
from starload.retail.tables import RetailTables
from starload.storage.increments import IncrementalExtract
from starload.storage.staging import LOAD_DATE, StagingArea, today

STORE_DATASET = "SB"


def stage_snapshot(staging: StagingArea, store_df: DataFrame, load_date: date) -> int:
    """Stage the store rows created before the start of ``load_date`` and return the row count."""
    return staging.stage(
        STORE_DATASET,
        store_df.filter(col("created_at") < start_of_day(load_date)),
        load_date,
    )


def staged_tender_totals(staging: StagingArea) -> DataFrame:
    """Return the staged row count and total amount per load date and tender."""
    by_tender = staging.read(STORE_DATASET).groupBy(LOAD_DATE, "tender")
    return by_tender.agg(
        count("*").alias("row_count"), sum_money("amount").alias("total_amount")
    )


def build_store_extract(staging: StagingArea) -> IncrementalExtract:
    """Build the store table's extract, watermarked on creation time so late-arriving rows aren't missed."""
    return IncrementalExtract(staging, STORE_DATASET, "created_at")


def store_snapshot_staging(
    spark: SparkSession,
    data_dir: str,
    staging: StagingArea,
    load_date: date | None = None,
) -> DataFrame:
    """Stage the store table as of ``load_date``. If history is retained, only that date is overwritten.

    ``load_date`` defaults to today. Returns the staged row count and total amount per load date and tender.
    """
    stage_snapshot(
        staging, RetailTables(spark, data_dir).store(), load_date or today(spark)
    )
    return staged_tender_totals(staging)


def store_increment_staging(
    spark: SparkSession,
    data_dir: str,
    staging: StagingArea,
    load_date: date | None = None,
) -> DataFrame:
    """Stage the store rows created since the last run, exactly once even if that run was interrupted.

    ``load_date`` defaults to today. Returns every staged transaction with its load date.
    """
    build_store_extract(staging).run(
        RetailTables(spark, data_dir).store(), load_date or today(spark)
    )
    return staging.read(STORE_DATASET).select(
        "txn_id", "txn_date", "amount", "created_at", LOAD_DATE
    )
