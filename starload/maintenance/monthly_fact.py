"""Incremental loads of late-arriving and overlapping batches into a fact table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from starload.functions.frames import create_local_df, union_by_name
from starload.functions.measures import sum_counts, sum_money, start_of_month
from starload.operators.merge import insert_missing
from starload.retail.tables import TRANSACTION_COLUMNS, RetailTables
from starload.storage.scratch import materialize
from starload.storage.table import Layout, ParquetTable
from starload.storage.warehouse import ParquetWarehouse

FACT_COLUMNS = [*TRANSACTION_COLUMNS, "created_at"]


def get_monthly_fact_table(
    warehouse: ParquetWarehouse, name: str = "MONTHLY_TXN_FACT"
) -> ParquetTable:
    """Return the fact table, partitioned by business month."""
    return warehouse.table(name, Layout.by_month("txn_date", order="txn_id"))


def append_new_transactions(fact_table: ParquetTable, batch: DataFrame) -> int:
    """Insert transactions missing from the table, scanning only the months present in the batch.

    A redelivered transaction must keep its date; use a change merge if the date can change.
    """
    return insert_missing(fact_table, batch, ["txn_id"])


def append_new_transactions_with_report(
    fact_table: ParquetTable, batch: DataFrame
) -> DataFrame:
    """Load a batch and report each month's prior and added rows, revenue, and whether its files changed."""
    totals_before = materialize(_get_file_totals(fact_table))
    append_new_transactions(fact_table, batch)
    combined = union_by_name(
        [
            totals_before.selectExpr("month", "file", "row_count AS rows_before"),
            _get_file_totals(fact_table),
        ]
    )
    file_stats = combined.groupBy("month", "file").agg(
        *(F.sum(name).alias(name) for name in ("rows_before", "row_count", "revenue")),
        (count("*") == 1).alias("added_or_gone"),
    )
    return file_stats.groupBy("month").agg(
        sum_counts("rows_before").alias("rows_before"),
        (sum_counts("row_count") - sum_counts("rows_before")).alias("rows_added"),
        sum_money("revenue").alias("revenue"),
        bool_or("added_or_gone").alias("touched"),
    )


def _get_file_totals(fact_table: ParquetTable) -> DataFrame:
    """Return the row count and revenue of each data file in the fact table."""
    if not fact_table.exists():
        return create_local_df(
            fact_table.spark,
            [],
            "month date, file string, row_count bigint, revenue decimal(28,2)",
        )
    file_path = col("_metadata.file_path").alias("file")
    by_file = fact_table.read().groupBy(
        start_of_month("txn_date").alias("month"), file_path
    )
    return by_file.agg(count("*").alias("row_count"), F.sum("amount").alias("revenue"))


def monthly_fact_delivery(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse
) -> DataFrame:
    """Append new store transactions to the monthly fact table and report the changes per month."""
    batch = RetailTables(spark, data_dir).store().select(*FACT_COLUMNS)
    return append_new_transactions_with_report(get_monthly_fact_table(warehouse), batch)
