"""Streaming join of store transactions and their subsequent ledger postings.

A native stream-stream join bounds its state by dropping rows behind a watermark. Here both streams are
persisted in monthly partitions instead, and each batch is joined with the stored rows in its time window.
Rows are therefore matched however late they arrive, and a late batch reads only the relevant date range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from starload.functions.frames import union_by_name
from starload.functions.measures import (
    MICROS_PER_SECOND,
    interval_to_micros,
    start_of_month,
)
from starload.operators.joins import salted_join
from starload.operators.merge import append_batch_idempotently, insert_missing
from starload.storage.scratch import materialize
from starload.storage.table import Layout, ParquetTable
from starload.storage.warehouse import ParquetWarehouse
from starload.streaming.batches import Progress, read_raw_table_stream

LEDGER_MATCHES = "LEDGER_MATCHES"


def match_postings(
    store_txns: DataFrame, ledger: DataFrame, within: timedelta
) -> DataFrame:
    """Join postings to their transactions where the posting lag is between zero and ``within``, inclusive."""
    sales = store_txns.select(
        "txn_id", col("amount").alias("source_amount"), "created_at"
    )
    postings = ledger.selectExpr(
        "id AS posting_id", "txn_id", "amount AS posted_amount", "posted_at"
    )
    lag = col("posted_at") - col("created_at")
    return (
        salted_join(postings, sales, ["txn_id"])
        .filter(lag.between(timedelta(0), within))
        .withColumn("lag", interval_to_micros(lag))
        .withColumn("lag_seconds", expr(f"lag DIV {MICROS_PER_SECOND}"))
        .select("posting_id", "txn_id", "source_amount", "posted_amount", "lag_seconds")
    )


def start_ledger_match(
    store_txns: DataFrame,
    ledger: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: Progress,
    name: str = LEDGER_MATCHES,
    within: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Append each match exactly once. The inputs are persisted as ``<name>_SALES`` and ``<name>_POSTINGS``."""
    matches_table = warehouse.table(name, Layout(order="posting_id"))
    sales_table = warehouse.table(
        f"{name}_SALES", Layout.by_month("created_at", order="created_at")
    )
    postings_table = warehouse.table(
        f"{name}_POSTINGS", Layout.by_month("posted_at", order="posted_at")
    )
    sales_stream = store_txns.select("txn_id", "amount", "created_at")
    postings_stream = ledger.dropna(subset=["txn_id", "posted_at"]).select(
        "id", "txn_id", "amount", "posted_at"
    )

    def match_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df = materialize(batch_df)
        new_sales = batch_df.filter("created_at IS NOT NULL").select(
            *sales_stream.columns
        )
        new_postings = batch_df.filter("posted_at IS NOT NULL").select(
            *postings_stream.columns
        )
        append_batch_idempotently(sales_table, new_sales, batch_name)
        candidate_sales = _read_time_range(
            sales_table, new_postings.select("posted_at"), -within, timedelta(0)
        )
        match_dfs = [match_postings(candidate_sales, new_postings, within)]
        if postings_table.exists():
            candidate_postings = _read_time_range(
                postings_table, new_sales.select("created_at"), timedelta(0), within
            )
            match_dfs.append(match_postings(new_sales, candidate_postings, within))
        insert_missing(
            matches_table, materialize(union_by_name(match_dfs)), ["posting_id"]
        )
        append_batch_idempotently(postings_table, new_postings, batch_name)

    return checkpoint.start(union_by_name([sales_stream, postings_stream]), match_batch)


def _read_time_range(
    table: ParquetTable, times: DataFrame, min_offset: timedelta, max_offset: timedelta
) -> DataFrame:
    """Read a month-partitioned table within the given offsets of any of ``times``. May return extra rows."""
    days = times.select(col(times.columns[0]).cast("date").alias("day")).distinct()
    window_dates = sequence(
        date_add("day", min_offset.days), date_sub("day", (-max_offset).days)
    )
    # Collect one row per calendar month that overlaps a window.
    months = (
        days.select(explode(window_dates).alias("day"))
        .groupBy(start_of_month("day").cast("string").alias("month"))
        .agg(
            expr("unix_date(min(day)) AS first"), expr("unix_date(max(day)) + 1 AS end")
        )
        .collect()
    )
    start = min((row.first for row in months), default=0)
    end = max((row.end for row in months), default=0)
    bounds = (
        date_from_unix_date(lit(day)).cast("timestamp_ntz") for day in (start, end)
    )
    return table.read({row.month for row in months}).filter(
        col(table.layout.order).between(*bounds)
    )


def stream_ledger_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: ParquetWarehouse,
    within_days: int = 7,
    interval: str | None = None,
) -> DataFrame:
    """Match incoming ledger postings to store transactions created up to ``within_days`` days earlier.

    Either side may arrive first, and there is no limit on how late the other arrives.
    """
    start_ledger_match(
        read_raw_table_stream(spark, data_dir, "sb_txns"),
        read_raw_table_stream(spark, data_dir, "txn_fct"),
        warehouse,
        Progress.beside(warehouse, LEDGER_MATCHES, interval),
        within=timedelta(days=within_days),
    ).awaitTermination()
    return warehouse.table(LEDGER_MATCHES).read_or_empty(
        "posting_id bigint, txn_id bigint, source_amount decimal(18,2), posted_amount decimal(18,2), "
        "lag_seconds bigint"
    )
