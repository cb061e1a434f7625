"""Warehouse tables updated incrementally from streams. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from starload.functions.measures import sum_money
from starload.jvm import is_broadcastable
from starload.maintenance.changes import MERCHANT_DAY_KEY, TransactionTable
from starload.maintenance.dimension import (
    CONSUMER_DIM,
    RegistrationDimension,
    add_surrogate_keys,
)
from starload.operators.joins import null_safe_semi_join
from starload.operators.merge import append_batch_idempotently, upsert
from starload.retail.mart import REGIS_DIM, with_registration
from starload.retail.tables import (
    PROFILE_COLUMNS,
    TRANSACTION_COLUMNS,
    parse_registrations,
)
from starload.session import shuffles_sized_for
from starload.storage.table import Layout
from starload.storage.warehouse import ParquetWarehouse
from starload.streaming.batches import Progress, read_raw_table_stream

LIVE_FACT_TABLE = "LIVE_TXN_FACT"
LIVE_REVENUE_TABLE = "LIVE_MERCHANT_REVENUE"
LIVE_STATES_TABLE = "LIVE_TXN_STATES"


def start_fact_append(
    store_txns: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: Progress,
    name: str = LIVE_FACT_TABLE,
    dimension: str = REGIS_DIM,
) -> StreamingQuery:
    """Append store transactions to a fact table, looking up surrogate keys at processing time.

    Batches that are already committed are skipped, so a replay never changes the written keys.
    """
    fact_table = warehouse.table(name)

    def append_batch(df: DataFrame, batch_name: str) -> None:
        if fact_table.has_batch(batch_name):
            return
        consumers = warehouse.read(dimension)
        keys = consumers.select("consumer_id", "regis_key")
        if not is_broadcastable(keys):
            # Filter to this batch's consumers to avoid shuffling the whole dimension on every batch.
            keys = null_safe_semi_join(keys, df, ["consumer_id"])
        with shuffles_sized_for(df.sparkSession, [df, consumers]):
            append_batch_idempotently(
                fact_table,
                add_surrogate_keys(df.select(*TRANSACTION_COLUMNS), keys),
                batch_name,
            )

    return checkpoint.start(store_txns, append_batch)


def start_daily_revenue(
    store_txns: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: Progress,
    name: str = LIVE_REVENUE_TABLE,
) -> StreamingQuery:
    """Maintain transaction counts, revenue and late-arrival counts per merchant and business day.

    The streaming state is one row per merchant and day. Each batch upserts the new totals for the
    affected days rather than increments, so replays are idempotent.
    """
    table = warehouse.table(name, Layout.by_month("txn_date"))
    totals = (
        store_txns.filter("txn_date IS NOT NULL")
        .groupBy(*MERCHANT_DAY_KEY)
        .agg(
            count("*").alias("txns"),
            sum_money("amount").alias("revenue"),
            count_if(col("created_at").cast("date") > col("txn_date")).alias(
                "late_txns"
            ),
        )
    )
    return checkpoint.start(
        totals, lambda df, _: upsert(table, df, MERCHANT_DAY_KEY), output_mode="update"
    )


def start_dimension_upsert(
    feed: DataFrame, dimension: RegistrationDimension, checkpoint: Progress
) -> StreamingQuery:
    """Upsert the raw registration feed into the dimension. A late update never overwrites a newer one."""
    return checkpoint.start(
        feed, lambda df, _: dimension.merge(parse_registrations(df))
    )


def start_cdc_merge(
    change_log: DataFrame, transactions: TransactionTable, checkpoint: Progress
) -> StreamingQuery:
    """Merge CDC events, which may arrive out of order, into the transaction table."""
    if not transactions.keep_deleted:
        raise ValueError(
            "a stream needs keep_deleted, or a late entry could bring a deleted row back"
        )
    return checkpoint.start(change_log, lambda df, _: transactions.merge(df))


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: ParquetWarehouse,
    dimension: str = REGIS_DIM,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming store transactions to a fact table, with surrogate keys from ``dimension``.

    Returns the fact rows with the country looked up by surrogate key.
    """
    store_txns = read_raw_table_stream(spark, data_dir, "sb_txns")
    checkpoint = Progress.beside(warehouse, LIVE_FACT_TABLE, interval)
    start_fact_append(
        store_txns, warehouse, checkpoint, dimension=dimension
    ).awaitTermination()
    fact_df = warehouse.table(LIVE_FACT_TABLE).read_or_empty(
        "regis_key string, txn_id bigint, consumer_id bigint, txn_date date, amount decimal(18,2)"
    )
    return with_registration(fact_df, warehouse.read(dimension))


def stream_merchant_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: ParquetWarehouse,
    interval: str | None = None,
) -> DataFrame:
    """Maintain revenue per merchant and business day. Late rows update the totals for their transaction date."""
    checkpoint = Progress.beside(warehouse, LIVE_REVENUE_TABLE, interval)
    start_daily_revenue(
        read_raw_table_stream(spark, data_dir, "sb_txns"), warehouse, checkpoint
    ).awaitTermination()
    return warehouse.table(LIVE_REVENUE_TABLE).read_or_empty(
        "merchant_id bigint, txn_date date, txns bigint, revenue decimal(28,2), late_txns bigint"
    )


def stream_regis_dim_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: ParquetWarehouse,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming consumer profile updates, keeping surrogate keys stable."""
    feed = read_raw_table_stream(spark, data_dir, "cp_registrations")
    dimension = RegistrationDimension(warehouse)
    checkpoint = Progress.beside(warehouse, CONSUMER_DIM, interval)
    start_dimension_upsert(feed, dimension, checkpoint).awaitTermination()
    return dimension.read().select("consumer_id", *PROFILE_COLUMNS, "updated_at")


def stream_txn_change_apply(
    spark: SparkSession,
    data_dir: str,
    warehouse: ParquetWarehouse,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest state of each changed transaction from CDC events that may arrive out of order."""
    change_log = read_raw_table_stream(spark, data_dir, "sb_txn_changes")
    transactions = TransactionTable(warehouse, LIVE_STATES_TABLE)
    checkpoint = Progress.beside(warehouse, LIVE_STATES_TABLE, interval)
    start_cdc_merge(change_log, transactions, checkpoint).awaitTermination()
    return transactions.table.read_or_empty(
        "txn_id bigint, last_change_id bigint, deleted boolean, "
        "consumer_id bigint, txn_date date, amount decimal(18,2), merchant_id bigint"
    )
