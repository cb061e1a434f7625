"""Store revenue by merchant: daily snapshots and ownership hierarchy rollups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from starload.functions.measures import sum_counts, to_money, sum_money
from starload.operators.graph import build_ancestor_closure
from starload.retail.tables import RetailTables
from starload.retail.typed_sql import total
from starload.storage.warehouse import Warehouse, publish


def daily_snapshot(store_txns: DataFrame) -> DataFrame:
    """Return a row per day from each merchant's first transaction to its last, with 7-day and running revenue.

    The windows process at most one row per merchant and calendar day, regardless of transaction volume.
    """
    daily_totals = (
        store_txns.dropna(subset=["merchant_id", "txn_date", "amount"])
        .groupBy("merchant_id", "txn_date")
        .agg(count("*").alias("txns"), F.sum("amount").alias("revenue"))
        # Use one partition per core; Spark would otherwise size them before the date gaps are filled.
        .repartition(
            store_txns.sparkSession.sparkContext.defaultParallelism, "merchant_id"
        )
    )
    merchant_window = Window.partitionBy("merchant_id")
    gap_end_date = coalesce(
        date_sub(lead("txn_date").over(merchant_window.orderBy("txn_date")), 1),
        "txn_date",
    )
    has_txns = col("snapshot_date") == col("txn_date")
    gap_filled = (
        daily_totals.withColumn("quiet_until", gap_end_date)
        .withColumn("snapshot_date", explode(sequence("txn_date", "quiet_until")))
        .select(
            "merchant_id",
            "snapshot_date",
            when(has_txns, col("txns")).otherwise(0).alias("txns"),
            to_money(when(has_txns, col("revenue"))).alias("revenue"),
        )
    )
    date_window = merchant_window.orderBy("snapshot_date")
    cumulative_sum = to_money(
        F.sum("revenue").over(date_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    running_revenue = col("running_revenue")
    revenue_7d = to_money(
        running_revenue - lag(running_revenue, 7, 0).over(date_window)
    )
    with_running_revenue = gap_filled.withColumn("running_revenue", cumulative_sum)
    return with_running_revenue.select(
        *gap_filled.columns, revenue_7d.alias("revenue_7d"), running_revenue
    )


def rollup_by_owner(store_txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each merchant's own revenue, plus totals across the merchant and all of its descendants."""
    txns_by_merchant = store_txns.groupBy(col("merchant_id").alias("node"))
    merchant_totals = txns_by_merchant.agg(
        count("*").alias("txns"), F.sum("amount").alias("amount")
    )
    ancestor_closure = build_ancestor_closure(
        merchants.selectExpr("id AS node", "parent_id AS parent")
    )
    return (
        ancestor_closure.join(merchant_totals, "node", "left")
        .groupBy(col("ancestor").alias("merchant_id"))
        .agg(
            count("*").alias("members"),
            sum_counts("txns").alias("txns"),
            sum_money(when(col("node") == col("ancestor"), col("amount"))).alias(
                "own_revenue"
            ),
            sum_money("amount").alias("revenue"),
        )
    )


def merchant_daily_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a gap-filled daily snapshot of every merchant, with rolling 7-day and running revenue."""
    return publish(
        daily_snapshot(RetailTables(spark, data_dir).store()),
        "MERCHANT_DAILY",
        warehouse,
    )


def merchant_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll store revenue up to the areas, chains and groups that own the outlets."""
    tables = RetailTables(spark, data_dir)
    return rollup_by_owner(tables.store(), tables.raw("merchants"))


DAILY_SNAPSHOT_SQL = f"""
WITH sales AS (
    SELECT merchant_id, txn_date AS snapshot_date, amount FROM sb_txns
    WHERE merchant_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL),
calendar AS (
    SELECT merchant_id,
           CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE)
               AS snapshot_date
    FROM sales GROUP BY merchant_id),
daily AS (
    SELECT merchant_id, snapshot_date, count(amount) AS txns, {total("amount")} AS revenue
    FROM calendar LEFT JOIN sales USING (merchant_id, snapshot_date) GROUP BY 1, 2)
SELECT *, CAST(sum(revenue) OVER (w ROWS 6 PRECEDING) AS DECIMAL(28,2)) AS revenue_7d,
       CAST(sum(revenue) OVER w AS DECIMAL(28,2)) AS running_revenue
FROM daily WINDOW w AS (PARTITION BY merchant_id ORDER BY snapshot_date)
"""

OWNER_ROLLUP_SQL = f"""
WITH RECURSIVE owned(owner_id, member_id) AS (
    SELECT id, id FROM merchants
    UNION
    SELECT owner_id, id FROM owned JOIN merchants ON parent_id = member_id)
SELECT owner_id AS merchant_id, count(DISTINCT member_id) AS members, count(txn_id) AS txns,
       {total("CASE WHEN member_id = owner_id THEN amount END")} AS own_revenue, {total("amount")} AS revenue
FROM owned LEFT JOIN sb_txns ON sb_txns.merchant_id = member_id GROUP BY owner_id
"""
