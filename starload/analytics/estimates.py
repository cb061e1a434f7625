"""Approximate aggregates using sketches, whose size is fixed regardless of transaction volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from starload.functions.measures import sum_counts, start_of_month
from starload.operators.sketches import quantiles
from starload.retail.tables import RetailTables
from starload.storage.warehouse import Warehouse, publish

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14

PERCENTILES = (50, 90, 99)


def buyer_sketches(store_txns: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of consumers per merchant and month."""
    return (
        store_txns.dropna(subset=["consumer_id", "merchant_id", "txn_date"])
        .groupBy("merchant_id", start_of_month("txn_date").alias("month"))
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg("consumer_id", _HLL_PRECISION).alias("buyers"),
        )
    )


def active_consumers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per merchant-month, per merchant, per month and overall."""
    grain = get(
        lit(["merchant_month", "merchant", "month", "all"]), grouping_id().cast("int")
    )
    estimates = sketches.cube("merchant_id", "month").agg(
        grain.alias("grain"),
        sum_counts("txns").alias("txns"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("consumers"),
    )
    return estimates.select("grain", "merchant_id", "month", "txns", "consumers")


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate sale percentiles per feed and month. Sketching whole cents keeps each an actual amount."""
    sales = transactions.withColumn("month", start_of_month("txn_date")).filter(
        "amount > 0 AND month IS NOT NULL"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles_in_cents = quantiles(
        sales, ["feed", "month"], col("amount") * 100, probabilities
    )
    percentile_columns = (
        (col("quantiles")[index].cast("decimal(18,0)") / 100)
        .cast("decimal(18,2)")
        .alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    )
    return quantiles_in_cents.select(
        "feed", "month", col("count").alias("txns"), *percentile_columns
    )


def approx_active_consumers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish monthly buyer sketches per merchant and use them to estimate distinct buyers at every grain."""
    sketches = buyer_sketches(RetailTables(spark, data_dir).store())
    return active_consumers(publish(sketches, "BUYER_SKETCHES", warehouse))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per feed and month."""
    return amount_percentiles(RetailTables(spark, data_dir).transactions())
