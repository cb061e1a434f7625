"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.operators.baskets import frequent_pairs
from starload.retail.tables import RetailTables


def pair_affinity(store_txns: DataFrame, min_receipts: int) -> DataFrame:
    """Return product pairs on at least ``min_receipts`` receipts; lift above 1 means positive association."""
    basket_items = (
        store_txns.filter("amount > 0")
        .selectExpr("receipt_id AS basket", "product_id AS item")
        .dropna()
    )
    pairs, receipt_count = frequent_pairs(basket_items, min_receipts)
    lift = (
        col("together").cast("double")
        * receipt_count
        / (col("with_a").cast("double") * col("with_b"))
    )
    output_columns = [
        "product_a",
        "product_b",
        "receipts_both",
        "receipts_a",
        "receipts_b",
        "lift",
    ]
    return pairs.withColumn("lift", lift).toDF(*output_columns)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_receipts: int = 3
) -> DataFrame:
    """Find product pairs that co-occur on store receipts and compute their lift."""
    return pair_affinity(RetailTables(spark, data_dir).store(), min_receipts)


PAIR_AFFINITY_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS receipts
    FROM (SELECT DISTINCT receipt_id, product_id FROM sb_txns
          WHERE receipt_id IS NOT NULL AND product_id IS NOT NULL AND amount > 0))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts_both,
       a.receipts AS receipts_a, b.receipts AS receipts_b,
       count(*) * (SELECT count(DISTINCT receipt_id) FROM items) / (a.receipts * b.receipts) AS lift
FROM items a JOIN items b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3
"""
