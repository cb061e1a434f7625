"""Revenue reports by consumer attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, grouping, grouping_id, when

from starload.functions.measures import sum_counts, sum_money
from starload.operators.latest import top_n_per_key
from starload.retail.tables import RetailTables, get_current_profiles
from starload.retail.typed_sql import SOURCE_CTES, total


def cube_of(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute a cube over country, segment and feed; ``rolled_up`` is the grouping ID bitmask.

    Each consumer has one country and segment, so exact distinct counts are additive over those dimensions.
    When feeds are rolled up, each consumer is counted in only one. This keeps the cube's input small.
    """
    pre_aggregated = (
        transactions.groupBy("consumer_id", "feed")
        .agg(count("*").alias("txns"), F.sum("amount").alias("revenue"))
        .withColumn("first_feed", expr("min(feed) OVER (PARTITION BY consumer_id)"))
        .join(profiles, "consumer_id", "left")
        .groupBy("country", "segment", "feed")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("revenue").alias("revenue"),
            count("consumer_id").alias("in_feed"),
            count(when(col("feed") == col("first_feed"), col("consumer_id"))).alias(
                "counted_here"
            ),
        )
    )
    consumer_count = when(grouping("feed") == 1, F.sum("counted_here")).otherwise(
        F.sum("in_feed")
    )
    cube = pre_aggregated.cube("country", "segment", "feed").agg(
        grouping_id().cast("int").alias("rolled_up"),
        sum_counts("txns").alias("txns"),
        consumer_count.alias("consumers"),
        sum_money("revenue").alias("revenue"),
    )
    return cube.select(
        "rolled_up", "country", "segment", "feed", "txns", "consumers", "revenue"
    )


def top_consumers(
    transactions: DataFrame, profiles: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` registered consumers by revenue per country, breaking ties by lowest id."""
    consumer_totals = (
        transactions.filter("amount IS NOT NULL")
        .groupBy("consumer_id")
        .agg(count("*").alias("txns"), sum_money("amount").alias("revenue"))
        .join(profiles, "consumer_id")
    )
    ranked = top_n_per_key(
        consumer_totals, ["country"], [desc("revenue"), "consumer_id"], places
    )
    return ranked.select(
        "country", "place", "consumer_id", "consumer_name", "txns", "revenue"
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, consumers and revenue over every combination of country, segment and feed."""
    tables = RetailTables(spark, data_dir)
    return cube_of(tables.transactions(), get_current_profiles(tables.registrations()))


def top_consumers_by_country(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Find the top consumers in each country by combined store and online revenue."""
    tables = RetailTables(spark, data_dir)
    return top_consumers(
        tables.transactions(), get_current_profiles(tables.registrations()), places
    )


REVENUE_CUBE_SQL = f"""
WITH {SOURCE_CTES}
SELECT CAST(grouping(country, segment, feed) AS INTEGER) AS rolled_up, country, segment, feed,
       count(*) AS txns, count(DISTINCT consumer_id) AS consumers, {total("amount")} AS revenue
FROM transactions LEFT JOIN profiles USING (consumer_id)
GROUP BY CUBE (country, segment, feed) HAVING count(*) > 0
"""

TOP_CONSUMERS_SQL = f"""
WITH {SOURCE_CTES},
trade AS (
    SELECT consumer_id, count(*) AS txns, {total("amount")} AS revenue
    FROM transactions WHERE amount IS NOT NULL GROUP BY 1)
SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, consumer_id) AS INTEGER) AS place,
       consumer_id, consumer_name, txns, revenue
FROM trade JOIN profiles USING (consumer_id) QUALIFY place <= 10
"""
