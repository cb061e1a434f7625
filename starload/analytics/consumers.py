"""Consumer analytics: summaries, cohort retention, channel overlap and RFM scores."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    grouping,
    lit,
    months_between,
    struct,
    when,
)

from starload.functions.measures import MONEY_TYPE, to_money, sum_money, start_of_month
from starload.operators.ordered import OrderedGroups, running_total
from starload.retail.tables import AS_OF, RetailTables, filter_purchases
from starload.retail.typed_sql import SOURCE_CTES, month, total
from starload.storage.scratch import materialize_with_metrics
from starload.storage.warehouse import Warehouse, publish


def consumer_summary(transactions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return one row per registered consumer with child count, activity in both channels and top merchant.

    Grouping sets aggregate transactions by day and by merchant in one scan; later steps use those aggregates.
    """
    grouping_sets = [["consumer_id", "txn_date"], ["consumer_id", "merchant_id"]]
    subtotals = (
        transactions.filter("consumer_id IS NOT NULL")
        .groupingSets(grouping_sets, "consumer_id", "txn_date", "merchant_id")
        .agg(
            (grouping("merchant_id") == 1).alias("is_day"),
            count("*").alias("txns"),
            F.sum(when(col("feed") == "SB", col("amount"))).alias("store"),
            F.sum(when(col("feed") == "OL", col("amount"))).alias("online"),
        )
    )
    merchant_sort_key = when(
        col("merchant_id").isNotNull(), struct(-col("txns"), "merchant_id")
    )
    consumer_activity = subtotals.groupBy("consumer_id").agg(
        *(
            F.sum(when(col("is_day"), col(name))).alias(name)
            for name in ("txns", "store", "online")
        ),
        count("txn_date").alias("active_days"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.min(merchant_sort_key)["merchant_id"].alias("top_merchant_id"),
    )
    child_counts = registrations.groupBy("consumer_id").agg(
        count_distinct("child_no").alias("children")
    )
    return child_counts.join(consumer_activity, "consumer_id", "left").select(
        "consumer_id",
        "children",
        coalesce("txns", lit(0)).alias("txns"),
        coalesce("active_days", lit(0)).alias("active_days"),
        to_money("store").alias("store_revenue"),
        to_money("online").alias("online_revenue"),
        "first_date",
        "last_date",
        "top_merchant_id",
    )


def cohort_retention(transactions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Count each monthly cohort's active buyers in its registration month and in each later month."""
    dated_registrations = registrations.filter("registered_on IS NOT NULL")
    cohorts = dated_registrations.groupBy("consumer_id").agg(
        start_of_month(F.min("registered_on")).alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    active_counts = (
        filter_purchases(transactions)
        .select("consumer_id", start_of_month("txn_date").alias("month"))
        .distinct()
        .join(cohorts, "consumer_id")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_consumers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_consumers",
        "active_consumers / cohort_size AS retention",
    )


def buyers_by_channel(transactions: DataFrame) -> DataFrame:
    """Count monthly store-only, online-only and cross-channel buyers, plus store buyers new to online."""
    monthly_first_purchases = (
        filter_purchases(transactions)
        .groupBy("consumer_id", start_of_month("txn_date").alias("month"))
        .agg(
            F.min(when(col("feed") == "SB", col("txn_date"))).alias("store"),
            F.min(when(col("feed") == "OL", col("txn_date"))).alias("online"),
        )
    )
    store_date = col("store")
    online_date = col("online")
    consumer_window = Window.partitionBy("consumer_id")
    is_new_to_online = (online_date == F.min(online_date).over(consumer_window)) & (
        F.min(store_date).over(consumer_window) < online_date
    )
    return (
        monthly_first_purchases.withColumn("went_online", is_new_to_online)
        .groupBy("month")
        .agg(
            count_if(online_date.isNull()).alias("store_only"),
            count_if(store_date.isNull()).alias("online_only"),
            count_if(store_date.isNotNull() & online_date.isNotNull()).alias(
                "both_channels"
            ),
            count_if("went_online").alias("new_to_online"),
        )
    )


def with_rank_scores(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int = 5
) -> DataFrame:
    """Score rows from 1 to ``num_buckets`` per non-null measure, by the exact fraction with a lower value.

    Instead of ranking every row, this uses cumulative counts over the distinct values to find the few
    bucket boundaries. Ties get the same score.
    """
    df, input_metrics = materialize_with_metrics(df)
    measure_columns = [
        measure.cast(MONEY_TYPE).alias(name) for name, measure in measures.items()
    ]
    value_counts, value_metrics = materialize_with_metrics(
        df.unpivot([], measure_columns, "score", "value")
        .groupBy("score", "value")
        .count()
    )
    ordered_groups = OrderedGroups(
        value_counts, ["score"], ["value"], value_metrics["rows"]
    )
    cumulative_counts = ordered_groups.calculate(
        value_counts, up_to=running_total(col("count"))
    )
    # The inclusive cumulative count gives the next value's bucket; the exclusive count gives this value's.
    row_count = input_metrics["rows"]
    increment = expr(
        f"{num_buckets} * up_to DIV {row_count} - {num_buckets} * (up_to - count) DIV {row_count}"
    )
    # A measure's increments sum to num_buckets, so at most that many rows are collected per measure.
    boundaries = (
        cumulative_counts.select("score", "value", increment.alias("rise"))
        .filter("rise > 0")
        .collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for boundary in boundaries:
        scores[boundary.score] += when(
            measures[boundary.score] > boundary.value, boundary.rise
        ).otherwise(0)
    return df.withColumns(scores)


def consumer_summary_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one summary row per registered consumer, with child count and activity in both channels."""
    tables = RetailTables(spark, data_dir)
    summary = consumer_summary(tables.transactions(), tables.registrations())
    return publish(summary, "CONSUMER_SUMMARY", warehouse)


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly purchase retention for each registration cohort."""
    tables = RetailTables(spark, data_dir)
    return cohort_retention(tables.transactions(), tables.registrations())


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's buyers by channel: store, online or both."""
    return buyers_by_channel(RetailTables(spark, data_dir).transactions())


def consumer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each store buyer quintile scores from 1 to 5 for recency, frequency and spend (RFM)."""
    purchases = filter_purchases(RetailTables(spark, data_dir).store()).filter(
        col("txn_date") < as_of
    )
    buyers = purchases.groupBy("consumer_id").agg(
        datediff(lit(as_of), F.max("txn_date")).alias("recency_days"),
        count_distinct("txn_date").alias("frequency"),
        sum_money("amount").alias("spend"),
    )
    rfm_measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "spend_score": col("spend"),
    }
    return with_rank_scores(buyers, rfm_measures)


CONSUMER_SUMMARY_SQL = f"""
WITH {SOURCE_CTES},
families AS (SELECT consumer_id, count(DISTINCT child_no) AS children FROM registrations GROUP BY 1),
favourites AS (
    SELECT consumer_id, merchant_id AS top_merchant_id FROM transactions WHERE merchant_id IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY count(*) DESC, merchant_id) = 1)
SELECT consumer_id, families.children, count(feed) AS txns, count(DISTINCT txn_date) AS active_days,
       {total("CASE WHEN feed = 'SB' THEN amount END")} AS store_revenue,
       {total("CASE WHEN feed = 'OL' THEN amount END")} AS online_revenue,
       min(txn_date) AS first_date, max(txn_date) AS last_date, top_merchant_id
FROM families LEFT JOIN transactions USING (consumer_id) LEFT JOIN favourites USING (consumer_id)
GROUP BY consumer_id, families.children, top_merchant_id
"""

COHORT_RETENTION_SQL = f"""
WITH {SOURCE_CTES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT consumer_id, {month("min(registered_on)")} AS cohort_month FROM registrations GROUP BY 1))
SELECT cohort_month, CAST(date_diff('month', cohort_month, txn_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT consumer_id) AS active_consumers, active_consumers / cohort_size AS retention
FROM cohorts JOIN purchases USING (consumer_id) WHERE txn_date >= cohort_month GROUP BY 1, 2, 3
"""

CHANNEL_OVERLAP_SQL = f"""
WITH {SOURCE_CTES},
firsts AS (
    SELECT consumer_id, min(txn_date) FILTER (feed = 'SB') AS first_store,
           min(txn_date) FILTER (feed = 'OL') AS first_online
    FROM purchases GROUP BY 1),
monthly AS (
    SELECT {month("txn_date")} AS month, bool_or(feed = 'SB') AS in_store, bool_or(feed = 'OL') AS on_web,
           bool_or(txn_date = first_online AND first_store < first_online) AS is_new
    FROM purchases JOIN firsts USING (consumer_id) GROUP BY consumer_id, 1)
SELECT month, count(*) FILTER (NOT on_web) AS store_only, count(*) FILTER (NOT in_store) AS online_only,
       count(*) FILTER (in_store AND on_web) AS both_channels, count(*) FILTER (is_new) AS new_to_online
FROM monthly GROUP BY month
"""


def _score_sql(order_by: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER () AS INTEGER)"


RFM_SCORES_SQL = f"""
SELECT *, {_score_sql("recency_days DESC")} AS recency_score, {_score_sql("frequency")} AS frequency_score,
       {_score_sql("spend")} AS spend_score
FROM (SELECT consumer_id, CAST(DATE '{AS_OF}' - max(txn_date) AS INTEGER) AS recency_days,
             count(DISTINCT txn_date) AS frequency, {total("amount")} AS spend
      FROM sb_txns WHERE consumer_id IS NOT NULL AND amount > 0 AND txn_date < DATE '{AS_OF}' GROUP BY 1)
"""
