"""Household reports and marketing audiences based on consumers' children."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    sequence,
)

from starload.functions.measures import sum_counts, sum_money
from starload.operators.joins import salted_join
from starload.retail.preferences import PREFERENCES_SQL, get_current_consents
from starload.retail.tables import (
    RetailTables,
    get_current_children,
    get_current_profiles,
    filter_purchases,
)
from starload.retail.typed_sql import SOURCE_CTES, total
from starload.storage.scratch import materialize, new_scratch_folder

MAX_CHILD_AGE = 17

_BIRTH_YEAR_BUCKET_SIZE = 100


def spend_by_age(
    transactions: DataFrame, children: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate sales by product category and age of the youngest child as of the purchase year.

    Each consumer's child birth years are collected into one array per century bucket in which they apply,
    so the join does not fan out transactions and the bucket size bounds the array length.
    """
    child_birth_year = col("child_birth_year")
    year_buckets = sequence(
        floor(child_birth_year / _BIRTH_YEAR_BUCKET_SIZE),
        floor((child_birth_year + MAX_CHILD_AGE) / _BIRTH_YEAR_BUCKET_SIZE),
    )
    birth_years = (
        children.withColumn("era", explode(year_buckets))
        .groupBy("consumer_id", "era")
        .agg(collect_set(child_birth_year).alias("born"))
    )
    year = col("year")
    required_columns = ["consumer_id", "txn_date", "amount"]
    sales = transactions.select("product_id", *required_columns).dropna(
        subset=required_columns
    )
    yearly_sales = (
        salted_join(sales, categories, ["product_id"], "left")
        .groupBy("consumer_id", F.year("txn_date").alias("year"), "category")
        .agg(count("*").alias("txns"), F.sum("amount").alias("revenue"))
    )
    return (
        yearly_sales.withColumn("era", floor(year / _BIRTH_YEAR_BUCKET_SIZE))
        .join(birth_years, ["consumer_id", "era"])
        .withColumn(
            "child_age",
            year - array_max(F.filter("born", lambda birth_year: birth_year <= year)),
        )
        .filter(col("child_age") <= MAX_CHILD_AGE)
        .groupBy("child_age", "category")
        .agg(
            sum_counts("txns").alias("txns"),
            count_distinct("consumer_id").alias("consumers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def lapsed_parents(
    transactions: DataFrame,
    registrations: DataFrame,
    consents: DataFrame,
    birth_year_range: tuple[int, int],
    quiet_since: date,
) -> DataFrame:
    """Return parents with email consent and no purchases since ``quiet_since``.

    Only parents of children born within ``birth_year_range`` (inclusive) are considered.
    """
    young_children = get_current_children(registrations).filter(
        col("child_birth_year").between(*birth_year_range)
    )
    parents = young_children.groupBy("consumer_id").agg(
        count("*").alias("young_children")
    )
    purchases_by_consumer = filter_purchases(transactions).groupBy("consumer_id")
    last_purchases = purchases_by_consumer.agg(F.max("txn_date").alias("last_purchase"))
    return (
        get_current_profiles(registrations)
        .join(parents, "consumer_id")
        .join(
            consents.filter("channel = 'email' AND granted"), "consumer_id", "left_semi"
        )
        .join(last_purchases, "consumer_id", "left")
        .filter(col("last_purchase").isNull() | (col("last_purchase") < quiet_since))
        .select(
            "consumer_id", "consumer_name", "country", "young_children", "last_purchase"
        )
    )


def spend_by_child_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report household spend by category and age of the youngest child, counting each transaction once."""
    tables = RetailTables(spark, data_dir)
    return spend_by_age(
        tables.transactions(),
        get_current_children(tables.registrations()),
        tables.categories(),
    )


def lapsed_parent_audience(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    born_from: int = 2019,
    born_to: int = 2024,
    quiet_since: date = date(2023, 11, 1),
) -> DataFrame:
    """Export a win-back audience: parents of young children with email consent and no recent purchases.

    It is written to a new ``folder`` as pipe-delimited files with headers, for the mailing tool.
    """
    tables = RetailTables(spark, data_dir)
    consents = get_current_consents(tables.raw("profile_files"))
    audience = materialize(
        lapsed_parents(
            tables.transactions(),
            tables.registrations(),
            consents,
            (born_from, born_to),
            quiet_since,
        )
    )
    audience.write.csv(
        folder or new_scratch_folder(spark, "audience"),
        sep="|",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return audience


SPEND_BY_AGE_SQL = f"""
WITH {SOURCE_CTES},
aged AS (
    SELECT t.*, CAST(year(txn_date) AS INTEGER) - (
               SELECT max(child_birth_year) FROM children c
               WHERE c.consumer_id = t.consumer_id AND child_birth_year <= year(txn_date)) AS child_age
    FROM transactions t WHERE amount IS NOT NULL)
SELECT child_age, category, count(*) AS txns, count(DISTINCT consumer_id) AS consumers,
       {total("amount")} AS revenue
FROM aged LEFT JOIN products ON product_id = id WHERE child_age <= {MAX_CHILD_AGE} GROUP BY 1, 2
"""

LAPSED_PARENTS_SQL = f"""
WITH {SOURCE_CTES}, {PREFERENCES_SQL}
SELECT * FROM (
    SELECT consumer_id, consumer_name, country,
           (SELECT count(*) FROM children c
            WHERE c.consumer_id = p.consumer_id AND child_birth_year BETWEEN 2019 AND 2024) AS young_children,
           (SELECT max(txn_date) FROM purchases b WHERE b.consumer_id = p.consumer_id) AS last_purchase
    FROM profiles p
    WHERE consumer_id IN (SELECT consumer_id FROM consents WHERE channel = 'email' AND granted))
WHERE young_children > 0 AND (last_purchase IS NULL OR last_purchase < DATE '2023-11-01')
"""
