"""Buyer segmentation by share of spend per product category."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
)

from starload.functions.measures import sum_money
from starload.operators.joins import salted_join
from starload.retail.tables import RetailTables
from starload.session import run_concurrently
from starload.storage.scratch import materialize_with_metrics
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4

_SQUARED_DISTANCE = "aggregate(zip_with(shares, mean_shares, (a, b) -> pow(a - b, 2)), 0D, (a, b) -> a + b)"


def build_spending_profiles(
    store_txns: DataFrame, categories: DataFrame, category_names: list[str]
) -> DataFrame:
    """Return each buyer's total ``spend`` and its ``shares`` per category, in ``category_names`` order."""
    sales = (
        store_txns.select("consumer_id", "product_id", "amount")
        .dropna()
        .filter("amount > 0")
    )
    category_spend = (
        salted_join(sales, categories.dropna(), ["product_id"])
        .groupBy("consumer_id", "category")
        .agg(F.sum("amount").alias("amount"))
    )
    # Each buyer's map has at most one entry per category.
    amounts = map_from_entries(
        collect_list(struct("category", col("amount").cast("double")))
    )
    buyers = category_spend.groupBy("consumer_id").agg(
        sum_money("amount").alias("spend"), amounts.alias("amounts")
    )
    shares = (
        coalesce(col("amounts")[name], lit(0.0)) / col("spend")
        for name in category_names
    )
    return buyers.select(
        "consumer_id", "spend", array(*shares).cast("array<double>").alias("shares")
    )


def assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Run k-means on ``shares`` and add a 1-based ``cluster_no``."""
    profiles, metrics = materialize_with_metrics(profiles)
    if not metrics["rows"]:
        return profiles.withColumn("cluster_no", lit(1))
    features_df = profiles.withColumn("features", array_to_vector(col("shares")))
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=50, tol=1e-3)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        *profiles.columns, (col("prediction") + 1).alias("cluster_no")
    )


def consumer_spend_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clusters: int = 6,
) -> DataFrame:
    """Cluster store buyers by their share of spend per product category.

    Publishes the centroids, and each buyer's cluster and squared distance to its centroid.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    tables = RetailTables(spark, data_dir)
    categories = tables.categories()
    category_names = sorted(
        row.category
        for row in categories.select("category").dropna().distinct().collect()
    )
    assignments = assign_clusters(
        build_spending_profiles(tables.store(), categories, category_names), clusters
    )
    mean_shares = array(*(avg(col("shares")[i]) for i in range(len(category_names))))
    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("consumers"),
        lit(category_names).cast("array<string>").alias("categories"),
        mean_shares.cast("array<double>").alias("mean_shares"),
    )
    # Safe to broadcast: one centroid per cluster, regardless of the number of buyers.
    members = assignments.join(
        broadcast(publish(centroids, "SPEND_CLUSTER_MEANS", warehouse)), "cluster_no"
    )
    result = members.selectExpr(
        "consumer_id", "spend", "cluster_no", f"{_SQUARED_DISTANCE} AS distance"
    )
    return publish(result, "SPEND_CLUSTERS", warehouse)
