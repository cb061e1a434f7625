"""Propensity model for a repeat purchase within three months.

The model is trained on snapshots at earlier cutoffs, whose three-month outcomes are already known,
and then applied at the scoring cutoff. Data dated on or after that cutoff never affects a score.

Each training period has its own intercept and scoring uses the latest, so overall growth is not
attributed to buyer behaviour. To discount spikes such as a one-off sale, both features and labels weight
each visit by the probability that it would also have occurred on a normal day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    bool_or,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    product,
    sort_array,
    struct,
    when,
)

from starload.models.logistic import LogisticModel
from starload.models.rushes import with_baseline_share
from starload.retail.tables import RetailTables, filter_purchases
from starload.storage.scratch import materialize
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

HORIZON_MONTHS = 3
LOOKBACK_WINDOWS_DAYS = (30, 90, 180, 365)

FEATURES = {
    "recency": "recency / 365",
    "log_recency": "log1p(recency)",
    "log_tenure": "log1p(tenure)",
    "log_visits": "log1p(visits)",
    "visits_missed": "log1p(recency * visits / (tenure - recency + 30))",
    "log_spend_per_visit": "log1p(try_divide(spend, visits))",
    **{
        f"log_visits_in_{days}_days": f"log1p(visits_{days})"
        for days in LOOKBACK_WINDOWS_DAYS
    },
}


def build_purchase_features(
    store_txns: DataFrame, cutoff: date, num_periods: int
) -> DataFrame:
    """Build each buyer's features and ``bought`` label at the cutoff and at each earlier ``periods_back``.

    ``bought_by_habit`` is the probability of a purchase without volume spikes, known only before the cutoff.
    """
    by_day = filter_purchases(store_txns).groupBy("consumer_id", "txn_date")
    visits = materialize(by_day.agg(F.sum("amount").alias("amount")))
    weighted_visits = with_baseline_share(visits, when(col("txn_date") < cutoff, 1))
    visits_by_period = weighted_visits.withColumn(
        "periods_back", explode(lit(list(range(num_periods + 1))))
    )
    months_back = col("periods_back") * HORIZON_MONTHS
    age = datediff(add_months(lit(cutoff), -months_back), "txn_date")
    weight = when(age > 0, col("habitual"))
    # A buyer has at most one visit per calendar day, so the list is small even for a hot key like a house card.
    past_visits = collect_list(when(age > 0, struct(age.alias("age"), "habitual")))
    expected_recency = aggregate(
        sort_array(past_visits, asc=False),
        F.max(age).cast("double"),
        lambda acc, visit: acc + visit.habitual * (visit.age - acc),
    )
    return (
        visits_by_period.filter(
            col("txn_date") < add_months(lit(cutoff), HORIZON_MONTHS - months_back)
        )
        .groupBy("consumer_id", "periods_back")
        .agg(
            expected_recency.alias("recency"),
            F.max(age).alias("tenure"),
            F.sum(weight).alias("visits"),
            F.sum(weight * col("amount")).alias("spend"),
            *(
                F.sum(when(age <= days, weight)).alias(f"visits_{days}")
                for days in LOOKBACK_WINDOWS_DAYS
            ),
            bool_or(age <= 0).alias("bought"),
            (1 - product(when(age <= 0, 1 - col("habitual")).otherwise(1))).alias(
                "bought_by_habit"
            ),
        )
        .filter("tenure > 0")
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = date(2023, 11, 1),
    training_periods: int = 2,
) -> DataFrame:
    """Train a repeat purchase model and score every store buyer for the three months from ``cutoff``.

    The training set contains all buyers at each of ``training_periods`` earlier cutoffs, three months apart.
    Publishes the model and each buyer's ``score`` alongside the actual outcome, ``bought``.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    features_df = materialize(
        build_purchase_features(
            RetailTables(spark, data_dir).store(), cutoff, training_periods
        )
    )
    intercepts = {
        f"period_{period}": f"periods_back = {period}"
        for period in range(2, training_periods + 1)
    }
    model = LogisticModel.fit(
        features_df.filter("periods_back > 0"), FEATURES | intercepts, "bought_by_habit"
    )
    warehouse.replace("REPEAT_PURCHASE_MODEL", model.to_frame(spark))
    scoring_df = features_df.filter("periods_back = 0")
    scores = scoring_df.select(
        "consumer_id", "bought", model.probability.alias("score")
    )
    return publish(scores, "REPEAT_PURCHASE_SCORES", warehouse)
