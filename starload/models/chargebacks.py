"""Chargeback risk model for card payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    pmod,
    when,
)

from starload.functions.measures import start_of_day
from starload.models.logistic import LogisticModel
from starload.operators.joins import salted_join
from starload.retail.tables import RetailTables
from starload.storage.scratch import materialize, materialize_with_metrics
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

FEATURES = {
    "log_amount": "log1p(greatest(amount, 0))",
    "no_amount": "amount IS NULL",
    "refund": "amount < 0",
    "no_sale": "sale_hour IS NULL",
    "guest": "guest",
    "promo": "promo",
    "night": "sale_hour < 6",
    "morning": "sale_hour BETWEEN 6 AND 11",
    "evening": "sale_hour BETWEEN 18 AND 19",
    "late_evening": "sale_hour >= 20",
    "merchant_risk": "merchant_risk",
}

_NUM_FOLDS = 5
# Prior strength: at this many expected chargebacks, a merchant's rate and the base rate have equal weight.
_PRIOR_CHARGEBACKS = 4


def get_labelled_postings(ledger: DataFrame, store_txns: DataFrame) -> DataFrame:
    """Return deduplicated settled or charged-back postings that have a timestamp, joined to sale attributes."""
    postings = (
        ledger.filter("posted_at IS NOT NULL AND status IN ('SETTLED', 'CHARGEBACK')")
        .withColumn("chargeback", col("status") == "CHARGEBACK")
        .selectExpr(
            "id AS posting_id",
            "txn_id",
            "merchant_id",
            "posted_at",
            "amount",
            "chargeback",
        )
        .distinct()
    )
    sales = store_txns.selectExpr(
        "txn_id",
        "consumer_id IS NULL AS guest",
        "promo",
        "hour(created_at) AS sale_hour",
    )
    return salted_join(materialize(postings), sales, ["txn_id"], "left").drop("txn_id")


def compute_merchant_risk_scores(train_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute each merchant's log ratio of observed to expected chargebacks, shrunk towards the average.

    Scores are computed out of fold to prevent target leakage: each ``fold`` excludes its own postings.
    The last fold has no training rows, and its value is the one used for scoring.
    """
    fold_counts = train_df.groupBy("merchant_id", col("fold").alias("own_fold")).agg(
        count("*").alias("postings"), count_if("chargeback").alias("chargebacks")
    )
    out_of_fold = fold_counts.withColumn(
        "fold", explode(lit(list(range(_NUM_FOLDS + 1))))
    ).filter("fold <> own_fold")
    ratio = (F.sum("chargebacks") + _PRIOR_CHARGEBACKS) / (
        F.sum("postings") * base_rate + _PRIOR_CHARGEBACKS
    )
    return out_of_fold.groupBy("merchant_id", "fold").agg(
        log(ratio).alias("merchant_risk")
    )


def chargeback_risk_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = date(2023, 10, 1),
) -> DataFrame:
    """Train a chargeback model and score the card payments posted on or after ``cutoff``.

    Training uses only postings before ``cutoff``. The model and scores are written to the warehouse.
    """
    warehouse = warehouse or create_scratch_warehouse(spark)
    tables = RetailTables(spark, data_dir)
    is_training = col("posted_at") < start_of_day(cutoff)
    fold = when(is_training, pmod(F.hash("posting_id"), lit(_NUM_FOLDS))).otherwise(
        _NUM_FOLDS
    )
    postings, metrics = materialize_with_metrics(
        get_labelled_postings(tables.raw("txn_fct"), tables.store()).withColumn(
            "fold", fold
        ),
        base_rate=avg(when(is_training, col("chargeback").cast("int"))),
    )
    merchant_risks = compute_merchant_risk_scores(
        postings.filter(is_training), metrics["base_rate"] or 0.0
    )
    merchant_risks = publish(merchant_risks, "CHARGEBACK_MERCHANT_RISK", warehouse)
    postings = salted_join(postings, merchant_risks, ["merchant_id", "fold"], "left")
    model = LogisticModel.fit(postings.filter(is_training), FEATURES, "chargeback")
    warehouse.replace("CHARGEBACK_MODEL", model.to_frame(spark))
    scores = postings.filter(~is_training).select(
        "posting_id", "chargeback", model.probability.alias("score")
    )
    return publish(scores, "CHARGEBACK_SCORES", warehouse)
