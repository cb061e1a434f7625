"""Write-audit-publish: publish a fact table only if its row counts and amounts reconcile with the sources."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from starload.functions.frames import union_by_name
from starload.functions.measures import sum_counts, sum_money, start_of_month
from starload.retail.mart import (
    REGIS_DIM,
    RTL_TXN_FACT,
    read_target_settings,
    build_raw_table_plan,
)
from starload.retail.tables import AS_OF, union_transaction_feeds
from starload.retail.typed_sql import SOURCE_CTES, month, total
from starload.storage.scratch import materialize, materialize_with_metrics
from starload.storage.staging import StagingArea
from starload.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def compute_control_totals(transactions_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per feed and month."""
    return transactions_df.groupBy(
        "feed", start_of_month("txn_date").alias("month")
    ).agg(count("*").alias("row_count"), sum_money("amount").alias("amount"))


def compute_staged_control_totals(staging: StagingArea) -> DataFrame:
    """Compute control totals for the two staged transaction feeds, independently of any load query."""
    return compute_control_totals(
        union_transaction_feeds(staging.read("SB"), staging.read("OL"))
    )


def publish_if_reconciled(
    candidate_df: DataFrame,
    source_totals_df: DataFrame,
    warehouse: Warehouse,
    table: str,
) -> DataFrame:
    """Materialize ``candidate_df`` and publish it as ``table`` only if its totals match ``source_totals_df``.

    The same materialized copy is audited and published. Returns the reconciliation report. Months that
    appear only in the candidate are also compared, so both extra and missing rows block publishing.
    """
    materialized_df = materialize(candidate_df)
    combined_totals_df = union_by_name(
        [
            source_totals_df.toDF("feed", "month", "source_rows", "source_amount"),
            compute_control_totals(materialized_df).toDF(
                "feed", "month", "fact_rows", "fact_amount"
            ),
        ]
    )
    comparison_df = combined_totals_df.groupBy("feed", "month").agg(
        *(sum_counts(name).alias(name) for name in ("source_rows", "fact_rows")),
        *(sum_money(name).alias(name) for name in ("source_amount", "fact_amount")),
    )
    comparison_df, metrics = materialize_with_metrics(
        comparison_df.withColumn(
            "balanced", expr("source_rows = fact_rows AND source_amount = fact_amount")
        ),
        differences=count_if(~col("balanced")),
    )
    if metrics["differences"]:
        log.warning(
            "%s was not published: %d totals differ", table, metrics["differences"]
        )
    else:
        warehouse.replace(table, materialized_df)
    return comparison_df.withColumn("published", lit(not metrics["differences"]))


def balanced_fact_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    load_date: date = AS_OF,
) -> DataFrame:
    """Build the fact table and publish it only if its monthly row counts and amounts match the sources.

    The candidate is built by running the fact's configured load query on the staged sources. The dimension
    is also loaded if it is missing from the warehouse, so the published fact's foreign keys stay valid.
    """
    plan = build_raw_table_plan(
        spark, data_dir, read_target_settings(REGIS_DIM, RTL_TXN_FACT)
    )
    warehouse = warehouse or plan.warehouse
    dim_target, fact_target = plan.targets
    plan.ingest(load_date)
    if not warehouse.holds(REGIS_DIM):
        warehouse.replace(
            REGIS_DIM, dim_target.rows(plan.staging, warehouse, load_date)
        )
    candidate_df = fact_target.rows(plan.staging, warehouse, load_date)
    return publish_if_reconciled(
        candidate_df,
        compute_staged_control_totals(plan.staging),
        warehouse,
        RTL_TXN_FACT,
    )


RECONCILED_TOTALS_SQL = f"""
WITH {SOURCE_CTES}
SELECT feed, {month("txn_date")} AS month, count(*) AS source_rows, count(*) AS fact_rows,
       {total("amount")} AS source_amount, {total("amount")} AS fact_amount,
       true AS balanced, true AS published
FROM transactions GROUP BY 1, 2
"""
