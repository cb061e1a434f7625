"""SCD Type 2 history of each consumer's country and segment, with point-in-time lookups for facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from starload.operators.latest import latest_per_key
from starload.operators.ordered import (
    OrderedGroups,
    as_of_join,
    next_row,
    previous_row,
    running_total,
)
from starload.retail.tables import RetailTables
from starload.retail.typed_sql import SOURCE_CTES
from starload.storage.scratch import materialize_with_metrics
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

HISTORY_TABLE = "REGIS_HISTORY"
TRACKED_COLUMNS = ["country", "segment"]


def build_profile_history(registrations: DataFrame) -> DataFrame:
    """Return one row, with a surrogate key, per version of a consumer's country and segment.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version.
    """
    timestamped = registrations.filter("updated_at IS NOT NULL")
    updates, metrics = materialize_with_metrics(
        latest_per_key(timestamped, ["consumer_id", "updated_at"], TRACKED_COLUMNS)
    )
    ordered_groups = OrderedGroups(
        updates, ["consumer_id"], ["updated_at"], metrics["rows"]
    )
    with_previous = ordered_groups.calculate(
        updates, before=previous_row(*TRACKED_COLUMNS)
    )
    changes = with_previous.filter(
        ~struct(*TRACKED_COLUMNS).eqNullSafe(col("before"))
    ).drop("before")
    versions = ordered_groups.calculate(
        changes, version=running_total(lit(1)), after=next_row("updated_at")
    )
    return versions.selectExpr(
        "uuid() AS version_key",
        "consumer_id",
        "CAST(version AS INT) AS version",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "after.updated_at AS valid_to",
    )


def join_point_in_time_version(
    transactions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each transaction to the version in effect at the end of its business day."""
    end_of_day_versions = versions.filter(
        "valid_to IS NULL OR CAST(valid_to AS DATE) > CAST(valid_from AS DATE)"
    )
    versions_by_day = end_of_day_versions.selectExpr(
        "consumer_id",
        "CAST(valid_from AS DATE) AS day",
        "version_key",
        "version",
        *TRACKED_COLUMNS,
    )
    return as_of_join(
        transactions,
        versions_by_day,
        "consumer_id",
        "txn_date",
        "day",
        event_id="txn_id",
    )


def regis_dim_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 consumer history and return it without the surrogate key."""
    versions = build_profile_history(RetailTables(spark, data_dir).registrations())
    return publish(versions, HISTORY_TABLE, warehouse).drop("version_key")


def fact_point_in_time_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each store transaction with its consumer's profile as of the business day."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    tables = RetailTables(spark, data_dir)
    versions = publish(
        build_profile_history(tables.registrations()), HISTORY_TABLE, warehouse
    )
    sales = tables.store().select("txn_id", "consumer_id", "txn_date", "amount")
    fact = join_point_in_time_version(sales, versions)
    return publish(fact, "POINT_IN_TIME_FACT", warehouse).drop("version_key")


PROFILE_VERSIONS_SQL = f"""
WITH {SOURCE_CTES},
edits AS (
    SELECT consumer_id, updated_at, country, segment FROM registrations WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consumer_id, updated_at ORDER BY country DESC NULLS LAST, segment DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM edits
    WINDOW w AS (PARTITION BY consumer_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
         OR country IS DISTINCT FROM lag(country) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w)
SELECT consumer_id, CAST(row_number() OVER v AS INTEGER) AS version, country, segment,
       updated_at AS valid_from, lead(updated_at) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY consumer_id ORDER BY updated_at)
"""

POINT_IN_TIME_FACT_SQL = f"""
SELECT t.txn_id, t.consumer_id, t.txn_date, t.amount, v.version, v.country, v.segment
FROM sb_txns t
LEFT JOIN ({PROFILE_VERSIONS_SQL}) v
    ON v.consumer_id = t.consumer_id AND CAST(v.valid_from AS DATE) <= t.txn_date
QUALIFY row_number() OVER (PARTITION BY t.txn_id ORDER BY v.version DESC) = 1
"""
