"""A registration dimension with stable surrogate keys, so fact tables never need reloading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.types import StructType

from starload.operators.joins import salted_join, join_snapshots
from starload.operators.merge import upsert, with_stored_row
from starload.retail.tables import (
    FEED_COLUMNS,
    PROFILE_COLUMNS,
    TRANSACTION_COLUMNS,
    RetailTables,
    get_current_profiles,
    parse_registrations,
)
from starload.retail.typed_sql import (
    FEED_FILE_CTES,
    SOURCE_CTES,
    accepted_records_sql,
    build_source_ctes,
)
from starload.session import shuffles_sized_for
from starload.storage.scratch import compute_with_bounded_task_size, materialize
from starload.storage.table import Layout
from starload.storage.warehouse import ParquetWarehouse, publish

CONSUMER_DIM = "CONSUMER_DIM"
STORE_TXN_FACT = "STORE_TXN_FACT"

_DIMENSION_SCHEMA = (
    "regis_key string, consumer_id bigint, consumer_name string, country string, segment string, "
    "updated_at timestamp_ntz, registered boolean"
)


class RegistrationDimension:
    """A dimension with one row per consumer and a random surrogate key assigned on first insert.

    Unregistered buyers can be given a placeholder row with ``registered`` set to false.
    """

    def __init__(self, warehouse: ParquetWarehouse, name: str = CONSUMER_DIM):
        self.table = warehouse.table(name, Layout(order="consumer_id"))
        self._schema = StructType.fromDDL(_DIMENSION_SCHEMA)

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame before the first merge."""
        return self.table.read_or_empty(_DIMENSION_SCHEMA)

    def merge(self, registrations: DataFrame) -> int:
        """Upsert typed registrations and return the number of rows inserted or updated.

        An update only replaces a stored row with lower precedence, so batch order doesn't matter.
        """
        updates = (
            get_current_profiles(registrations)
            .withColumn("registered", lit(True))
            .to(self._schema)
        )
        precedence_columns = ["registered", "updated_at", *PROFILE_COLUMNS]
        supersedes_stored = struct(*precedence_columns) > struct(
            *(f"stored.{name}" for name in precedence_columns)
        )
        with shuffles_sized_for(
            registrations.sparkSession, [registrations, self.read()]
        ):
            changes = with_stored_row(self.table, updates, ["consumer_id"]).filter(
                supersedes_stored
            )
            keyed_changes = changes.withColumn(
                "regis_key", expr("coalesce(stored.regis_key, uuid())")
            )
            return upsert(self.table, keyed_changes.drop("stored"), ["consumer_id"])

    def add_placeholders(self, transactions: DataFrame) -> int:
        """Insert a placeholder with a new surrogate key for each missing buyer, and return the count."""
        buyers = transactions.select("consumer_id").dropna().distinct()
        existing = self.read()
        missing_buyers = buyers.join(existing, "consumer_id", "left_anti")
        placeholders = missing_buyers.selectExpr(
            "uuid() AS regis_key", "consumer_id", "false AS registered"
        )
        with shuffles_sized_for(transactions.sparkSession, [transactions, existing]):
            return upsert(self.table, placeholders.to(self._schema), ["consumer_id"])


def add_surrogate_keys(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build fact rows by adding a random ``txn_key`` and the consumer's ``regis_key``, if any."""
    joined = salted_join(
        transactions,
        dimension.select("consumer_id", "regis_key"),
        ["consumer_id"],
        "left",
    )
    return joined.selectExpr("uuid() AS txn_key", "regis_key", *transactions.columns)


def merge_with_status(
    dimension: RegistrationDimension, registrations: DataFrame
) -> DataFrame:
    """Merge registrations and report the outcome for every consumer.

    Each is marked 'inserted', 'updated' or 'unchanged', with a flag for whether its key was preserved.
    """
    existing = dimension.read().select(
        "consumer_id", "regis_key", struct(*PROFILE_COLUMNS)
    )
    before_merge = materialize(existing.toDF("consumer_id", "old_key", "old"))
    dimension.merge(registrations)
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*PROFILE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    key_kept = col("regis_key").eqNullSafe(col("old_key"))
    joined = dimension.read().join(before_merge, "consumer_id", "left")
    return joined.select(
        "consumer_id",
        *PROFILE_COLUMNS,
        action.alias("action"),
        key_kept.alias("key_kept"),
    )


def resolve_placeholders(
    warehouse: ParquetWarehouse, registrations: DataFrame
) -> DataFrame:
    """Merge late-arriving registrations into the dimension. The fact table is read but not rewritten.

    Returns each consumer's state ('known' already, 'resolved' from a placeholder, still a 'placeholder',
    or 'new') and the number of fact rows that reference the consumer's key.
    """
    dimension = RegistrationDimension(warehouse)
    existing = dimension.read()
    with shuffles_sized_for(warehouse.spark, [existing]):
        before_merge = materialize(
            existing.selectExpr("consumer_id", "registered AS was_registered")
        )
    dimension.merge(registrations)
    state = (
        when(col("was_registered").isNull(), "new")
        .when(col("was_registered"), "known")
        .when(col("registered"), "resolved")
        .otherwise("placeholder")
    )
    txn_count = coalesce("count", lit(0))
    consumers = dimension.read()
    fact = warehouse.read(STORE_TXN_FACT)
    report = (
        consumers.join(before_merge, "consumer_id", "left")
        .join(fact.groupBy("regis_key").count(), "regis_key", "left")
        .select(
            "consumer_id", state.alias("state"), "updated_at", txn_count.alias("txns")
        )
    )
    return compute_with_bounded_task_size(report, [consumers, fact])


def diff_profile_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return consumers 'added', 'removed' or 'changed' between two snapshots, with old and new values."""
    changes = join_snapshots(old_df, new_df, ["consumer_id"], PROFILE_COLUMNS).filter(
        "old IS DISTINCT FROM new"
    )
    return changes.selectExpr(
        "consumer_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.consumer_name AS old_name",
        "new.consumer_name AS new_name",
        "old.country AS old_country",
        "new.country AS new_country",
        "old.segment AS old_segment",
        "new.segment AS new_segment",
    )


def registration_merge(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse
) -> DataFrame:
    """Upsert incoming registrations into the dimension, and report the status of each row and key."""
    registrations = RetailTables(spark, data_dir).registrations()
    return merge_with_status(RegistrationDimension(warehouse), registrations)


def placeholder_fact_load(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse
) -> DataFrame:
    """Load the store fact table, adding a placeholder dimension row and key for each unregistered buyer."""
    sales = RetailTables(spark, data_dir).store().select(*TRANSACTION_COLUMNS)
    dimension = RegistrationDimension(warehouse)
    dimension.add_placeholders(sales)
    consumers = dimension.read()
    with shuffles_sized_for(spark, [sales, consumers]):
        return publish(add_surrogate_keys(sales, consumers), STORE_TXN_FACT, warehouse)


def placeholder_resolution(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse
) -> DataFrame:
    """Resolve placeholders from incoming registrations, so earlier sales join to their buyers' profiles."""
    return resolve_placeholders(
        warehouse, RetailTables(spark, data_dir).registrations()
    )


def regis_dim_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a full refresh from the latest delivery of registration files would change."""
    tables = RetailTables(spark, data_dir)
    incoming = parse_registrations(
        tables.delivery("1cp").accept(FEED_COLUMNS["1cp"]).records
    )
    return diff_profile_snapshots(
        get_current_profiles(tables.registrations()), get_current_profiles(incoming)
    )


PROFILE_DIFFERENCES_SQL = f"""
WITH {FEED_FILE_CTES},
delivered AS ({accepted_records_sql("1cp", FEED_COLUMNS["1cp"])}),
o AS (WITH {SOURCE_CTES} SELECT * FROM profiles),
n AS (WITH {build_source_ctes(registration_feed="delivered")} SELECT * FROM profiles)
SELECT coalesce(o.consumer_id, n.consumer_id) AS consumer_id,
       CASE WHEN o.consumer_id IS NULL THEN 'added' WHEN n.consumer_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.consumer_name AS old_name, n.consumer_name AS new_name, o.country AS old_country,
       n.country AS new_country, o.segment AS old_segment, n.segment AS new_segment
FROM o FULL JOIN n ON o.consumer_id = n.consumer_id
WHERE o.consumer_id IS NULL OR n.consumer_id IS NULL
   OR o.consumer_name IS DISTINCT FROM n.consumer_name
   OR o.country IS DISTINCT FROM n.country OR o.segment IS DISTINCT FROM n.segment
"""
