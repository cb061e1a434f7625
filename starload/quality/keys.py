"""Audits for referential integrity and randomly generated surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starload.functions.frames import union_by_name
from starload.functions.measures import sum_counts, sum_money
from starload.operators.joins import null_safe_anti_join, null_safe_key_condition
from starload.retail.mart import (
    CHILD_DIM,
    REGIS_DIM,
    RTL_TXN_FACT,
    load_mart,
    build_raw_table_plan,
)
from starload.retail.tables import AS_OF, RetailTables
from starload.retail.typed_sql import SOURCE_CTES, total
from starload.storage.scratch import compute_with_bounded_task_size
from starload.storage.warehouse import Warehouse

UUID4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def find_missing_references(
    transactions_df: DataFrame, known_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize the transactions for each ``<dimension>_id`` value missing from ``known_ids[dimension]``.

    All dimensions are checked in a single scan, and transactions are aggregated by ID before the anti join.
    """
    id_columns = [col(f"{name}_id").alias(name) for name in known_ids]
    referenced_ids_df = (
        transactions_df.unpivot(
            ["feed", "txn_date", "amount"], id_columns, "dimension", "missing_id"
        )
        .filter("missing_id IS NOT NULL")
        .groupBy("feed", "dimension", "missing_id")
        .agg(
            count("*").alias("txns"),
            sum_money("amount").alias("revenue"),
            F.min("txn_date").alias("first_date"),
        )
    )
    known_ids_df = union_by_name(
        ids_df.toDF("missing_id").withColumn("dimension", lit(name))
        for name, ids_df in known_ids.items()
    )
    return null_safe_anti_join(
        referenced_ids_df, known_ids_df, ["dimension", "missing_id"]
    )


def audit_keys(load_dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Count each load's rows, distinct keys, valid UUIDv4 keys and keys shared with another load."""
    load_nos = range(1, len(load_dfs) + 1)
    keys_df = union_by_name(
        df.select(key, lit(load_no).alias("load_no"))
        for load_no, df in zip(load_nos, load_dfs)
    )
    key_counts_df = keys_df.groupBy(key).agg(
        count("*").alias("in_all"),
        *(
            count_if(col("load_no") == load_no).alias(f"in_{load_no}")
            for load_no in load_nos
        ),
    )

    def build_load_metrics(load_no: int) -> Column:
        count_in_load = col(f"in_{load_no}")
        is_present = (count_in_load > 0) & col(key).isNotNull()
        return struct(
            lit(load_no).alias("load_no"),
            sum_counts(count_in_load).alias("row_count"),
            count_if(is_present).alias("distinct_keys"),
            sum_counts(
                when(is_present & col(key).rlike(UUID4_PATTERN), count_in_load)
            ).alias("well_formed_keys"),
            count_if(is_present & (col("in_all") > count_in_load)).alias("shared_keys"),
        )

    return key_counts_df.agg(
        array(*map(build_load_metrics, load_nos)).alias("loads")
    ).select(inline("loads"))


def check_unique(df: DataFrame, *key_columns: str) -> DataFrame:
    """Check for null or duplicate keys, returning one row with ``rows_checked`` and ``rows_failing``."""
    is_failing = (col("count") > 1) | greatest(lit(False), *map(isnull, key_columns))
    return _count_check_results(df.groupBy(*key_columns).count(), is_failing)


def check_foreign_key(
    df: DataFrame, dim_df: DataFrame, key: str, *match_columns: str
) -> DataFrame:
    """Check that every row with a non-null ``key`` has a matching dimension row.

    The dimension row must also match on ``match_columns``, using null-safe equality.
    Returns one row with ``rows_checked`` and ``rows_failing``.
    """
    join_keys = [key, *match_columns]
    counts_df = df.dropna(subset=key).groupBy(*join_keys).count()
    lookup_df = (
        dim_df.select(*join_keys).distinct().select(struct(*join_keys).alias("found"))
    )
    return _count_check_results(
        counts_df.join(lookup_df, null_safe_key_condition(join_keys, "found"), "left"),
        isnull("found"),
    )


def check_key_populated(
    df: DataFrame, dim_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Check that every row whose ``natural_key`` is in the dimension has a non-null ``surrogate_key``.

    Returns one row with ``rows_checked`` and ``rows_failing``.
    """
    counts_df = df.groupBy(natural_key, isnull(surrogate_key).alias("unkeyed")).count()
    return _count_check_results(
        counts_df.join(dim_df.select(natural_key).distinct(), natural_key),
        col("unkeyed"),
    )


def _count_check_results(counts_df: DataFrame, is_failing: Column) -> DataFrame:
    failing_count = when(is_failing, col("count"))
    return counts_df.agg(
        sum_counts("count").alias("rows_checked"),
        sum_counts(failing_count).alias("rows_failing"),
    )


def mart_key_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that the stored star schema's keys are unique and its foreign keys reference the right consumer.

    Neither constraint is enforced. Refreshing a dimension without its fact table regenerates the surrogate
    keys, so reports silently count all transactions as unregistered. Returns the checked and failing row
    counts per rule. If no ``warehouse`` is given, the mart is first loaded into scratch space.
    """
    warehouse = warehouse or load_mart(spark, data_dir)
    consumers_df, children_df, fact_df = map(
        warehouse.read, (REGIS_DIM, CHILD_DIM, RTL_TXN_FACT)
    )
    checks = [
        (REGIS_DIM, "unique key", check_unique(consumers_df, "regis_key")),
        (REGIS_DIM, "one row per consumer", check_unique(consumers_df, "consumer_id")),
        (CHILD_DIM, "unique key", check_unique(children_df, "child_key")),
        (
            CHILD_DIM,
            "one row per child",
            check_unique(children_df, "consumer_id", "child_no"),
        ),
        (
            CHILD_DIM,
            "consumer found",
            check_foreign_key(children_df, consumers_df, "consumer_id"),
        ),
        (RTL_TXN_FACT, "unique key", check_unique(fact_df, "txn_key")),
        (
            RTL_TXN_FACT,
            "consumer found",
            check_foreign_key(fact_df, consumers_df, "regis_key", "consumer_id"),
        ),
        (
            RTL_TXN_FACT,
            "consumer keyed",
            check_key_populated(fact_df, consumers_df, "consumer_id", "regis_key"),
        ),
    ]
    audit_df = union_by_name(
        result_df.select(lit(table).alias("target"), lit(rule).alias("rule"), "*")
        for table, rule, result_df in checks
    )
    return compute_with_bounded_task_size(
        audit_df, [consumers_df, children_df, fact_df]
    )


def mart_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the consumers, merchants and products referenced by transactions but missing from their dimensions."""
    tables = RetailTables(spark, data_dir)
    known_ids = {
        "consumer": tables.registrations().select("consumer_id"),
        "merchant": tables.raw("merchants").select("id"),
        "product": tables.raw("products").select("id"),
    }
    return find_missing_references(tables.transactions(), known_ids)


def uuid_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign UUID keys to the online feed twice using the same load query, then audit the stored keys."""
    target_names = ("KEYED_ONLINE_1", "KEYED_ONLINE_2")
    query = "SELECT FN_UUID() AS row_key, * FROM OL"
    targets = [
        {"name": name, "staged": ["OL"], "query": query} for name in target_names
    ]
    plan = build_raw_table_plan(spark, data_dir, targets)
    plan.run(AS_OF)
    return audit_keys([plan.warehouse.read(name) for name in target_names], "row_key")


def _missing_references_sql(dimension: str, known_ids_sql: str) -> str:
    return f"""
SELECT feed, '{dimension}' AS dimension, {dimension}_id AS missing_id, count(*) AS txns,
       {total("amount")} AS revenue, min(txn_date) AS first_date
FROM transactions WHERE {dimension}_id IS NOT NULL AND {dimension}_id NOT IN ({known_ids_sql}) GROUP BY 1, 3
"""


MISSING_REFERENCES_SQL = f"""
WITH {SOURCE_CTES}
{_missing_references_sql("consumer", "SELECT consumer_id FROM registrations")}
UNION ALL {_missing_references_sql("merchant", "SELECT id FROM merchants")}
UNION ALL {_missing_references_sql("product", "SELECT id FROM products")}
"""

MART_KEY_INTEGRITY_SQL = f"""
WITH {SOURCE_CTES}
SELECT *, CAST(0 AS BIGINT) AS rows_failing FROM (
    SELECT 'REGIS_DIM' AS target, unnest(['unique key', 'one row per consumer']) AS rule,
           count(*) AS rows_checked
    FROM profiles
    UNION ALL
    SELECT 'CHILD_DIM', unnest(['unique key', 'one row per child', 'consumer found']), count(*) FROM children
    UNION ALL
    SELECT 'RTL_TXN_FACT', 'unique key', count(*) FROM transactions
    UNION ALL
    SELECT 'RTL_TXN_FACT', unnest(['consumer found', 'consumer keyed']), count(*)
    FROM transactions JOIN profiles USING (consumer_id))
"""

KEY_AUDIT_SQL = """
SELECT unnest([1, 2]) AS load_no, n AS row_count, n AS distinct_keys, n AS well_formed_keys,
       CAST(0 AS BIGINT) AS shared_keys
FROM (SELECT count(*) AS n FROM ol_txns)
"""
