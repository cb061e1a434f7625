"""Load jobs and reports for the retail star schema.

The tables are defined in ``mart.toml``. Functions that take a ``data_dir`` stage the raw tables
in that directory and load them into scratch storage, as trial runs of that configuration.
A deployment adds a config file with its own sources and paths, and runs ``python -m starload nightly``.
"""

import tomllib
from collections.abc import Sequence
from datetime import date
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from starload.functions.measures import sum_counts, sum_money
from starload.functions.text import pack_key
from starload.operators.joins import salted_join
from starload.plans.config import build_plan
from starload.plans.plan import LoadPlan
from starload.retail.tables import AS_OF, SCHEMAS, RetailTables
from starload.retail.typed_sql import SOURCE_CTES, month, total
from starload.storage.scratch import compute_with_bounded_task_size, new_scratch_folder
from starload.storage.warehouse import Warehouse

REGIS_DIM = "REGIS_DIM"
CHILD_DIM = "CHILD_DIM"
RTL_TXN_FACT = "RTL_TXN_FACT"

# Maps each staged dataset to its raw table, in ingestion order.
SOURCE_TABLES = {"OL": "ol_txns", "SB": "sb_txns", "1CP": "cp_registrations"}

Settings = dict[str, Any]


def read_target_settings(*names: str, file: str = "mart.toml") -> list[Settings]:
    """Read the settings of the named targets (all by default) from a config file in this package."""
    config = tomllib.loads(
        resources.files(__package__).joinpath(file).read_text(encoding="utf-8")
    )
    return [
        target for target in config["targets"] if not names or target["name"] in names
    ]


def build_source_settings(tables: RetailTables, name: str) -> Settings:
    """Build the Parquet source settings for a staged dataset's raw table."""
    table = SOURCE_TABLES[name]
    return {
        "name": name,
        "kind": "parquet",
        "path": tables.path(table),
        "schema": SCHEMAS[table],
    }


def build_scratch_plan(
    spark: SparkSession,
    sources: Sequence[Settings],
    targets: Sequence[Settings] = (),
    concurrent_sources: bool = False,
) -> LoadPlan:
    """Build a load plan that uses new scratch directories for its staging area and warehouse."""
    root = new_scratch_folder(spark, "mart")
    config = {
        "run": {"concurrent_sources": concurrent_sources},
        "staging": {"root": f"{root}/staging"},
        "warehouse": {"kind": "parquet", "root": f"{root}/warehouse"},
        "sources": sources,
        "targets": targets,
    }
    return build_plan(spark, config)


def build_raw_table_plan(
    spark: SparkSession, data_dir: str, targets: Sequence[Settings]
) -> LoadPlan:
    """Build a scratch plan that stages the raw tables required by ``targets``."""
    tables = RetailTables(spark, data_dir)
    source_names = [
        name
        for name in SOURCE_TABLES
        if any(name in target["staged"] for target in targets)
    ]
    sources = [build_source_settings(tables, name) for name in source_names]
    return build_scratch_plan(spark, sources, targets, concurrent_sources=True)


def load_mart(
    spark: SparkSession, data_dir: str, *names: str, load_date: date = AS_OF
) -> Warehouse:
    """Load the named star schema tables (all three by default) and return the warehouse."""
    plan = build_raw_table_plan(spark, data_dir, read_target_settings(*names))
    plan.run(load_date)
    return plan.warehouse


def with_registration(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace the fact table's surrogate keys with ``registered`` and ``country`` via a dimension lookup."""
    consumers = dimension.select("regis_key", lit(True).alias("registered"), "country")
    enriched = salted_join(fact.drop("txn_key"), consumers, ["regis_key"], "left")
    return enriched.drop("regis_key").fillna({"registered": False})


def revenue_by_country(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's transaction count and revenue by country and feed.

    The fact table is pre-aggregated by key, so a hot key has only one row per feed in the join.
    """
    fact, consumers = map(warehouse.read, (RTL_TXN_FACT, REGIS_DIM))
    report = (
        _aggregate_transactions(fact, "regis_key", "feed")
        .join(consumers, "regis_key", "left")
        .groupBy(coalesce("country", lit("UNREGISTERED")).alias("country"), "feed")
        .agg(sum_counts("txns").alias("txns"), sum_money("revenue").alias("revenue"))
    )
    return compute_with_bounded_task_size(report, [fact, consumers])


def summarize_transactions_by_load(warehouse: Warehouse) -> DataFrame:
    """Return transaction counts (overall and for parents) and revenue by feed, staging date and country."""
    txn_totals = _aggregate_transactions(
        warehouse.read(RTL_TXN_FACT), "regis_key", "consumer_id", "feed", "ins_ts"
    )
    parents = (
        warehouse.read(CHILD_DIM)
        .select("consumer_id", lit(True).alias("is_parent"))
        .distinct()
    )
    join_key = pack_key("regis_key")
    countries = warehouse.read(REGIS_DIM).select(
        join_key.alias("regis_key"), lit(0).alias("salt"), "country"
    )
    # After aggregation only the null key can be skewed. Sampling for skew would recompute the aggregation.
    salt = when(isnull("regis_key"), F.hash("consumer_id")).otherwise(0)
    return (
        txn_totals.withColumns({"salt": salt, "regis_key": join_key})
        .join(countries, ["regis_key", "salt"], "left")
        .join(parents, "consumer_id", "left")
        .groupBy("feed", "ins_ts", "country")
        .agg(
            sum_counts("txns").alias("txns"),
            sum_counts(when(col("is_parent"), col("txns"))).alias("parent_txns"),
            sum_money("revenue").alias("revenue"),
        )
    )


def segment_overview(warehouse: Warehouse) -> DataFrame:
    """Summarize consumers, children, transactions and revenue by segment from the three mart tables."""
    consumers, children, fact = map(
        warehouse.read, (REGIS_DIM, CHILD_DIM, RTL_TXN_FACT)
    )
    child_counts = children.groupBy("consumer_id").agg(count("*").alias("children"))
    overview = (
        consumers.join(child_counts, "consumer_id", "left")
        .join(_aggregate_transactions(fact, "regis_key"), "regis_key", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("consumers"),
            sum_counts("children").alias("children"),
            sum_counts("txns").alias("txns"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return compute_with_bounded_task_size(overview, [consumers, children, fact])


def _aggregate_transactions(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(
        count("*").alias("txns"), F.sum("amount").alias("revenue")
    )


def regis_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registration dimension, one row per consumer; return it without its random keys."""
    return load_mart(spark, data_dir, REGIS_DIM).read(REGIS_DIM).drop("regis_key")


def child_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the child dimension, one row per consumer and child; return it without its random keys."""
    return load_mart(spark, data_dir, CHILD_DIM).read(CHILD_DIM).drop("child_key")


def rtl_txn_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction fact table; return it enriched with registration status and country."""
    warehouse = load_mart(spark, data_dir, REGIS_DIM, RTL_TXN_FACT)
    return with_registration(warehouse.read(RTL_TXN_FACT), warehouse.read(REGIS_DIM))


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both dimensions and then the fact table; return the overview by segment."""
    return segment_overview(load_mart(spark, data_dir))


def mart_revenue_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the fact table's transaction count and revenue by country and feed.

    If no ``warehouse`` is given, the mart is first loaded from ``data_dir`` into scratch storage.
    """
    return revenue_by_country(
        warehouse or load_mart(spark, data_dir, REGIS_DIM, RTL_TXN_FACT)
    )


def load_report(spark: SparkSession, data_dir: str, preview: bool = False) -> DataFrame:
    """Run all six loads and report the row count and schema written by each.

    ``preview`` adds a column with up to 20 of each load's stored rows.
    """
    report = build_raw_table_plan(spark, data_dir, read_target_settings()).run(
        AS_OF, preview=preview
    )
    loads = report.to_frame(spark).drop("outcome", "rejected_files")
    return loads if preview else loads.drop("preview")


def configured_sql_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly category revenue table, which is defined entirely in ``category_revenue.toml``."""
    plan = build_raw_table_plan(
        spark, data_dir, read_target_settings(file="category_revenue.toml")
    )
    plan.warehouse.replace("PRODUCTS", RetailTables(spark, data_dir).raw("products"))
    plan.run(AS_OF)
    return plan.warehouse.read("CATEGORY_REVENUE")


REGISTRATION_DIMENSION_SQL = f"""
WITH {SOURCE_CTES}
SELECT consumer_id, consumer_name, country, segment, DATE '{AS_OF}' AS ins_ts FROM profiles
"""

CHILD_DIMENSION_SQL = f"""
WITH {SOURCE_CTES}
SELECT *, DATE '{AS_OF}' AS ins_ts FROM children
"""

TRANSACTION_FACT_SQL = f"""
WITH {SOURCE_CTES}
SELECT t.*, DATE '{AS_OF}' AS ins_ts, p.consumer_id IS NOT NULL AS registered, p.country
FROM transactions t LEFT JOIN profiles p ON t.consumer_id = p.consumer_id
"""

SEGMENT_OVERVIEW_SQL = f"""
WITH {SOURCE_CTES},
per_consumer AS (
    SELECT segment,
           (SELECT count(*) FROM children c WHERE c.consumer_id = p.consumer_id) AS children,
           (SELECT count(*) FROM transactions t WHERE t.consumer_id = p.consumer_id) AS txns,
           (SELECT sum(amount) FROM transactions t WHERE t.consumer_id = p.consumer_id) AS revenue
    FROM profiles p)
SELECT segment, count(*) AS consumers, CAST(sum(children) AS BIGINT) AS children,
       CAST(sum(txns) AS BIGINT) AS txns, {total("revenue")} AS revenue
FROM per_consumer GROUP BY segment
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {SOURCE_CTES}
SELECT coalesce(country, 'UNREGISTERED') AS country, feed, count(*) AS txns, {total("amount")} AS revenue
FROM transactions LEFT JOIN profiles USING (consumer_id) GROUP BY 1, 2
"""

CATEGORY_REVENUE_SQL = f"""
WITH monthly AS (
    SELECT {month("txn_date")} AS month, category, count(*) AS txns, {total("amount")} AS revenue
    FROM sb_txns LEFT JOIN products ON product_id = id
    WHERE txn_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2)
SELECT m.*, CAST(rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC) AS INTEGER) AS revenue_rank,
       earlier.revenue AS prior_year_revenue
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.month = m.month - INTERVAL 12 MONTH
"""
