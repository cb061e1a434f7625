"""Jobs for the warehouse ledger of card postings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starload.operators.joins import join_and_drop_ids
from starload.plans.config import build_warehouse
from starload.retail.tables import RetailTables
from starload.storage.warehouse import Warehouse, publish

LEDGER = "TXN_FCT"
SETTLED_POSTINGS = "SETTLED_POSTINGS"
FULL_LEDGER_QUERY = f"SELECT * FROM {LEDGER}"


def scan_warehouse(
    spark: SparkSession, config: Mapping[str, Any], query: str | None = None
) -> DataFrame:
    """Run a query on the configured warehouse and return the result.

    ``query`` defaults to the one in the config's ``scan`` section, then to a full scan of the ledger.
    """
    query = query or config.get("scan", {}).get("query", FULL_LEDGER_QUERY)
    return build_warehouse(spark, config.get("warehouse", {})).query(query)


def inner_join_drop_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join postings to merchants and drop both tables' ``id`` columns."""
    tables = RetailTables(spark, data_dir)
    return join_and_drop_ids(
        tables.raw("txn_fct"), tables.raw("merchants"), "merchant_id", "id"
    )


def settled_postings_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = SETTLED_POSTINGS,
) -> DataFrame:
    """Overwrite a warehouse table with the settled postings, replacing both its data and schema."""
    settled = RetailTables(spark, data_dir).raw("txn_fct").filter("status = 'SETTLED'")
    postings = settled.selectExpr(
        "id", "txn_id", "amount", "CAST(posted_at AS DATE) AS posted_on"
    )
    return publish(postings, table, warehouse)


POSTINGS_WITH_MERCHANTS_SQL = """
SELECT txn_id, merchant_id, posted_at, amount, status, merchant_name, parent_id, kind, country
FROM txn_fct JOIN merchants ON txn_fct.merchant_id = merchants.id
"""

SETTLED_POSTINGS_SQL = """
SELECT id, txn_id, amount, CAST(posted_at AS DATE) AS posted_on FROM txn_fct WHERE status = 'SETTLED'
"""
