"""Cast, validate and deduplicate the raw online feed."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, when

from starload.functions.frames import union_by_name
from starload.functions.text import is_blank
from starload.functions.typed import TypeFormat, cast_columns
from starload.operators.latest import latest_per_key
from starload.retail.tables import ONLINE_FORMATS, RetailTables
from starload.retail.typed_sql import SOURCE_CTES, cast_sql
from starload.session import run_concurrently
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

REQUIRED_COLUMNS = ("txn_id", "txn_date", "amount")


def split_by_validity(
    df: DataFrame,
    formats: Mapping[str, TypeFormat | None],
    required_columns: Collection[str],
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into typed valid rows and invalid rows with their raw text and ``failed_columns``.

    A required column fails if it is blank or unparseable. An optional column fails only if it is
    non-blank and unparseable.
    """
    failure_exprs = [
        when(
            fmt(name).isNull() & (lit(name in required_columns) | ~is_blank(name)), name
        )
        for name, fmt in formats.items()
        if fmt
    ]
    checked_df = df.withColumn("failed_columns", concat_ws(",", *failure_exprs))
    valid_df = checked_df.filter("failed_columns = ''").drop("failed_columns")
    return cast_columns(valid_df, formats), checked_df.filter("failed_columns <> ''")


def get_latest_versions(online_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction, its delivery count and whether its amount changed."""
    latest_df = latest_per_key(
        online_df.filter("txn_id IS NOT NULL"),
        ["txn_id"],
        ["sent_at", "amount", "txn_date", "consumer_id"],
        deliveries=count("*"),
        corrected=~F.min("amount").eqNullSafe(F.max("amount")),
    )
    return latest_df.select(
        "txn_id",
        "consumer_id",
        "txn_date",
        "amount",
        "sent_at",
        "deliveries",
        "corrected",
    )


def online_feed_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish valid online rows, quarantine invalid ones and return each row's validation result."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    valid_df, invalid_df = split_by_validity(
        RetailTables(spark, data_dir).raw("ol_txns"), ONLINE_FORMATS, REQUIRED_COLUMNS
    )
    writes = [
        partial(publish, valid_df, "ONLINE_ACCEPTED", warehouse),
        partial(publish, invalid_df, "ONLINE_QUARANTINE", warehouse),
    ]
    accepted_df, quarantined_df = run_concurrently(spark, writes)
    return union_by_name(
        [accepted_df, cast_columns(quarantined_df, ONLINE_FORMATS)]
    ).selectExpr(
        "txn_id",
        "consumer_id",
        "txn_date",
        "amount",
        "failed_columns IS NULL AS accepted",
        "failed_columns",
    )


def online_feed_latest_version(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate resends and corrections, publishing the latest row for each online transaction."""
    return publish(
        get_latest_versions(RetailTables(spark, data_dir).online()),
        "ONLINE_CURRENT",
        warehouse,
    )


def _failure_sql(name: str) -> str:
    must_parse = "true" if name in REQUIRED_COLUMNS else f"trim({name}, ' ') <> ''"
    return f"CASE WHEN {cast_sql(name, ONLINE_FORMATS[name])} IS NULL AND {must_parse} THEN '{name}' END"


_FAILED_COLUMNS_SQL = ", ".join(
    _failure_sql(name) for name, fmt in ONLINE_FORMATS.items() if fmt
)
_TYPED_COLUMNS_SQL = ", ".join(
    f"{cast_sql(name, ONLINE_FORMATS[name])} AS {name}"
    for name in ("txn_id", "consumer_id", "txn_date", "amount")
)

ROW_VALIDATION_SQL = f"""
SELECT {_TYPED_COLUMNS_SQL}, failed = '' AS accepted, nullif(failed, '') AS failed_columns
FROM (SELECT *, concat_ws(',', {_FAILED_COLUMNS_SQL}) AS failed FROM ol_txns)
"""

LATEST_VERSIONS_SQL = f"""
WITH {SOURCE_CTES}
SELECT txn_id, consumer_id, txn_date, amount, sent_at,
       count(*) OVER (PARTITION BY txn_id) AS deliveries,
       count(DISTINCT amount) OVER (PARTITION BY txn_id) > 1 AS corrected
FROM online WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY sent_at DESC NULLS LAST, amount DESC NULLS LAST,
             txn_date DESC NULLS LAST, consumer_id DESC NULLS LAST) = 1
"""
