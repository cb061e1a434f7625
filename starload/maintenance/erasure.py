"""Erase consumers by deleting their dimension rows and anonymising their sales."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from starload.functions.frames import union_by_name
from starload.operators.joins import salted_join
from starload.retail.mart import CHILD_DIM, REGIS_DIM, RTL_TXN_FACT, load_mart
from starload.retail.preferences import (
    PREFERENCES_SQL,
    get_erasure_requests,
    report_corrupt_files,
)
from starload.retail.tables import RetailTables
from starload.retail.typed_sql import SOURCE_CTES
from starload.session import run_concurrently
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.table import ParquetTable
from starload.storage.warehouse import ParquetWarehouse


class ErasureResult(NamedTuple):
    """A table's row count before erasure, and the number of rows deleted or anonymised."""

    rows_before: int
    rows_affected: int


def erase_consumers(
    warehouse: ParquetWarehouse, consumers: DataFrame
) -> dict[str, ErasureResult]:
    """Erase the given distinct ``consumer_id`` values from the three tables of the star schema.

    Affected partitions are rewritten, and no previous table versions are retained.
    Staged and source data are outside the mart, so rerun the erasure after every full refresh.
    """
    transforms = {
        REGIS_DIM: _drop_erased_rows,
        CHILD_DIM: _drop_erased_rows,
        RTL_TXN_FACT: _anonymise_erased_rows,
    }
    with scratch_scope(warehouse.spark):
        requests = materialize(
            consumers.select("consumer_id", lit(True).alias("erased"))
        )
        erasures = [
            partial(_erase_from_table, warehouse.table(name), requests, fn)
            for name, fn in transforms.items()
        ]
        return dict(zip(transforms, run_concurrently(warehouse.spark, erasures)))


def _erase_from_table(
    table: ParquetTable, requests: DataFrame, treat: Callable[[DataFrame], DataFrame]
) -> ErasureResult:
    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return salted_join(df, requests, ["consumer_id"], "left")

    consumer_partitions = table.read().select(
        "consumer_id", table.layout.partition.alias("partition")
    )
    counts = (
        flag_for_erasure(consumer_partitions)
        .groupBy("partition")
        .agg(count("*"), count("erased"))
        .collect()
    )
    affected_partitions = {
        partition: erased_count for partition, _, erased_count in counts if erased_count
    }
    if affected_partitions:
        partition_rows = table.read(affected_partitions)
        table.rewrite(
            treat(flag_for_erasure(partition_rows)).select(*partition_rows.columns),
            affected_partitions,
        )
    else:
        table.purge()
    return ErasureResult(
        sum(row_count for _, row_count, _ in counts), sum(affected_partitions.values())
    )


def _drop_erased_rows(dimension: DataFrame) -> DataFrame:
    return dimension.filter("erased IS NULL")


def _anonymise_erased_rows(fact: DataFrame) -> DataFrame:
    not_erased = col("erased").isNull()
    return fact.withColumns(
        {name: when(not_erased, col(name)) for name in ("consumer_id", "regis_key")}
    )


def consumer_erasure(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse | None = None
) -> DataFrame:
    """Process the erasure requests in the profile files and return audit counts for each table.

    Without a ``warehouse``, this is a dry run against a mart loaded into scratch space.
    """
    warehouse = warehouse or load_mart(spark, data_dir)
    profile_files = RetailTables(spark, data_dir).raw("profile_files")
    report_corrupt_files(profile_files, warehouse)
    return union_by_name(
        warehouse.read(name).agg(
            lit(name).alias("target"),
            lit(result.rows_before).cast("bigint").alias("rows_before"),
            lit(result.rows_affected).cast("bigint").alias("rows_affected"),
            count("*").alias("rows_after"),
            count_distinct("consumer_id").alias("consumers_after"),
        )
        for name, result in erase_consumers(
            warehouse, get_erasure_requests(profile_files)
        ).items()
    )


def _erasure_counts_sql(target: str, source_table: str, retains_rows: bool) -> str:
    return f"""
SELECT '{target}' AS target, count(*) AS rows_before, count(e.consumer_id) AS rows_affected,
       count(*) FILTER ({retains_rows} OR e.consumer_id IS NULL) AS rows_after,
       count(DISTINCT r.consumer_id) FILTER (e.consumer_id IS NULL) AS consumers_after
FROM {source_table} r LEFT JOIN erased e ON r.consumer_id = e.consumer_id
"""


ERASURE_REPORT_SQL = f"""
WITH {SOURCE_CTES}, {PREFERENCES_SQL},
erased AS (SELECT DISTINCT consumer_id FROM profile_records WHERE (item ->> 'erase') = 'true')
{_erasure_counts_sql(REGIS_DIM, "profiles", False)}
UNION ALL {_erasure_counts_sql(CHILD_DIM, "children", False)}
UNION ALL {_erasure_counts_sql(RTL_TXN_FACT, "transactions", True)}
"""
