"""Table maintenance jobs: file compaction and release rollback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starload.functions.frames import create_local_df
from starload.functions.measures import sum_counts
from starload.storage.releases import ReleaseWarehouse
from starload.storage.table import ROWS_PER_FILE, ParquetTable


def get_storage_stats(table: ParquetTable) -> DataFrame:
    """Return one row counting the table's ``data_files`` and ``stored_records``, including superseded ones."""
    totals = count("*").alias("data_files"), sum_counts("records").alias(
        "stored_records"
    )
    return table.stored_files().agg(*totals)


def table_compaction(
    spark: SparkSession, table_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact a table fragmented by appends and merges, without changing its logical contents.

    Reads only the stored table. Returns file and record counts before and after compaction.
    """
    table = ParquetTable(spark, table_dir)
    if not table.exists():
        raise LookupError(f"{table_dir} is not a table of a Parquet warehouse")
    stats_before = get_storage_stats(table).first()
    table.compact(rows_per_file)
    stats_rows = [
        ("before", *stats_before),
        ("after", *get_storage_stats(table).first()),
    ]
    return create_local_df(
        spark, stats_rows, "stage string, data_files bigint, stored_records bigint"
    )


def release_rollback(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Roll back to the previous release and list all releases."""
    warehouse = ReleaseWarehouse(spark, warehouse_dir)
    current_number = warehouse.roll_back()
    releases = [
        (number, release["run_id"], sorted(release["tables"]), number == current_number)
        for number, release in enumerate(warehouse.releases())
    ]
    return create_local_df(
        spark,
        releases,
        "release int, run_id string, tables array<string>, current boolean",
    )
