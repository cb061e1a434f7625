"""Table merge operations that write only changed rows.

A key must always map to the same partition. Every operation is idempotent, so it is safe to restart
an interrupted job or replay a streaming batch. Tables are compacted when they become fragmented.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from starload.functions.text import quoted
from starload.operators.joins import (
    null_safe_semi_join,
    null_safe_key_condition,
    anti_join_unique_keys,
)
from starload.storage.scratch import materialize, scratch_scope
from starload.storage.table import ParquetTable


def with_stored_row(
    table: ParquetTable, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a ``stored`` struct with the matching table row, or null. ``rows`` must have one row per key."""
    if not table.exists():
        return rows.withColumn("stored", lit(None).cast(rows.schema.toNullable()))
    stored_df = _lookup_stored_rows(table, rows, key).select(
        struct("*").alias("stored")
    )
    return rows.join(stored_df, null_safe_key_condition(key, "stored"), "left")


def upsert(
    table: ParquetTable,
    rows: DataFrame,
    key: Sequence[str],
    remove: Column | None = None,
) -> int:
    """Upsert ``rows``, which must have one row per key, and return the row count.

    Rows where ``remove`` is true delete the matching stored row instead.
    """
    with scratch_scope(table.spark):
        # Non-deterministic keys must be materialized before rows are shuffled into their partitions.
        row_count = table.change(
            materialize(rows) if table.layout.column else rows, key, remove
        )
    _compact_if_fragmented(table)
    return row_count


def append_batch_idempotently(
    table: ParquetTable, rows: DataFrame, batch_id: str | None = None
) -> int:
    """Append ``rows`` unless ``batch_id`` was already written, and return the number of rows added."""
    row_count = table.append(rows, batch_id)
    _compact_if_fragmented(table)
    return row_count


def insert_missing(table: ParquetTable, rows: DataFrame, key: Sequence[str]) -> int:
    """Insert one row for each key not already in the table, and return the number of rows inserted."""
    new_df = rows.dropDuplicates(list(key))
    if table.exists():
        new_df = anti_join_unique_keys(
            new_df, _lookup_stored_rows(table, rows, key), key
        )
    return append_batch_idempotently(table, new_df)


def _compact_if_fragmented(table: ParquetTable) -> None:
    if table.is_fragmented():
        table.compact()


def _lookup_stored_rows(
    table: ParquetTable, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the table rows matching the keys in ``rows``. The table is not shuffled if there are few keys.

    Prunes partitions and, for files sorted by a key column, skips row groups outside the key range.
    """
    layout = table.layout
    column_name = layout.order if layout.order in key else key[0]
    column = col(quoted(column_name))
    data_type = rows.schema[column_name].dataType
    bounds = (agg_func(column).cast("string") for agg_func in (F.min, F.max))
    partitions, min_key, max_key = rows.agg(
        collect_set(layout.partition), *bounds
    ).first()
    in_range = (
        column.between(lit(min_key).cast(data_type), lit(max_key).cast(data_type))
        | column.isNull()
    )
    return table.read(
        partitions,
        lambda stored_df: null_safe_semi_join(stored_df.filter(in_range), rows, key),
    )
