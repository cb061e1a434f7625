"""A Parquet table with atomic commits and merge-on-read updates whose cost scales with the changed rows.

    <table>/_table.json                                  the schema, the active copy and its batches
    <table>/copy_a/load_batch=0/[<column>=<value>/]      the last full load
    <table>/copy_a/load_batch=1/[<column>=<value>/]      rows appended or changed since

Every write is one Spark job that uses the session's committer and targets a folder not visible to readers.
It is committed by updating ``_table.json``. A full load overwrites whichever of ``copy_a`` and ``copy_b`` is
inactive. The previous copy is deleted if this process created it; otherwise it remains until the next
full load overwrites it, or until ``purge``. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, when
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starload.functions.frames import create_local_df, stored_schema
from starload.functions.text import quoted
from starload.operators.joins import anti_join_unique_keys
from starload.operators.latest import top_n_per_key
from starload.session import compressed_parquet_writer
from starload.storage.compaction import required_file_count
from starload.storage.files import Folder
from starload.storage.scratch import materialize_with_metrics, observe, scratch_scope

BATCH_COLUMN = "load_batch"
TOMBSTONE_COLUMN = "row_removed"
ROWS_PER_FILE = 5_000_000
MAX_BATCHES = 64
"""A table with more batches than this is fragmented. Also the number of batch names kept across compactions."""

_METADATA_FILE = "_table.json"
_OTHER_COPY = {"copy_a": "copy_b", "copy_b": "copy_a"}
# The folder name that Spark gives to a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """The partitioning and file sort order of a batch.

    ``column`` is the partition column. It is one of the table's columns or, with ``expression``,
    a derived column hidden from readers. Rows are shuffled by partition to avoid small files.
    Files are sorted by the ``order`` column, so that lookups can skip row groups.
    """

    column: str | None = None
    expression: str | None = None
    order: str | None = None

    @classmethod
    def by_month(cls, date_column: str, order: str | None = None) -> "Layout":
        """Return a layout partitioned by the calendar month of a date or timestamp column."""
        return cls(
            "month", f"trunc(CAST({quoted(date_column)} AS DATE), 'month')", order
        )

    @property
    def partition(self) -> Column:
        """The expression for a row's partition name."""
        return _partition_folder_name(
            expr(self.expression or quoted(self.column)) if self.column else lit(None)
        )


class _TableState(NamedTuple):
    """The table metadata stored in ``_table.json``."""

    schema: StructType
    layout: Layout
    copy: str
    batch_rows: list[int]
    """The number of records in each batch."""
    batch_names: list[str]
    """The names of the most recently appended batches."""
    key: list[str] | None = None
    first_change: int | None = None
    """From this batch on, a record supersedes all earlier records with the same ``key``."""


class ParquetTable:
    """The Parquet table at ``path``. ``layout`` takes effect when the table is created or replaced."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.uri
        self._wanted_layout = layout

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._state() is not None

    @property
    def layout(self) -> Layout:
        state = self._state()
        return state.layout if state else self._wanted_layout or Layout()

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``. Also reads a plain Parquet folder.

        ``key_filter`` may filter rows by key. It is applied before changes are merged.
        """
        state = self._state()
        if state is None:
            return key_filter(self.spark.read.parquet(self.path))
        batch_ids = range(len(state.batch_rows))
        columns = list(map(quoted, state.schema.names))
        base_df = key_filter(
            self._records(state, batch_ids[: state.first_change], partitions).select(
                *columns
            )
        )
        if state.first_change is None:
            return base_df
        changes_df = key_filter(
            self._records(state, batch_ids[state.first_change :], partitions)
        )
        if state.first_change < batch_ids[-1]:
            changes_df = top_n_per_key(
                changes_df, state.key, [desc(BATCH_COLUMN)], 1, place=None
            )
        return anti_join_unique_keys(base_df, changes_df, state.key).union(
            changes_df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").select(*columns)
        )

    def read_or_empty(self, columns: str) -> DataFrame:
        """Read the columns given as DDL, or return an empty DataFrame if the table does not exist yet."""
        schema = StructType.fromDDL(columns)
        return (
            self.read().select(*schema.names)
            if self.exists()
            else create_local_df(self.spark, [], schema)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema with ``rows`` and return the row count."""
        return self._load(rows, self._wanted_layout or self.layout, [])

    def append(self, rows: DataFrame, batch_name: str | None = None) -> int:
        """Append ``rows`` and return the row count. Does nothing if ``batch_name`` is already committed."""
        state = self._state()
        new_names = [batch_name] if batch_name else []
        if state is None:
            return self._load(rows, self.layout, new_names)
        if batch_name in state.batch_names:
            return 0
        return self._add(
            rows,
            state._replace(batch_names=[*state.batch_names, *new_names][-MAX_BATCHES:]),
        )

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch with this name was recently appended."""
        state = self._state()
        return state is not None and batch_name in state.batch_names

    def change(
        self, rows: DataFrame, key: Sequence[str], remove: Column | None = None
    ) -> int:
        """Upsert ``rows``, which must be unique by key, and return the row count.

        A row for which ``remove`` is true is a tombstone that deletes the stored row. Existing data files
        are not modified. A key must not move between partitions.
        """
        state = self._state()
        is_deleted = lit(False) if remove is None else remove
        if state is None:
            return self.replace(rows.filter(~is_deleted))
        if state.key not in (None, list(key)):
            raise ValueError(f"{self.path} has changes by the key {state.key}")
        new_state = state._replace(
            key=list(key), first_change=state.first_change or len(state.batch_rows)
        )
        return self._add(rows, new_state, **{TOMBSTONE_COLUMN: is_deleted})

    def is_fragmented(self) -> bool:
        """Return whether the table has enough batches to need compaction."""
        state = self._state()
        return state is not None and len(state.batch_rows) > MAX_BATCHES

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Rewrite the current rows as one batch, dropping superseded records, and return the row count.

        The rows visible to readers do not change, even if compaction fails. For a partitioned table,
        Spark determines the file sizes.
        """
        state, rows = self._state(), self.read()
        if not state.layout.column:
            num_files = required_file_count(sum(state.batch_rows), rows_per_file)
            order = state.layout.order
            rows = (
                rows.repartitionByRange(num_files, quoted(order))
                if order
                else rows.repartition(num_files)
            )
        row_count = self._load(rows, state.layout, state.batch_names)
        self.purge()
        return row_count

    def rewrite(self, rows: DataFrame, partitions: Collection[str]) -> int:
        """Overwrite ``partitions`` with ``rows`` and physically delete their previous data.

        If the table has one batch and no target partition ends up empty, other partitions keep their files.
        """
        state, partitions = self._state(), set(partitions)
        partition = state.layout.partition
        with scratch_scope(self.spark):
            rows, metrics = materialize_with_metrics(
                rows, filled=collect_set(partition)
            )
            if set(metrics["filled"]) - partitions:
                raise ValueError(
                    f"a row falls outside the partitions being rewritten in {self.path}"
                )
            if (
                state.layout.column
                and len(state.batch_rows) == 1
                and set(metrics["filled"]) == partitions
            ):
                self._write(
                    rows,
                    state.layout,
                    _batch_folder(state, 0),
                    overwrite_mode="dynamic",
                )
            else:
                unchanged_df = self.read().filter(~partition.isin(partitions))
                self._load(
                    unchanged_df.unionByName(rows), state.layout, state.batch_names
                )
        self.purge()
        return metrics["rows"]

    def purge(self) -> None:
        """Overwrite stale copies from previous runs with the current rows, until only one copy remains."""
        for _ in _OTHER_COPY:
            state = self._state()
            if state and self._folder.has(_OTHER_COPY[state.copy]):
                self._load(self.read(), state.layout, state.batch_names)

    def stored_files(self) -> DataFrame:
        """List every data file in storage, active or stale, with its row count in ``records``."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        files = reader.load(self.path, "binaryFile").selectExpr(
            "_metadata.file_path AS file", "0 AS records"
        )
        records = (
            reader.schema("no_value int")
            .parquet(self.path)
            .selectExpr("_metadata.file_path", "1")
        )
        return (
            files.union(records).groupBy("file").agg(F.sum("records").alias("records"))
        )

    def _records(
        self, state: _TableState, batch_ids: range, partitions: Collection[str] | None
    ) -> DataFrame:
        internal_fields = [
            StructField(BATCH_COLUMN, IntegerType()),
            StructField(TOMBSTONE_COLUMN, BooleanType()),
        ]
        if state.layout.expression:
            internal_fields.append(StructField(state.layout.column, StringType()))
        reader = self.spark.read.schema(
            StructType(state.schema.fields + internal_fields)
        )
        folders = (
            f"{self.path}/{_batch_folder(state, n)}"
            for n in batch_ids
            if state.batch_rows[n]
        )
        records = reader.option("basePath", f"{self.path}/{state.copy}").parquet(
            *folders
        )
        if partitions is None or state.layout.column is None:
            return records
        return records.filter(
            _partition_folder_name(col(quoted(state.layout.column))).isin(*partitions)
        )

    def _load(self, rows: DataFrame, layout: Layout, batch_names: list[str]) -> int:
        previous_state = self._state()
        if previous_state is None and self._folder.entries() not in ([], ["copy_a"]):
            raise ValueError(
                f"{self.path} holds files that are not a table of this warehouse"
            )
        reserved_names = {
            BATCH_COLUMN,
            TOMBSTONE_COLUMN,
            layout.expression and layout.column,
        }
        if conflicts := [
            name for name in rows.columns if name.lower() in reserved_names
        ]:
            raise ValueError(
                f"the column names {conflicts} are taken by the folders of {self.path}"
            )
        target_copy = _OTHER_COPY[previous_state.copy] if previous_state else "copy_a"
        with self._folder.making(target_copy):
            row_count = self._write(rows, layout, target_copy, whole_copy=True)
        self._save(
            _TableState(
                stored_schema(rows), layout, target_copy, [row_count], batch_names
            )
        )
        self._folder.remove_if_own(_OTHER_COPY[target_copy])
        return row_count

    def _add(
        self, rows: DataFrame, state: _TableState, **metadata_columns: Column
    ) -> int:
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in state.schema
        }:
            raise ValueError(
                f"{self.path} has the columns {state.schema.simpleString()}"
            )
        folder = _batch_folder(state, len(state.batch_rows))
        with self._folder.making(folder):
            row_count = self._write(
                rows.withColumns(metadata_columns), state.layout, folder
            )
        if row_count:
            self._save(state._replace(batch_rows=[*state.batch_rows, row_count]))
        else:
            self._folder.remove_if_own(folder)
        return row_count

    def _write(
        self,
        rows: DataFrame,
        layout: Layout,
        folder: str,
        overwrite_mode: str = "static",
        whole_copy: bool = False,
    ) -> int:
        if layout.expression:
            rows = rows.withColumn(layout.column, expr(layout.expression))
        if layout.column:
            rows = rows.hint("rebalance", col(quoted(layout.column)))
        partition_columns = [layout.column] if layout.column in rows.columns else []
        if layout.order:
            rows = rows.sortWithinPartitions(
                *map(quoted, [*partition_columns, layout.order])
            )
        rows, observation = observe(rows)
        if whole_copy:
            # Added last: Spark sorts all rows by a partition column unless it can infer that it is constant.
            rows = rows.withColumn(BATCH_COLUMN, lit(0))
            partition_columns = [BATCH_COLUMN, *partition_columns]
        writer = (
            compressed_parquet_writer(rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        writer.partitionBy(partition_columns).parquet(f"{self.path}/{folder}")
        return observation.get["rows"]

    def _state(self) -> _TableState | None:
        metadata = self._folder.read_json(_METADATA_FILE)
        if metadata is None:
            return None
        deserialized = {
            "schema": StructType.fromJson(metadata["schema"]),
            "layout": Layout(**metadata["layout"]),
        }
        return _TableState(**metadata | deserialized)

    def _save(self, state: _TableState) -> None:
        serialized = {
            "schema": state.schema.jsonValue(),
            "layout": asdict(state.layout),
        }
        self._folder.write_json(_METADATA_FILE, state._asdict() | serialized)


def _batch_folder(state: _TableState, number: int) -> str:
    return f"{state.copy}/{BATCH_COLUMN}={number}"


def _partition_folder_name(value: Column) -> Column:
    return when(value.cast("string") != "", value.cast("string")).otherwise(
        _NULL_PARTITION
    )
