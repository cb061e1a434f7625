"""Warehouse backends for reading, querying and overwriting named tables."""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    CalendarIntervalType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NullType,
    StructType,
    UserDefinedType,
    VariantType,
)

from starload.functions.sql import run_sql
from starload.functions.text import quoted
from starload.sources.database import Database, RangeSplit
from starload.storage.files import Folder, validate_folder_name
from starload.storage.scratch import (
    materialize,
    materialize_with_metrics,
    observe,
    new_scratch_folder,
    scratch_scope,
)
from starload.storage.table import Layout, ParquetTable

log = logging.getLogger(__name__)


class UnstorableColumns(ValueError):
    """Raised when a DataFrame has duplicate column names or types that the warehouse does not support."""


class Warehouse(ABC):
    """Base class for storing the mart's tables. Loads and reports work with any of the backends below."""

    unstorable_types: tuple[type[DataType], ...] = (NullType, CalendarIntervalType)

    @abstractmethod
    def holds(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the named table."""

    @abstractmethod
    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` against the warehouse's tables."""

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Overwrite the table's data and schema with ``rows`` and return the row count.

        The schema is validated before the existing table is modified.
        """
        name_counts = Counter(column.lower() for column in rows.columns)
        errors = [
            f"{column} is repeated"
            for column, count in name_counts.items()
            if count > 1
        ]
        errors += [
            f"{column.name} has type {column.dataType.simpleString()}"
            for column in rows.schema
            if not self._can_store(column.dataType)
        ]
        if errors:
            raise UnstorableColumns(f"cannot store {name}: {'; '.join(errors)}")
        with scratch_scope(rows.sparkSession):
            return self._replace(name, rows, partition_by)

    def draft(self, run_id: str) -> "Warehouse":
        """Return the warehouse that a run writes to. Without release support, writes are visible immediately."""
        return self

    def publish(self, run_id: str) -> None:
        """Promote a run's draft tables to the current release. Idempotent."""

    @abstractmethod
    def _replace(self, name: str, rows: DataFrame, partition_by: str | None) -> int: ...

    def _can_store(self, data_type: DataType) -> bool:
        if isinstance(data_type, self.unstorable_types):
            return False
        match data_type:
            case StructType():
                return all(self._can_store(field.dataType) for field in data_type)
            case ArrayType():
                return self._can_store(data_type.elementType)
            case MapType():
                return self._can_store(data_type.keyType) and self._can_store(
                    data_type.valueType
                )
        return True


def query_referenced_tables(
    spark: SparkSession,
    sql: str,
    names: Iterable[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Plan ``sql``, reading only the tables whose names appear in the query text."""
    referenced = [
        name
        for name in names
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", sql, re.IGNORECASE)
    ]
    return run_sql(spark, sql, {name: read_table(name) for name in referenced})


class ParquetWarehouse(Warehouse):
    """A warehouse with one Parquet folder per table. Its tables also support merges and appends."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str, layout: Layout | None = None) -> ParquetTable:
        """Return the named table. ``layout`` takes effect when the table is created or replaced."""
        return ParquetTable(self.spark, self.location(name), layout)

    def location(self, name: str) -> str:
        """Return the table's path. As in SQL, table names are case-insensitive."""
        return f"{self.root}/{validate_folder_name(name).upper()}"

    def names(self) -> list[str]:
        """List the names of the existing tables."""
        return list(filter(self.holds, Folder(self.spark, self.root).entries()))

    def holds(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def query(self, sql: str) -> DataFrame:
        return query_referenced_tables(
            self.spark, sql, Folder(self.spark, self.root).entries(), self.read
        )

    def _replace(self, name: str, rows: DataFrame, partition_by: str | None) -> int:
        return self.table(name, Layout(partition_by)).replace(rows)


def create_scratch_warehouse(spark: SparkSession) -> ParquetWarehouse:
    """Create an empty warehouse in scratch space, for jobs called without one."""
    return ParquetWarehouse(spark, new_scratch_folder(spark, "warehouse"))


def publish(
    rows: DataFrame, name: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite a table with ``rows`` and read it back."""
    warehouse = warehouse or create_scratch_warehouse(rows.sparkSession)
    warehouse.replace(name, rows)
    return warehouse.read(name)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a Spark catalog database, in any table format that the session supports."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.database = database
        self.location = location
        self.table_format = table_format

    def holds(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def query(self, sql: str) -> DataFrame:
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return run_sql(self.spark, sql, {})
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _replace(self, name: str, rows: DataFrame, partition_by: str | None) -> int:
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}"
        if self.location:
            self.spark.sql(
                f"{create_sql} LOCATION :location", {"location": self.location}
            )
        else:
            self.spark.sql(create_sql)
        if self.holds(name):
            # Spark drops a file-based table before it computes the new rows, so materialize them first.
            rows = materialize(rows)
        if partition_by:
            rows = rows.hint("rebalance", partition_by)
        rows, observation = observe(rows)
        rows.write.saveAsTable(
            self._qualified(name), self.table_format, "overwrite", partition_by
        )
        return observation.get["rows"]

    def _qualified(self, name: str) -> str:
        parts = name.split(".") if "." in name else [self.database, name]
        return ".".join(map(quoted, parts))


class DatabaseWarehouse(Warehouse):
    """A warehouse backed by a relational database, accessed over ``connections`` parallel JDBC connections.

    A task that fails just after committing is retried and inserts duplicates. Each load therefore writes
    to a staging table, validates its row count, and only then swaps it in for the target table.
    Grants and indexes on the previous table are not preserved.
    """

    unstorable_types = (
        *Warehouse.unstorable_types,
        StructType,
        ArrayType,
        MapType,
        VariantType,
        AnsiIntervalType,
        UserDefinedType,
    )
    load_attempts = 3

    def __init__(self, spark: SparkSession, database: Database, connections: int = 8):
        if connections < 1:
            raise ValueError("a database load needs at least one connection")
        self.spark = spark
        self.database = database
        self.connections = connections

    def holds(self, name: str) -> bool:
        return self.database.has_table(self.spark, name)

    def read(self, name: str, split: RangeSplit | None = None) -> DataFrame:
        """Read the table, by default partitioned into equal ranges of its first integer or date column."""
        if split is None:
            schema = self.database.read_table(self.spark, name).schema
            split_fields = [
                field
                for field in schema
                if isinstance(field.dataType, IntegralType | DateType)
            ]
            if split_fields:
                split = RangeSplit(
                    split_fields[0].name, ranges=self.connections, measure_bounds=True
                )
        return self.database.read_table(self.spark, name, split)

    def query(self, sql: str, split: RangeSplit | None = None) -> DataFrame:
        """Run ``sql`` in the database. The query executes once per range, so it is not split by default."""
        return self.database.read_query(self.spark, sql, split)

    def _replace(self, name: str, rows: DataFrame, partition_by: str | None) -> int:
        if partition_by:
            raise ValueError(
                "a database warehouse lays out its own tables; drop partition_by"
            )
        # Run the query once at full parallelism; only the write is limited by the connection count.
        rows, metrics = materialize_with_metrics(rows)
        for _ in range(self.load_attempts):
            staging_table = f"{name}_{uuid.uuid4().hex[:8]}"
            counts_match = False
            try:
                counts_match = self._load(staging_table, rows) == metrics["rows"]
            finally:
                if not counts_match and self.holds(staging_table):
                    self.database.execute(self.spark, f"DROP TABLE {staging_table}")
            if counts_match:
                # Keep the staging table on failure, since not every database can roll back a partial swap.
                statements = build_table_swap_statements(
                    self.database.url, staging_table, name, self.holds(name)
                )
                self.database.execute(self.spark, *statements)
                return metrics["rows"]
            log.warning("the load of %s does not hold %d rows", name, metrics["rows"])
        raise RuntimeError(
            f"{name} was not replaced: no load held each row exactly once"
        )

    def _load(self, table: str, rows: DataFrame) -> int:
        writer = rows.repartition(self.connections).write
        writer.jdbc(self.database.url, table, properties=self.database.properties)
        return self.query(f"SELECT COUNT(*) AS loaded FROM {table}").first()[0]


def build_table_swap_statements(
    url: str, staging_table: str, name: str, replaces: bool
) -> list[str]:
    """Build the SQL that swaps a staging table in for the target, so readers never find the target missing."""
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        # MySQL and MariaDB auto-commit DDL, but can rename two tables in one statement.
        if not replaces:
            return [f"RENAME TABLE {staging_table} TO {name}"]
        old_table = f"{staging_table}_old"
        return [
            f"RENAME TABLE {name} TO {old_table}, {staging_table} TO {name}",
            f"DROP TABLE {old_table}",
        ]
    rename_template = (
        "RENAME TABLE {} TO {}"
        if url.startswith("jdbc:derby:")
        else "ALTER TABLE {} RENAME TO {}"
    )
    drop_statements = [f"DROP TABLE {name}"] if replaces else []
    return [
        *drop_statements,
        rename_template.format(staging_table, name.rpartition(".")[2]),
    ]
