"""Source types that a plan can stage. ``kind`` selects the implementation; the name is user-defined."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starload.sources.database import Database, RangeSplit
from starload.sources.delimited import FeedFiles
from starload.sources.documents import read_json
from starload.sources.inferred import with_inferred_types
from starload.sources.origin import FILE_NAME


class Extract(NamedTuple):
    """The extracted rows and, if the source validates its files, a report of rejected files."""

    rows: DataFrame
    rejected_files: DataFrame | None = None


@dataclass(frozen=True)
class Source(ABC):
    """An input staged under ``name``. Defaults to a full load on every run.

    For incremental loads, set ``incremental_on`` to a non-null creation timestamp column. Each run then
    adds only rows created since the previous run, up to the start of the load date or, with
    ``to_latest``, through the latest available row. If a delivery exceeds ``max_rejected_files``, the
    load fails instead of overwriting a complete earlier copy.
    """

    name: str
    incremental_on: str | None = field(default=None, kw_only=True)
    to_latest: bool = field(default=False, kw_only=True)
    max_rejected_files: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def extract(self, spark: SparkSession) -> Extract:
        """Read the raw source data without cleaning it."""


@dataclass(frozen=True)
class DelimitedSource(Source):
    """Delimited files with headers in a landing directory or object store. ``file_name`` may be a glob.

    Files whose header doesn't exactly match ``columns`` are rejected; with ``align_by_name``, each file
    is read using its own header instead. Values remain strings unless ``infer_types`` is set.
    """

    directory: str
    file_name: str | None = None
    columns: Sequence[str] | None = None
    delimiter: str = "|"
    align_by_name: bool = False
    infer_types: bool = False

    def __post_init__(self):
        if not self.delimiter:
            raise ValueError("the delimiter is empty")
        if self.align_by_name and self.columns:
            raise ValueError(
                "align_by_name takes the columns from the headers; drop one of the two"
            )

    def extract(self, spark: SparkSession) -> Extract:
        path = (
            f"{self.directory.rstrip('/')}/{self.file_name}"
            if self.file_name
            else self.directory
        )
        files = FeedFiles(spark, path, self.delimiter)
        df, rejected_files_df = (
            (files.align(), None) if self.align_by_name else files.accept(self.columns)
        )
        df = df.drop(FILE_NAME)
        return Extract(
            with_inferred_types(df) if self.infer_types else df, rejected_files_df
        )


@dataclass(frozen=True)
class JsonSource(Source):
    """JSON files with an inferred schema. A malformed file is staged as one row containing its raw text."""

    path: str
    multi_line: bool = True
    compressed: bool = False

    def extract(self, spark: SparkSession) -> Extract:
        return Extract(
            read_json(spark, self.path, self.multi_line, compressed=self.compressed)
        )


@dataclass(frozen=True)
class DatabaseSource(Source):
    """A relational database table, or the result of a query pushed down to the database."""

    database: Database
    table: str | None = None
    query: str | None = None
    split: RangeSplit | None = None

    def __post_init__(self):
        if bool(self.table) == bool(self.query):
            raise ValueError("give either a table or a query")

    def extract(self, spark: SparkSession) -> Extract:
        if self.table:
            return Extract(self.database.read_table(spark, self.table, self.split))
        return Extract(self.database.read_query(spark, self.query, self.split))


@dataclass(frozen=True)
class ParquetSource(Source):
    """Parquet files, with the schema provided as a DDL string or inferred from the files."""

    path: str
    schema: str | None = None

    def extract(self, spark: SparkSession) -> Extract:
        return Extract(spark.read.load(self.path, "parquet", self.schema))


@dataclass(frozen=True)
class CatalogSource(Source):
    """A table or view in the session catalog."""

    table: str

    def extract(self, spark: SparkSession) -> Extract:
        return Extract(spark.table(self.table))


SOURCE_KINDS: dict[str, type[Source]] = {
    "delimited": DelimitedSource,
    "json": JsonSource,
    "database": DatabaseSource,
    "parquet": ParquetSource,
    "catalog": CatalogSource,
}
