"""Load steps for staging a source and refreshing a target."""

import logging
from abc import ABC, abstractmethod
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from starload.plans.sources import Source
from starload.plans.targets import Target
from starload.session import shuffles_sized_for, small_splits
from starload.storage.increments import IncrementalExtract
from starload.storage.staging import StagingArea, with_load_date
from starload.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Layer = Literal["staging", "warehouse"]


class WriteResult(NamedTuple):
    """Output metadata for a completed load, as recorded in the run journal."""

    row_count: int
    schema_text: str
    rejected_files: int = 0


class Load(ABC):
    """One step of a run."""

    name: str
    layer: Layer

    @abstractmethod
    def write(self, load_date: date) -> WriteResult:
        """Run the load. Must be idempotent, whether the previous attempt succeeded or failed."""

    @abstractmethod
    def read(self, load_date: date) -> DataFrame:
        """Read the rows written by this load."""


class SourceLoad(Load):
    """Read a source, report rejected files, and stage its rows under the load date."""

    layer = "staging"

    def __init__(self, source: Source, staging: StagingArea):
        self.name = source.name
        self.source = source
        self.staging = staging

    def write(self, load_date: date) -> WriteResult:
        source_df, rejected_files_df = self.source.extract(self.staging.spark)
        rejected_count = (
            0 if rejected_files_df is None else self._report(rejected_files_df)
        )
        if watermark_column := self.source.incremental_on:
            extract = IncrementalExtract(
                self.staging, self.name, watermark_column, self.source.to_latest
            )
            row_count = extract.run(source_df, load_date)
        else:
            row_count = self.staging.stage(self.name, source_df, load_date)
        return WriteResult(
            row_count,
            _format_schema(with_load_date(source_df, load_date)),
            rejected_count,
        )

    def read(self, load_date: date) -> DataFrame:
        return self.staging.read(self.name, load_date)

    def _report(self, rejected_files_df: DataFrame) -> int:
        """Write the rejected files report and return the file count. Raise if it exceeds the source's limit."""
        report_table = self.staging.rejected_files(self.name)
        max_rejected = self.source.max_rejected_files
        rejected_count = report_table.replace(rejected_files_df)
        message = f"{self.name}: {rejected_count} files rejected, listed in {report_table.path}"
        if max_rejected is not None and rejected_count > max_rejected:
            raise ValueError(message)
        if rejected_count:
            log.warning(message)
        return rejected_count


class TargetLoad(Load):
    """Run a target's query and overwrite its warehouse table with the result."""

    layer = "warehouse"

    def __init__(self, target: Target, staging: StagingArea, warehouse: Warehouse):
        self.name = target.name
        self.target = target
        self.staging = staging
        self.warehouse = warehouse

    def write(self, load_date: date) -> WriteResult:
        spark = self.staging.spark
        inputs = self.target.inputs(self.staging, self.warehouse, load_date)
        with shuffles_sized_for(spark, inputs.values()), small_splits(spark):
            target_df = self.target.rows(self.staging, self.warehouse, load_date)
            row_count = self.warehouse.replace(
                self.target.destination, target_df, self.target.partition_by
            )
        return WriteResult(row_count, _format_schema(target_df))

    def read(self, load_date: date) -> DataFrame:
        return self.warehouse.read(self.target.destination)


def _format_schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
