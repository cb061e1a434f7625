"""The staging area: one Parquet folder per source, partitioned by load date."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import AtomicType, NumericType, StructField, StructType

from starload.functions.frames import union_by_name, stored_schema
from starload.functions.text import quoted
from starload.session import compressed_parquet_writer
from starload.storage.files import Folder, validate_folder_name
from starload.storage.scratch import observe
from starload.storage.table import BATCH_COLUMN, ParquetTable

LOAD_DATE = "ins_ts"

_LOAD_MANIFEST_FILE = "_loads.json"


def today(spark: SparkSession) -> date:
    """Return the current date in the session's time zone."""
    return spark.sql("SELECT current_date()").first()[0]


def with_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Add the load date as the last column, replacing any column with the same name (case-insensitive)."""
    conflicting_columns = [name for name in df.columns if name.lower() == LOAD_DATE]
    return df.drop(*conflicting_columns).withColumn(LOAD_DATE, lit(load_date))


class _LoadMetadata(NamedTuple):
    """A dataset's manifest entry for one load date."""

    schema: str | None = None
    """The load's schema as JSON, or None if another tool staged it."""
    increment: bool = False
    """Whether the load is incremental rather than a full snapshot."""
    aside: str = ""
    """The hidden folder that serves reads while a rerun overwrites the partition."""


class StagingArea:
    """Staged datasets under ``root``.

    A load overwrites the whole dataset or, with ``keep_history``, only the partition for its load date.
    Either way, readers see the previous version until the new one is complete, and never both. Each load is
    written directly to its partition folder, without a shuffle or sort, and keeps its own schema.
    """

    def __init__(self, spark: SparkSession, root: str, keep_history: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_history = keep_history

    def stage(
        self, name: str, df: DataFrame, load_date: date, increment: bool = False
    ) -> int:
        """Write ``df`` with its load date and return the row count. With ``increment``, other dates are preserved."""
        dataset = self._dataset(name)
        loads = self._loads(name)
        dated_df = with_load_date(df, load_date)
        load = _LoadMetadata(stored_schema(dated_df).json(), increment)
        folder = _partition_folder(load_date)
        retained_loads = loads if self.keep_history or increment else {}
        if load_date in loads:
            temp_folder = (
                "_rerun_b" if loads[load_date].aside == "_rerun_a" else "_rerun_a"
            )
            with dataset.making(temp_folder):
                _write(dated_df, dataset, f"{temp_folder}/{folder}")
            self._record(
                name, retained_loads | {load_date: load._replace(aside=temp_folder)}
            )
            dated_df = self.read(name, load_date)
        row_count = _write(dated_df, dataset, folder)
        self._record(name, retained_loads | {load_date: load})
        if load_date in loads:
            dataset.remove_if_own(temp_folder)
        if not (self.keep_history or increment):
            self._keep_only(dataset, load_date)
        return row_count

    def append(self, name: str, df: DataFrame, load_date: date, batch_id: str) -> int:
        """Append one batch to a continuously loaded dataset. Replaying a batch is idempotent."""
        loads = self._loads(name)
        dated_df = with_load_date(df, load_date)
        load = _LoadMetadata(stored_schema(dated_df).json(), increment=True)
        if loads.get(load_date, load) != load:
            raise ValueError(f"{name} has a full load or other columns on {load_date}")
        folder = f"{_partition_folder(load_date)}/{BATCH_COLUMN}={validate_folder_name(batch_id)}"
        row_count = _write(dated_df, self._dataset(name), folder)
        self._record(name, loads | {load_date: load})
        return row_count

    def read(self, name: str, load_date: date | None = None) -> DataFrame:
        """Read one load date exactly as it was staged, or the whole dataset if no date is given.

        Schemas are merged across dates, with missing columns filled with nulls. If a column's type has
        changed, numeric types are widened and anything else is converted to string.
        """
        return self._read(name, [load_date] if load_date else self.load_dates(name))

    def as_of(self, name: str, load_date: date) -> DataFrame:
        """Read the dataset as of a load date: all increments up to and including it, or else the full snapshot."""
        loads = self._loads(name)
        if loads and all(load.increment for load in loads.values()):
            return self._read(name, [day for day in loads if day <= load_date])
        if not self.keep_history:
            return self.read(name)
        if load_date not in loads or loads[load_date].increment:
            raise LookupError(f"{name} was not staged on {load_date} in full")
        return self.read(name, load_date)

    def holds(self, name: str) -> bool:
        """Return whether the dataset has at least one completed load."""
        return bool(self._loads(name))

    def load_dates(self, name: str) -> list[date]:
        """Return the dataset's load dates in ascending order, including empty loads.

        For a dataset staged by another tool, the dates come from its partition folders.
        """
        return sorted(self._loads(name))

    def rejected_files(self, name: str) -> ParquetTable:
        """Return the table of files rejected by the source's latest load."""
        return ParquetTable(
            self.spark, f"{self.root}/_rejected/{validate_folder_name(name)}"
        )

    def control_folder(self, kind: str, name: str) -> Folder:
        """Return the folder for persistent job state, such as run journals and extract watermarks."""
        return Folder(self.spark, f"{self.root}/_{kind}/{validate_folder_name(name)}")

    def _read(self, name: str, load_dates: Iterable[date]) -> DataFrame:
        dataset = self._dataset(name)
        loads = self._loads(name)
        if not loads:
            raise LookupError(f"{name} has not been staged")
        dates_by_metadata = defaultdict(list)
        for day in sorted(loads.keys() & set(load_dates)):
            dates_by_metadata[loads[day]].append(day)
        groups = dates_by_metadata or {loads[max(loads)]: []}
        return union_by_name(
            _with_common_types(
                [_read_partitions(dataset, *group) for group in groups.items()]
            )
        )

    def _keep_only(self, dataset: Folder, load_date: date) -> None:
        """Complete a full overwrite by truncating every partition except the one for ``load_date``."""
        if not (stale_dates := set(_list_load_dates(dataset)) - {load_date}):
            return
        view = f"staged_{uuid.uuid4().hex}"
        for day in stale_dates:
            reader = self.spark.read.schema(f"no_value INT, {LOAD_DATE} STRING")
            reader.parquet(dataset.uri).createTempView(view)
            try:
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION ({LOAD_DATE} = '{day}') SELECT 0 LIMIT 0"
                )
            finally:
                self.spark.catalog.dropTempView(view)

    def _loads(self, name: str) -> dict[date, _LoadMetadata]:
        dataset = self._dataset(name)
        if (manifest := dataset.read_json(_LOAD_MANIFEST_FILE)) is None:
            return dict.fromkeys(_list_load_dates(dataset), _LoadMetadata())
        return {
            date.fromisoformat(day): _LoadMetadata(**load)
            for day, load in manifest.items()
        }

    def _record(self, name: str, loads: dict[date, _LoadMetadata]) -> None:
        self._dataset(name).write_json(
            _LOAD_MANIFEST_FILE,
            {str(day): load._asdict() for day, load in loads.items()},
        )

    def _dataset(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{validate_folder_name(name)}")


def _partition_folder(load_date: date) -> str:
    return f"{LOAD_DATE}={load_date}"


def _list_load_dates(dataset: Folder, subfolder: str = "") -> list[date]:
    partition_specs = (name.partition("=") for name in dataset.entries(subfolder))
    return [
        date.fromisoformat(value)
        for column, _, value in partition_specs
        if column == LOAD_DATE
    ]


def _write(dated_df: DataFrame, dataset: Folder, folder: str) -> int:
    if not dataset.has(_LOAD_MANIFEST_FILE) and not dataset.entries():
        # Without a manifest, an interrupted first load would be mistaken for data staged by another tool.
        dataset.write_json(_LOAD_MANIFEST_FILE, {})
    observed_df, observation = observe(dated_df.drop(LOAD_DATE))
    with dataset.making(folder):
        compressed_parquet_writer(observed_df).parquet(
            f"{dataset.uri}/{folder}", mode="overwrite"
        )
    if not observation.get["rows"]:
        dataset.remove_if_own(folder)
    return observation.get["rows"]


def _read_partitions(
    dataset: Folder, load: _LoadMetadata, load_dates: list[date]
) -> DataFrame:
    """Read partitions that share the same load metadata, without listing files in other partitions."""
    base_path = f"{dataset.uri}/{load.aside}"
    reader = dataset.spark.read.option("basePath", base_path)
    if load.schema:
        schema = StructType.fromJson(json.loads(load.schema))
        reader = reader.schema(schema)
    existing_dates = set(_list_load_dates(dataset, load.aside))
    df = reader.parquet(
        *(
            f"{base_path}/{_partition_folder(day)}"
            for day in load_dates
            if day in existing_dates
        )
    )
    return df.select(*map(quoted, schema.names)) if load.schema else df


def _with_common_types(dfs: list[DataFrame]) -> list[DataFrame]:
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name.lower()].add(field.dataType)

    def build_cast_expr(field: StructField) -> str:
        data_types = types_by_column[field.name.lower()]
        name = quoted(field.name)
        if len(data_types) == 1 or all(
            isinstance(data_type, NumericType) for data_type in data_types
        ):
            return name
        return f"{'string' if isinstance(field.dataType, AtomicType) else 'to_json'}({name}) AS {name}"

    return (
        [df.selectExpr(*map(build_cast_expr, df.schema)) for df in dfs]
        if len(dfs) > 1
        else dfs
    )
