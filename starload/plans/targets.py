"""Mart table definitions, each consisting of its inputs and a load query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starload.functions.frames import create_local_df
from starload.functions.sql import run_sql
from starload.jvm import is_broadcastable
from starload.operators.joins import estimate_salt_counts
from starload.storage.compaction import repartition_for_write
from starload.storage.files import validate_folder_name
from starload.storage.scratch import materialize
from starload.storage.staging import StagingArea
from starload.storage.warehouse import Warehouse

Inputs = str | Sequence[str] | Mapping[str, str]

CANDIDATE = "CANDIDATE"
HOT_KEYS = "HOT_KEYS"
_MAX_FINDINGS_SHOWN = 5


class AuditFailed(ValueError):
    """Raised when a target's audit query returns rows. The existing table is left unchanged."""


@dataclass(frozen=True)
class HotKeys:
    """Hot key detection for salting a join in a load query. ``query`` returns the join key of each row."""

    query: str
    joined_with: str
    """The view on the other side of the join. If it is broadcastable, no key is hot and ``query`` is not run."""

    def rows(self, spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
        """Return each ``hot_key`` that would overload a task, including null, with its number of ``salts``."""
        keys_df = run_sql(spark, self.query, views).toDF("key")
        salts = (
            {}
            if is_broadcastable(views[self.joined_with])
            else estimate_salt_counts(keys_df, col("key"))
        )
        # Safe to broadcast: there are fewer hot keys than tasks, regardless of data size.
        return broadcast(
            create_local_df(
                spark, salts.items(), f"hot_key {keys_df.dtypes[0][1]}, salts int"
            )
        )


@dataclass(frozen=True)
class Target:
    """A warehouse dimension or fact table that is fully refreshed by ``query``.

    ``staged`` and ``stored`` list the staged datasets and warehouse tables that the query reads,
    either as names, which are also used as view names, or as a mapping from view name to input name.
    ``table`` defaults to the target's name. ``files`` sets the number of output files.
    The query reads each source as of the load date: that date's snapshot, or all increments up to
    that date. With ``all_dates`` it reads all staged data. ``hot_keys`` adds the ``HOT_KEYS`` view.

    ``audit`` is a validation query over the same inputs plus the new rows, exposed as the ``CANDIDATE``
    view. The table is replaced only if the audit returns no rows.
    """

    name: str
    query: str
    staged: Inputs = ()
    stored: Inputs = ()
    table: str | None = None
    files: int | None = None
    partition_by: str | None = None
    all_dates: bool = False
    audit: str | None = None
    hot_keys: HotKeys | None = None

    def __post_init__(self):
        for name in (
            self.name,
            self.destination,
            *self.staged_views.values(),
            *self.stored_views.values(),
        ):
            validate_folder_name(name)
        if not self.query.strip():
            raise ValueError("the loading query is empty")
        view_names = [view.lower() for view in (*self.staged_views, *self.stored_views)]
        if len(view_names) != len(set(view_names)):
            raise ValueError("two inputs have the same view name")
        if (
            self.hot_keys
            and self.hot_keys.joined_with not in self.staged_views | self.stored_views
        ):
            raise ValueError(
                f"hot_keys names {self.hot_keys.joined_with}, which is no input"
            )
        if self.files is not None and (self.files < 1 or self.partition_by):
            raise ValueError(
                "files must be at least 1 and cannot be combined with partition_by"
            )

    @property
    def destination(self) -> str:
        return self.table or self.name

    @property
    def staged_views(self) -> dict[str, str]:
        return _normalize_inputs(self.staged)

    @property
    def stored_views(self) -> dict[str, str]:
        return _normalize_inputs(self.stored)

    def rows(
        self, staging: StagingArea, warehouse: Warehouse, load_date: date
    ) -> DataFrame:
        """Run the load query and return its result, raising ``AuditFailed`` if it fails the audit."""
        views = self._views(staging, warehouse, load_date)
        df = run_sql(staging.spark, self.query, views)
        if self.audit or self.files or self.partition_by:
            # Materialize nondeterministic keys first. The audit must see the keys that will be written, and
            # recomputing only some inputs of a downstream shuffle could produce duplicate keys.
            df = materialize(df)
        if self.audit:
            findings = run_sql(staging.spark, self.audit, views | {CANDIDATE: df}).take(
                _MAX_FINDINGS_SHOWN
            )
            if findings:
                raise AuditFailed(
                    f"the audit of {self.name} found rows such as {findings}"
                )
        return repartition_for_write(df, self.files) if self.files else df

    def staged_inputs(
        self, staging: StagingArea, load_date: date
    ) -> dict[str, DataFrame]:
        """Return the query's staged inputs by view name."""
        return {
            view: (
                staging.read(name) if self.all_dates else staging.as_of(name, load_date)
            )
            for view, name in self.staged_views.items()
        }

    def inputs(
        self, staging: StagingArea, warehouse: Warehouse, load_date: date
    ) -> dict[str, DataFrame]:
        """Return all inputs by view name. Dimensions are read as stored, since recomputing changes their keys."""
        stored_inputs = {
            view: warehouse.read(name) for view, name in self.stored_views.items()
        }
        return stored_inputs | self.staged_inputs(staging, load_date)

    def _views(
        self, staging: StagingArea, warehouse: Warehouse, load_date: date
    ) -> dict[str, DataFrame]:
        views = self.inputs(staging, warehouse, load_date)
        if self.hot_keys:
            views[HOT_KEYS] = self.hot_keys.rows(staging.spark, views)
        return views


def _normalize_inputs(inputs: Inputs) -> dict[str, str]:
    if isinstance(inputs, Mapping):
        return dict(inputs)
    return {name: name for name in ([inputs] if isinstance(inputs, str) else inputs)}
