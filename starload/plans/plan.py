"""Run the ingest and mart refresh jobs, separately or together."""

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import ParseException

from starload.plans.loads import Load, SourceLoad, TargetLoad
from starload.plans.runs import PlanError, RunReport, run_loads
from starload.plans.sources import Source
from starload.plans.targets import Target
from starload.storage.files import validate_folder_name
from starload.storage.staging import StagingArea
from starload.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LoadPlan:
    """Sources to stage and targets to load, in list order. Names and dependency order are validated on creation.

    With ``concurrent_sources``, sources are staged in parallel, so a database extract that uses only a
    few connections doesn't leave the cluster idle. If one fails, the others still run to completion.
    """

    staging: StagingArea
    warehouse: Warehouse | None = None
    sources: Sequence[Source] = ()
    targets: Sequence[Target] = ()
    concurrent_sources: bool = False

    def __post_init__(self):
        for source in self.sources:
            validate_folder_name(source.name)
        _check_unique_names("source", (source.name for source in self.sources))
        _check_unique_names("target", (target.name for target in self.targets))
        _check_unique_names("table", (target.destination for target in self.targets))
        if self.targets and self.warehouse is None:
            raise PlanError("targets need a warehouse")
        for index, target in enumerate(self.targets):
            input_tables = {name.lower() for name in target.stored_views.values()}
            if target.destination.lower() in input_tables:
                raise PlanError(
                    f"target {target.name} reads its own destination {target.destination}"
                )
            for later_target in self.targets[index + 1 :]:
                if later_target.destination.lower() in input_tables:
                    raise PlanError(
                        f"target {target.name} is listed before {later_target.name}, which it reads"
                    )

    def check(self, after_ingest: bool = True) -> None:
        """Validate that each target's SQL parses and that its inputs exist or are produced by an earlier step."""
        source_names = (
            {source.name for source in self.sources} if after_ingest else set()
        )
        target_tables = {target.destination.lower() for target in self.targets}
        for target in self.targets:
            for name in target.staged_views.values():
                if name not in source_names and not self.staging.holds(name):
                    raise PlanError(
                        f"target {target.name} reads {name}, which is not staged"
                    )
            for name in target.stored_views.values():
                if name.lower() not in target_tables and not self.warehouse.holds(name):
                    raise PlanError(
                        f"target {target.name} reads {name}, which is not in the warehouse"
                    )
            try:
                # EXPLAIN raises only on syntax errors, so the views don't need to exist yet.
                for sql in filter(None, (target.query, target.audit)):
                    self.staging.spark.sql(f"EXPLAIN {sql}")
            except ParseException as error:
                raise PlanError(f"target {target.name}: {error}") from error

    def ingest(
        self,
        load_date: date | None = None,
        run_id: str | None = None,
        preview: bool = False,
    ) -> RunReport:
        """Read every source, add the load date (today by default) and stage the raw data."""
        return run_loads(self.staging, self._source_loads(), load_date, run_id, preview)

    def refresh_mart(
        self,
        load_date: date | None = None,
        run_id: str | None = None,
        preview: bool = False,
    ) -> RunReport:
        """Rebuild every target from the staged datasets and upstream warehouse tables."""
        self.check(after_ingest=False)
        return self._load_targets([], load_date, run_id, preview)

    def run(
        self,
        load_date: date | None = None,
        run_id: str | None = None,
        preview: bool = False,
    ) -> RunReport:
        """Ingest the sources, then refresh the mart if all were staged successfully."""
        self.check()
        return self._load_targets(self._source_loads(), load_date, run_id, preview)

    def _source_loads(self) -> list[list[Load]]:
        loads = [SourceLoad(source, self.staging) for source in self.sources]
        return [loads] if self.concurrent_sources else [[load] for load in loads]

    def _load_targets(
        self,
        upstream_groups: list[list[Load]],
        load_date: date | None,
        run_id: str | None,
        preview: bool,
    ) -> RunReport:
        """Run ``upstream_groups``, then the target loads, and publish the targets if all loads succeed."""
        if not self.targets:
            return run_loads(self.staging, upstream_groups, load_date, run_id, preview)
        run_id = run_id or uuid.uuid4().hex
        draft_warehouse = self.warehouse.draft(run_id)
        load_groups = [
            *upstream_groups,
            *(
                [TargetLoad(target, self.staging, draft_warehouse)]
                for target in self.targets
            ),
        ]
        report = run_loads(self.staging, load_groups, load_date, run_id, preview)
        self.warehouse.publish(run_id)
        return report


def _check_unique_names(kind: str, names: Iterable[str]) -> None:
    duplicates = [
        name
        for name, count in Counter(name.upper() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise PlanError(f"{kind} {duplicates[0]} is listed more than once")
