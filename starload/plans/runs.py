"""Run loads for a single load date, journal completed loads and report the results."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import chain
from operator import attrgetter
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession

from starload.functions.frames import create_local_df
from starload.plans.loads import Layer, Load, WriteResult
from starload.session import run_concurrently
from starload.storage.files import Folder
from starload.storage.scratch import scratch_scope
from starload.storage.staging import StagingArea, today

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

LoadStatus = Literal["loaded", "skipped", "failed", "not_reached"]


@dataclass
class LoadResult:
    """The result of a single load in a run report."""

    step: int
    name: str
    layer: Layer
    outcome: LoadStatus = "not_reached"
    row_count: int | None = None
    schema_text: str | None = None
    rejected_files: int = 0
    preview: list[Row] = field(default_factory=list, repr=False)

    @property
    def preview_lines(self) -> list[str]:
        """The preview rows formatted as text."""
        return [" | ".join(map(str, row)) for row in self.preview]


@dataclass(frozen=True)
class RunReport:
    """The results of all loads in a run."""

    run_id: str
    load_date: date
    loads: list[LoadResult]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per load."""
        get_row_values = attrgetter(
            "step",
            "name",
            "layer",
            "outcome",
            "row_count",
            "rejected_files",
            "schema_text",
            "preview_lines",
        )
        schema = (
            "step int, load_name string, layer string, outcome string, "
            "row_count bigint, rejected_files bigint, schema_text string, preview array<string>"
        )
        return create_local_df(spark, map(get_row_values, self.loads), schema)


class PlanError(ValueError):
    """Raised when a plan is invalid, before anything is written."""


class LoadFailed(RuntimeError):
    """Raised when a load fails. Rerun with ``report.run_id`` to resume from that load."""

    def __init__(self, result: LoadResult, report: RunReport):
        kind = "source" if result.layer == "staging" else "target"
        super().__init__(
            f"{kind} {result.name} failed; restart with run id {report.run_id}"
        )
        self.name = result.name
        self.report = report


def run_loads(
    staging: StagingArea,
    load_groups: Sequence[Sequence[Load]],
    load_date: date | None = None,
    run_id: str | None = None,
    preview: bool = False,
) -> RunReport:
    """Run the groups sequentially and the loads within each group concurrently, stopping at the first failure.

    Reusing a ``run_id`` resumes that run, keeping its load date and skipping completed loads.
    Rows are counted during the write, so each load reads its input once.
    """
    run_id = run_id or uuid.uuid4().hex
    journal = staging.control_folder("runs", run_id)
    load_date = _resolve_load_date(staging.spark, journal, load_date)
    results = {
        load: LoadResult(step, load.name, load.layer)
        for step, load in enumerate(chain(*load_groups), 1)
    }
    report = RunReport(run_id, load_date, list(results.values()))
    log.info("run %s loads for %s", run_id, load_date)

    def run_load(load: Load) -> None:
        result = results[load]
        try:
            result.outcome, write_result = _write_if_not_journaled(
                load, load_date, journal
            )
        except Exception as error:
            result.outcome = "failed"
            raise LoadFailed(result, report) from error
        result.row_count, result.schema_text, result.rejected_files = write_result
        log.info("%s %s: %d rows", result.outcome, load.name, write_result.row_count)
        if preview:
            result.preview = load.read(load_date).take(PREVIEW_ROWS)

    for group in load_groups:
        run_concurrently(staging.spark, [partial(run_load, load) for load in group])
    return report


def _write_if_not_journaled(
    load: Load, load_date: date, journal: Folder
) -> tuple[LoadStatus, WriteResult]:
    """Run the load and record it in the journal, or skip it if it is already recorded."""
    entry_name = f"{load.layer}-{load.name}.json"
    if existing_entry := journal.read_json(entry_name):
        return "skipped", WriteResult(**existing_entry)
    with scratch_scope(journal.spark):
        write_result = load.write(load_date)
    journal.write_json(entry_name, write_result._asdict())
    return "loaded", write_result


def _resolve_load_date(
    spark: SparkSession, journal: Folder, requested_date: date | None
) -> date:
    """Return the run's load date, persisted so it stays fixed if the run crosses midnight or resumes later."""
    run_metadata = journal.read_json("run.json")
    if run_metadata is None:
        load_date = requested_date or today(spark)
        journal.write_json("run.json", {"load_date": load_date.isoformat()})
        return load_date
    load_date = date.fromisoformat(run_metadata["load_date"])
    if requested_date not in (None, load_date):
        raise PlanError(f"this run was started for {load_date}, not {requested_date}")
    return load_date
