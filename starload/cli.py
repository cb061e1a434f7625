"""The command line: ``python -m starload``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from starload.jobs import JOBS
from starload.plans.config import (
    build_plan,
    build_staging,
    build_warehouse,
    read_config,
)
from starload.plans.plan import LoadPlan
from starload.plans.runs import LoadFailed, PlanError, RunReport
from starload.retail.ledger import scan_warehouse
from starload.storage.scratch import scratch_scope

log = logging.getLogger("starload")

PLAN_COMMANDS = {
    "ingest": LoadPlan.ingest,
    "mart": LoadPlan.refresh_mart,
    "nightly": LoadPlan.run,
}

# A job's parameters become its options, except the places, which come from configuration.
_OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}
_STORAGE_BUILDERS = {"staging": build_staging, "warehouse": build_warehouse}

_CONFIG_HELP = "TOML or JSON files, combined in order"
_OUTPUT_HELP = "a new Parquet folder for the result; without it, 20 rows are shown"


def main(argv: Sequence[str] | None = None) -> int:
    """Returns 0 on success, 1 if a load failed and 2 if the command or configuration is wrong."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"starload {arguments.command}")
    spark = builder.config("spark.ui.enabled", arguments.spark_ui).getOrCreate()
    try:
        with scratch_scope(spark):
            arguments.run(spark, read_config(*arguments.config), arguments)
    except PlanError as error:
        log.error("%s", error)
        return 2
    except LoadFailed as failure:
        _print_report(failure.report)
        log.error("%s\n%s", failure, failure.__cause__)
        return 1
    return 0


def _run_plan(
    spark: SparkSession, config: dict[str, Any], arguments: argparse.Namespace
) -> None:
    run = PLAN_COMMANDS[arguments.command]
    _print_report(
        run(
            build_plan(spark, config),
            arguments.load_date,
            arguments.run_id,
            arguments.preview,
        )
    )


def _check_plan(
    spark: SparkSession, config: dict[str, Any], _: argparse.Namespace
) -> None:
    plan = build_plan(spark, config)
    plan.check()
    print(
        f"the plan is valid: {len(plan.sources)} sources, {len(plan.targets)} targets"
    )


def _run_scan(
    spark: SparkSession, config: dict[str, Any], arguments: argparse.Namespace
) -> None:
    _write_or_show(scan_warehouse(spark, config, arguments.query), arguments.output)


def _run_job(
    spark: SparkSession, config: dict[str, Any], arguments: argparse.Namespace
) -> None:
    options = {}
    for parameter in _job_parameters(arguments.job):
        name = parameter.name
        wanted = _parameter_type(parameter)
        if name not in _STORAGE_BUILDERS:
            options[name] = getattr(arguments, name)
        elif name in config:
            options[name] = _STORAGE_BUILDERS[name](spark, config[name])
            if not isinstance(options[name], wanted):
                raise PlanError(
                    f"{arguments.job.__name__} works on a {wanted.__name__} only"
                )
        elif parameter.default is parameter.empty:
            raise PlanError(
                f"{arguments.job.__name__} needs --config with a [{name}] section"
            )
    _write_or_show(
        arguments.job(spark, arguments.data_dir, **options), arguments.output
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output, mode="errorifexists")
    else:
        result.show(truncate=False)


def _print_report(report: RunReport) -> None:
    print(f"run {report.run_id}, load date {report.load_date}")
    for load in report.loads:
        print(f"{load.step}. {load.layer} {load.name}: {load.outcome}")
        if load.row_count is not None:
            print(f"   {load.row_count} rows of {load.schema_text}")
        if load.rejected_files:
            print(f"   {load.rejected_files} files rejected")
        for line in load.preview_lines:
            print(f"   {line}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load and analyse a star schema on Spark."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page while running"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def configured(name: str, run: Callable, summary: str) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument("config", nargs="+", help=_CONFIG_HELP)
        command.set_defaults(run=run)
        return command

    for name, method in PLAN_COMMANDS.items():
        load = configured(name, _run_plan, _docstring_summary(method))
        load.add_argument(
            "--load-date", type=date.fromisoformat, help="yyyy-mm-dd; today by default"
        )
        load.add_argument(
            "--run-id", help="names the run; the id of a stopped run resumes it"
        )
        load.add_argument(
            "--preview", action="store_true", help="print up to 20 stored rows per load"
        )
    configured(
        "check",
        _check_plan,
        "Validate the configuration without reading or writing data.",
    )
    scan = configured("scan", _run_scan, _docstring_summary(scan_warehouse))
    scan.add_argument(
        "--query",
        help="SQL in the warehouse's dialect, in place of the configured query",
    )
    scan.add_argument("--output", help=_OUTPUT_HELP)

    job = commands.add_parser(
        "job", help="Run an upkeep, quality, report, model or streaming job."
    )
    names = job.add_subparsers(metavar="NAME", required=True)
    for function in JOBS:
        command = names.add_parser(
            function.__name__,
            help=_docstring_summary(function),
            description=inspect.getdoc(function),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(command, function)
    return parser


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    command.set_defaults(run=_run_job, job=job)
    command.add_argument("data_dir", help="the folder of the job's input")
    command.add_argument(
        "--config", nargs="+", default=[], help=f"{_CONFIG_HELP}, that name the places"
    )
    command.add_argument("--output", help=_OUTPUT_HELP)
    for parameter in _job_parameters(job):
        flag = f"--{parameter.name.replace('_', '-')}"
        wanted = _parameter_type(parameter)
        if wanted is bool:
            command.add_argument(flag, action="store_true")
        elif parameter.name not in _STORAGE_BUILDERS:
            parse = _OPTION_PARSERS[wanted]
            command.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    """The parameters after the session and the input folder."""
    return list(inspect.signature(job).parameters.values())[2:]


def _parameter_type(parameter: inspect.Parameter) -> type:
    """The annotated type, without its ``| None``."""
    return next(iter(get_args(parameter.annotation)), parameter.annotation)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
