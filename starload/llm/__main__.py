"""Command-line interface for the corpus reports: ``python -m starload.llm NAME FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starload.llm import reports

REPORTS = (
    reports.quality_scores,
    reports.quality_verdicts,
    reports.toxicity_scores,
    reports.near_duplicate_groups,
    reports.repeated_bytes,
    reports.repeated_windows,
    reports.benchmark_leaks,
    reports.token_counts,
    reports.token_round_trip,
    reports.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report and either write the result to Parquet or print it."""
    parser = argparse.ArgumentParser(
        prog="starload.llm", description="Report on a corpus of documents."
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.add_argument(
            "folder",
            help="holds documents.parquet, labels.parquet and benchmark.parquet",
        )
        subparser.add_argument(
            "--output", help="a new Parquet folder; without it, 20 rows are shown"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("starload corpus")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    result = args.report(spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
