"""Test CLI jobs against storage locations that persist between runs."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starload.cli import main
from starload.jobs import JOBS
from tests.support import assert_rows, data_dir, make_raw_df, collect_rows


@pytest.fixture
def places(tmp_path, staging, warehouse) -> str:
    config = {
        "staging": {"root": staging.root},
        "warehouse": {"kind": "parquet", "root": warehouse.root},
    }
    (tmp_path / "places.json").write_text(json.dumps(config))
    return str(tmp_path / "places.json")


@pytest.fixture
def run_job(spark, tmp_path_factory, places):
    """Provide a function that runs a job on a new batch of input tables and returns its output."""

    def run(job_name: str, *options: str, **tables: list[dict]):
        input_dir = tmp_path_factory.mktemp("delivery")
        for table, rows in tables.items():
            make_raw_df(spark, table, rows).write.parquet(
                f"{input_dir}/{table}.parquet"
            )
        output_dir = f"{input_dir}/result"
        assert (
            main(
                [
                    "job",
                    job_name,
                    str(input_dir),
                    "--config",
                    places,
                    "--output",
                    output_dir,
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(output_dir)

    return run


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    for job in JOBS:
        assert job.__name__ in help_text and f"`{job.__name__}`" in readme


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path / "ranges")
    assert (
        main(
            [
                "job",
                "balanced_split_bounds",
                input_dir,
                "--ranges",
                "5",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 5


def test_job_rejects_missing_config_or_unsupported_warehouse(spark, tmp_path, caplog):
    (tmp_path / "catalog.toml").write_text(
        'warehouse = { kind = "catalog", database = "mart" }'
    )
    assert main(["job", "registration_merge", "anywhere"]) == 2
    assert (
        main(
            [
                "job",
                "registration_merge",
                "anywhere",
                "--config",
                str(tmp_path / "catalog.toml"),
            ]
        )
        == 2
    )
    assert (
        "needs --config" in caplog.text
        and "works on a ParquetWarehouse only" in caplog.text
    )


def test_scan_query_precedence_is_cli_then_config_then_default(
    spark, tmp_path, warehouse, places
):
    warehouse.replace("TXN_FCT", spark.range(3))
    (tmp_path / "scan.toml").write_text(
        'scan = { query = "SELECT max(id) AS id FROM txn_fct" }'
    )
    cases = {
        "default": ([], [(0,), (1,), (2,)]),
        "configured": ([str(tmp_path / "scan.toml")], [(2,)]),
        "given": (
            [
                str(tmp_path / "scan.toml"),
                "--query",
                "SELECT count(*) AS n FROM TXN_FCT",
            ],
            [(3,)],
        ),
    }
    for name, (args, expected) in cases.items():
        assert main(["scan", places, *args, "--output", str(tmp_path / name)]) == 0
        assert_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_late_arriving_registration_resolves_placeholder_consumer(run_job, warehouse):
    merged_df = run_job(
        "registration_merge", cp_registrations=[{"consumer_id": "1", "country": "PT"}]
    )
    assert_rows(
        merged_df.select("consumer_id", "action", "key_kept"), [(1, "inserted", False)]
    )
    sales = [
        {"txn_id": txn_id, "consumer_id": consumer_id}
        for txn_id, consumer_id in enumerate([1, 2, 2, 3, None])
    ]
    fact_rows = collect_rows(run_job("placeholder_fact_load", sb_txns=sales))
    states_df = run_job(
        "placeholder_resolution",
        cp_registrations=[{"consumer_id": "2"}, {"consumer_id": "4"}],
    )
    expected = [
        (1, "known", 1),
        (2, "resolved", 2),
        (3, "placeholder", 1),
        (4, "new", 0),
    ]
    assert_rows(states_df.drop("updated_at"), expected)
    assert collect_rows(warehouse.read("STORE_TXN_FACT")) == fact_rows


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        ("txn_change_merge", ["txn_id", "amount"], [(2, 5), (3, 7)]),
        ("daily_summary_update", ["txns", "revenue"], [(2, 12)]),
    ],
)
def test_incremental_run_requires_only_change_log(run_job, job, columns, expected):
    run_job(
        job,
        sb_txns=[
            {"txn_id": 1, "amount": Decimal(1)},
            {"txn_id": 2, "amount": Decimal(5)},
        ],
        sb_txn_changes=[{"change_id": 1, "op": "D", "txn_id": 1}],
    )
    result_df = run_job(
        job,
        sb_txn_changes=[{"change_id": 2, "op": "I", "txn_id": 3, "amount": Decimal(7)}],
    )
    assert_rows(result_df.select(*columns), expected)


def test_monthly_fact_is_initialized_from_first_batch(run_job):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    sales = [
        {"txn_id": 1, "txn_date": january},
        {"txn_id": 2, "txn_date": february, "amount": Decimal(3)},
    ]
    assert_rows(
        run_job("monthly_fact_delivery", sb_txns=sales[:1]), [(january, 0, 1, 0, True)]
    )
    expected = [(january, 1, 0, 0, False), (february, 0, 1, 3, True)]
    assert_rows(run_job("monthly_fact_delivery", sb_txns=sales), expected)


def test_snapshot_contains_rows_created_before_load_date(run_job):
    sales = [
        {"txn_id": day, "created_at": datetime(2024, 1, day), "tender": "CASH"}
        for day in (1, 2)
    ]
    staged_df = run_job(
        "store_snapshot_staging", "--load-date", "2024-01-02", sb_txns=sales
    )
    assert_rows(staged_df, [(date(2024, 1, 2), "CASH", 1, 0)])


def test_streaming_job_processes_available_data_and_stops(run_job):
    states_df = run_job(
        "stream_txn_change_apply",
        sb_txn_changes=[{"change_id": 4, "op": "D", "txn_id": 1}],
    )
    assert_rows(states_df.select("txn_id", "last_change_id", "deleted"), [(1, 4, True)])
