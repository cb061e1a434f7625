import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, size

from starload import LoadFailed, PlanError, build_plan, read_config
from starload.cli import main
from starload.functions.measures import start_of_day
from starload.maintenance.housekeeping import release_rollback
from starload.quality.staged import count_staged_non_nulls, get_staging_status
from starload.retail import mart
from starload.retail.tables import FEED_COLUMNS
from starload.sources.database import embedded_database
from starload.storage.staging import today
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    data_files,
    connect_duckdb,
    with_failing_task,
    count_jobs,
    largest_task_share,
    get_executed_plan,
    make_raw_df,
    collect_rows,
)

ROOT = Path(__file__).parents[1]
MART_TABLES = ROOT / "starload/retail/mart.toml"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DIMENSION = {
    "name": "DIM",
    "staged": "A",
    "query": "SELECT FN_UUID() AS key, id FROM A",
    "table": "PUBLIC.D",
}
FACT = {
    "name": "FACT",
    "staged": ["B"],
    "stored": {"DIM": "PUBLIC.D"},
    "query": "SELECT * FROM B JOIN DIM USING (id)",
}


@pytest.fixture
def config(spark, tmp_path):
    for name in "ABC":
        spark.range(30).createOrReplaceTempView(f"source_{name}")
    return {
        "staging": {"root": str(tmp_path / "staging")},
        "warehouse": {"kind": "parquet", "root": str(tmp_path / "warehouse")},
        "sources": [
            {"name": name, "kind": "catalog", "table": f"source_{name}"}
            for name in "ABC"
        ],
        "targets": [DIMENSION, FACT],
    }


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (
            {"sources": [{"name": "A", "kind": "pigeon"}]},
            "source A: unknown kind 'pigeon'",
        ),
        ({"sources": [{"name": "A", "kind": "json", "pth": "x"}]}, "source A: .*pth"),
        (
            {"sources": [{"name": "../A", "kind": "json", "path": "x"}]},
            "not a usable name",
        ),
        (
            {"sources": [{"name": "A", "kind": "json", "path": "${NO_SUCH_VARIABLE}"}]},
            "NO_SUCH_VARIABLE is not set",
        ),
        ({"sources": []}, "DIM reads A, which is not staged"),
        ({"targets": [FACT]}, "FACT reads PUBLIC.D, which is not in the warehouse"),
        ({"targets": [FACT, DIMENSION]}, "FACT is listed before DIM"),
        (
            {"targets": [{**FACT, "table": "public.d"}]},
            "FACT reads its own destination",
        ),
        (
            {"targets": [DIMENSION, {**DIMENSION, "name": "TWIN"}]},
            "table PUBLIC.D is listed more than once",
        ),
        (
            {"targets": [DIMENSION, {**FACT, "query": "SELECT (1"}]},
            "(?s)target FACT.*PARSE_SYNTAX_ERROR",
        ),
        (
            {"targets": [{**DIMENSION, "audit": "SELECT (1"}]},
            "(?s)target DIM.*PARSE_SYNTAX_ERROR",
        ),
        ({"warehouse": {"kind": "attic"}}, "warehouse: unknown kind"),
        ({"source": []}, "unknown sections"),
    ],
)
def test_invalid_plan_is_rejected_before_any_write(
    spark, tmp_path, config, change, message
):
    with pytest.raises(PlanError, match=message):
        build_plan(spark, config | change).run(MONDAY)
    assert not any(tmp_path.iterdir())


def test_report_matches_stored_data(spark, config):
    plan = build_plan(spark, config)
    expected_dates = {today(spark)}
    report = plan.run(preview=True)
    assert report.load_date in expected_dates | {today(spark)}
    assert_rows(
        report.to_frame(spark)
        .filter("step IN (1, 4)")
        .drop("rejected_files", "preview"),
        [
            (1, "A", "staging", "loaded", 30, "id bigint, ins_ts date"),
            (4, "DIM", "warehouse", "loaded", 30, "key string, id bigint"),
        ],
    )
    stored_keys = collect_rows(plan.warehouse.read("PUBLIC.D"))
    assert len(report.loads[3].preview) == 20 and set(
        map(tuple, report.loads[3].preview)
    ) < set(stored_keys)
    assert collect_rows(plan.warehouse.read("FACT"), "key", "id") == stored_keys


def test_failed_source_aborts_run_and_restart_resumes_it(spark, tmp_path, config):
    plan = build_plan(spark, config)
    plan.ingest(MONDAY)
    with_failing_task(spark.range(5)).createOrReplaceTempView("source_B")
    with pytest.raises(LoadFailed, match="source B failed") as exc_info:
        plan.run(TUESDAY)
    report = exc_info.value.report
    assert [load.outcome for load in report.loads] == [
        "loaded",
        "failed",
        *["not_reached"] * 3,
    ]
    assert collect_rows(plan.staging.read("B"), "ins_ts") == {(MONDAY,): 30}
    assert not (tmp_path / "warehouse").exists()
    expected = [
        ("A", "loaded", TUESDAY, 30),
        ("B", "failed", MONDAY, 30),
        ("C", "not_reached", MONDAY, 30),
    ]
    assert_rows(get_staging_status(plan.staging, report), expected)

    spark.range(5).createOrReplaceTempView("source_B")
    with pytest.raises(ValueError, match="started for 2024-01-02"):
        plan.run(MONDAY, report.run_id)
    files_before_restart = data_files(tmp_path / "staging/A")
    restart_report = build_plan(spark, config).run(run_id=report.run_id)
    assert [load.outcome for load in restart_report.loads] == [
        "skipped",
        *["loaded"] * 4,
    ]
    assert data_files(tmp_path / "staging/A") == files_before_restart
    assert collect_rows(plan.warehouse.read("FACT"), "ins_ts") == {(TUESDAY,): 5}


def test_surrogate_keys_are_preserved_on_restart_and_regenerated_on_new_refresh(
    spark, config
):
    failing_fact = {
        **FACT,
        "query": "SELECT id, assert_true(id < 29) IS NULL AS ok FROM B",
    }
    with pytest.raises(LoadFailed, match="target FACT failed"):
        build_plan(spark, config | {"targets": [DIMENSION, failing_fact]}).run(
            MONDAY, "night-1"
        )
    plan = build_plan(spark, config)
    keys = collect_rows(plan.warehouse.read("PUBLIC.D"))
    plan.refresh_mart(run_id="night-1")
    assert collect_rows(plan.warehouse.read("FACT"), "key", "id") == keys
    plan.refresh_mart(MONDAY)
    assert not collect_rows(plan.warehouse.read("FACT"), "key", "id") & keys


def test_target_reads_one_load_date_from_history_by_default(spark, tmp_path, config):
    config["staging"]["keep_history"] = True
    config["sources"] = config["sources"][:1]
    config["targets"] = [
        {"name": "DAY", "staged": "A", "query": "TABLE A", "files": 2},
        {
            "name": "ALL",
            "staged": "A",
            "query": "TABLE A",
            "all_dates": True,
            "partition_by": "ins_ts",
        },
    ]
    plan = build_plan(spark, config)
    plan.ingest(MONDAY)
    with pytest.raises(LoadFailed) as exc_info:
        plan.refresh_mart(TUESDAY)
    assert "A was not staged on 2024-01-02" in str(exc_info.value.__cause__)
    plan.run(TUESDAY)
    assert collect_rows(plan.warehouse.read("DAY"), "ins_ts") == {(TUESDAY,): 30}
    assert collect_rows(plan.warehouse.read("ALL"), "ins_ts") == {
        (MONDAY,): 30,
        (TUESDAY,): 30,
    }
    assert len(data_files(tmp_path / "warehouse/DAY")) == 2


def test_example_deployment_runs_end_to_end(spark, tmp_path, monkeypatch):
    # The personal data in these files is synthetic.
    orders_header, members_header = (
        "|".join(FEED_COLUMNS[feed]) for feed in ("ol", "1cp")
    )
    files = {
        "landing/orders_1.csv": f"{orders_header}\n1| 07|2024-01-01|2.50\n2||x|N/A\n",
        "landing/orders_2.csv": "amount|txn_id\n9|9\n",
        "registrations/members_1.csv": f"{members_header}\n7|Ana|PT|FAMILY|1|2020\n7|Ana|PT|FAMILY|2\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    sales = [
        {
            "txn_id": i,
            "consumer_id": i,
            "amount": Decimal(i),
            "created_at": datetime.min,
        }
        for i in (7, 800)
    ]
    with embedded_database(spark) as database:
        make_raw_df(spark, "sb_txns", sales).write.jdbc(
            database.url, "sb_txns", properties=database.properties
        )
        # Dummy password; the embedded database does not check it.
        env_vars = {
            "MART_ROOT": tmp_path,
            "SB_URL": database.url,
            "SB_USER": "APP",
            "SB_PASSWORD": "made-up",
        }
        for name, value in env_vars.items():
            monkeypatch.setenv(name, str(value))
        plan = build_plan(
            spark, read_config(ROOT / "examples/deployment.toml", MART_TABLES)
        )
        report = plan.run(MONDAY)

    expected_counts = {
        "OL": 2,
        "SB": 2,
        "1CP": 2,
        "REGIS_DIM": 1,
        "CHILD_DIM": 2,
        "RTL_TXN_FACT": 4,
    }
    assert [(load.name, load.row_count) for load in report.loads] == list(
        expected_counts.items()
    )
    assert report.loads[0].rejected_files == 1
    assert_rows(
        plan.staging.rejected_files("OL").read().select("file_name"),
        [("orders_2.csv",)],
    )
    counts_df = count_staged_non_nulls(plan.staging, ["OL"], MONDAY).filter(
        "column_name = 'consumer_id'"
    )
    assert_rows(counts_df, [("OL", "consumer_id", MONDAY, 2, 1)])
    assert_rows(
        mart.revenue_by_country(plan.warehouse),
        [
            ("PT", "OL", 1, 2.5),
            ("PT", "SB", 1, 7),
            ("UNREGISTERED", "OL", 1, 0),
            ("UNREGISTERED", "SB", 1, 800),
        ],
    )


def test_fact_join_avoids_skew_from_hot_and_null_keys(
    spark, staging, warehouse, as_if_large
):
    consumer_id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END"
    sales_df = spark.range(60_000, numPartitions=2).selectExpr(
        "id AS txn_id",
        f"{consumer_id_expr} AS consumer_id",
        "id AS merchant_id",
        "id AS product_id",
    )
    staging.stage(
        "SB",
        sales_df.selectExpr("*", "current_date() AS txn_date", "1.00 AS amount"),
        MONDAY,
    )
    staging.stage("OL", make_raw_df(spark, "ol_txns", [{}]), MONDAY)
    warehouse.replace(
        "REGIS_DIM",
        spark.range(3).selectExpr("'k' || id AS regis_key", "id AS consumer_id"),
    )
    (target,) = mart.build_scratch_plan(
        spark, [], mart.read_target_settings("RTL_TXN_FACT")
    ).targets
    fact_df = target.rows(staging, warehouse, MONDAY)
    assert collect_rows(fact_df, "regis_key") == {
        ("k1",): 20_000,
        ("k2",): 1,
        (None,): 40_000,
    }
    assert largest_task_share(fact_df) < 0.16
    plan = get_executed_plan(fact_df)
    assert "Python" not in plan and "memo" not in plan and "SortMergeJoin" in plan


def test_broadcast_fact_join_scans_each_feed_once(spark, staging, warehouse):
    staging.stage(
        "SB", make_raw_df(spark, "sb_txns", [{"consumer_id": 1}] * 5_000), MONDAY
    )
    staging.stage("OL", make_raw_df(spark, "ol_txns", [{}]), MONDAY)
    warehouse.replace(
        "REGIS_DIM",
        spark.range(3).selectExpr("'k' || id AS regis_key", "id AS consumer_id"),
    )
    (target,) = mart.build_scratch_plan(
        spark, [], mart.read_target_settings("RTL_TXN_FACT")
    ).targets
    assert count_jobs(spark, lambda: target.rows(staging, warehouse, MONDAY)) == 0
    plan = get_executed_plan(target.rows(staging, warehouse, MONDAY))
    assert (
        plan.count("FileScan") == 3
        and plan.count("Join") == 1
        and "hashpartitioning" not in plan
    )


def test_release_is_published_atomically_and_can_be_rolled_back(spark, config):
    config["warehouse"]["kind"] = "releases"
    plan = build_plan(spark, config)
    plan.run(MONDAY)
    snapshot = plan.warehouse.snapshot()
    old_keys = collect_rows(plan.warehouse.read("PUBLIC.D"))
    failing_fact = {
        **FACT,
        "query": "SELECT id, assert_true(id < 29) IS NULL AS ok FROM B",
    }
    with pytest.raises(LoadFailed, match="target FACT failed"):
        build_plan(spark, config | {"targets": [DIMENSION, failing_fact]}).refresh_mart(
            MONDAY, "night-2"
        )
    assert collect_rows(plan.warehouse.read("PUBLIC.D")) == old_keys

    plan.refresh_mart(run_id="night-2")
    new_keys = collect_rows(plan.warehouse.read("PUBLIC.D"))
    assert (
        collect_rows(plan.warehouse.read("FACT"), "key", "id")
        == new_keys
        != collect_rows(snapshot.read("PUBLIC.D"))
    )
    releases_df = release_rollback(spark, plan.warehouse.root)
    assert_rows(releases_df.select("release", "current"), [(0, True), (1, False)])
    assert collect_rows(plan.warehouse.read("FACT"), "key", "id") == old_keys
    with pytest.raises(LookupError, match="no earlier release"):
        plan.warehouse.roll_back()


def test_fact_keys_match_stored_dimension_in_every_warehouse_backend(
    spark, config, any_warehouse
):
    targets = [
        {"name": "DIM", "staged": "A", "query": DIMENSION["query"]},
        {**FACT, "stored": ["DIM"], "files": 1},
    ]
    plan = replace(
        build_plan(spark, config | {"targets": targets}), warehouse=any_warehouse
    )
    plan.run(MONDAY)
    plan.refresh_mart(MONDAY)
    assert collect_rows(any_warehouse.read("FACT"), "key", "id") == collect_rows(
        any_warehouse.read("DIM")
    )


def test_table_is_replaced_only_if_audit_passes(spark, config):
    audited_fact = {**FACT, "audit": "SELECT id FROM B EXCEPT SELECT id FROM CANDIDATE"}
    plan = build_plan(spark, config | {"targets": [DIMENSION, audited_fact]})
    plan.run(MONDAY)
    spark.range(31).createOrReplaceTempView("source_B")
    with pytest.raises(LoadFailed, match="target FACT failed") as exc_info:
        plan.run(TUESDAY)
    assert "Row(id=30)" in str(exc_info.value.__cause__)
    assert collect_rows(plan.warehouse.read("FACT"), "ins_ts") == {(MONDAY,): 30}


@pytest.mark.parametrize("keep_history", [False, True])
def test_incremental_loads_produce_same_mart_as_full_load(
    spark, tmp_path, monkeypatch, keep_history
):
    monkeypatch.setenv("RAW_TABLES", data_dir("sf0.001"))
    monkeypatch.setenv("MART_ROOT", str(tmp_path))
    config = read_config(ROOT / "examples/raw_tables.toml", MART_TABLES)
    config["staging"]["keep_history"] = keep_history
    plan = build_plan(spark, config)
    for load_date in (date(2023, 1, 1), date(2030, 1, 1)):
        assert plan.run(load_date).loads[1].row_count
    assert_matches_sql(
        mart.segment_overview(plan.warehouse),
        mart.SEGMENT_OVERVIEW_SQL,
        data_dir("sf0.001"),
    )


def test_exceeding_max_rejected_files_preserves_previous_load(spark, tmp_path, config):
    feed_path = tmp_path / "feed.csv"
    source = {
        "name": "A",
        "kind": "delimited",
        "directory": str(tmp_path),
        "file_name": feed_path.name,
    }
    sources = [source | {"columns": ["id"], "max_rejected_files": 0}]
    plan = build_plan(spark, config | {"sources": sources})
    feed_path.write_text("id\n1\n")
    plan.ingest(MONDAY)
    feed_path.write_text("number\n2\n")
    with pytest.raises(LoadFailed, match="source A failed"):
        plan.ingest(TUESDAY)
    assert_rows(plan.staging.read("A"), [("1", MONDAY)])
    assert_rows(plan.staging.rejected_files("A").read().select("header"), [("number",)])


def test_file_sources_infer_schema_when_none_is_declared(spark, tmp_path, config):
    files = {
        "1.csv": "id,paid\n1,2.5\n",
        "2.csv": "PAID,id\n4,2\n",
        "1.json": '{"id": 2,\n"a": {"b": "x"}}',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    csv_source = {
        "kind": "delimited",
        "directory": str(tmp_path),
        "file_name": "*.csv",
        "delimiter": ",",
    }
    config["sources"] = [
        {"name": "C", **csv_source, "align_by_name": True, "infer_types": True},
        {"name": "J", "kind": "json", "path": f"{tmp_path}/*.json"},
    ]
    query = "SELECT id, paid, a.b FROM C LEFT JOIN J USING (id)"
    plan = build_plan(
        spark,
        config | {"targets": [{"name": "T", "staged": ["C", "J"], "query": query}]},
    )
    assert plan.run(MONDAY).loads[-1].schema_text == "id int, paid double, b string"
    assert_rows(plan.warehouse.read("T"), [(1, 2.5, None), (2, 4.0, "x")])


def test_failed_source_blocks_mart_but_not_concurrent_sources(spark, config):
    with_failing_task(spark.range(5)).createOrReplaceTempView("source_B")
    with pytest.raises(LoadFailed, match="source B failed") as exc_info:
        build_plan(spark, config | {"run": {"concurrent_sources": True}}).run(MONDAY)
    outcomes = [load.outcome for load in exc_info.value.report.loads]
    assert outcomes == ["loaded", "failed", "loaded", "not_reached", "not_reached"]


def test_incremental_jdbc_source_fetches_only_new_rows(spark, config):
    sales = [
        {"txn_id": day, "created_at": datetime(2023, 12, 31) + timedelta(day)}
        for day in range(3)
    ]
    with embedded_database(spark) as database:
        make_raw_df(spark, "sb_txns", sales).write.jdbc(
            database.url, "SB", properties=database.properties
        )
        source = {
            "name": "SB",
            "kind": "database",
            "database": {"url": database.url},
            "table": "SB",
        }
        config["sources"] = [source | {"incremental_on": "created_at"}]
        config["targets"] = [
            {"name": "ALL", "staged": "SB", "query": "SELECT txn_id, ins_ts FROM SB"}
        ]
        plan = build_plan(spark, config)
        assert [
            plan.run(day).loads[0].row_count for day in (MONDAY, TUESDAY, TUESDAY)
        ] == [1, 1, 0]
        incremental_df = (
            plan.sources[0]
            .extract(spark)
            .rows.filter(col("created_at") >= start_of_day(MONDAY))
        )
        assert "GreaterThanOrEqual(created_at" in get_executed_plan(incremental_df)
    assert_rows(plan.warehouse.read("ALL"), [(0, MONDAY), (1, TUESDAY)])


def test_load_report_counts_all_six_loads(spark, awkward_dir):
    queries = ["TABLE ol_txns", "TABLE sb_txns", "TABLE cp_registrations"]
    queries += [
        mart.REGISTRATION_DIMENSION_SQL,
        mart.CHILD_DIMENSION_SQL,
        mart.TRANSACTION_FACT_SQL,
    ]
    with connect_duckdb(awkward_dir) as connection:
        expected_counts = [len(connection.sql(query).fetchall()) for query in queries]
    report_df = mart.load_report(spark, awkward_dir, preview=True)
    assert_rows(
        report_df.select("step", "row_count"), enumerate(expected_counts, start=1)
    )
    assert_rows(report_df.select(size("preview")), [(20,)] * 6)


def test_command_line_exit_codes(spark, tmp_path, config, capsys):
    path = tmp_path / "plan.json"
    path.write_text(json.dumps(config))
    assert main(["check", str(path)]) == 0
    assert main(["check", str(tmp_path / "missing.toml")]) == 2
    assert main(["mart", str(path)]) == 2
    spark.catalog.dropTempView("source_C")
    assert (
        main(["nightly", str(path), "--run-id", "night-1", "--load-date", "2024-01-01"])
        == 1
    )
    spark.range(1).createTempView("source_C")
    assert main(["nightly", str(path), "--run-id", "night-1"]) == 0
    assert "2. staging B: skipped" in capsys.readouterr().out
