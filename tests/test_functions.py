import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, unix_micros

from starload.functions.frames import create_local_df
from starload.functions.measures import as_utc_timestamp
from starload.functions.sql import run_sql
from starload.functions.text import extract_digits, folded
from starload.functions.typed import AMOUNT, DATE, ID, INT, TIME
from starload.quality.keys import UUID4_PATTERN
from starload.session import run_concurrently, session_settings
from tests.support import assert_rows, get_executed_plan

VALID_INPUTS = {
    ID: {"7": 7, " 007 ": 7, "9" * 18: 10**18 - 1},
    INT: {"-12": -12, "000000001": 1},
    AMOUNT: {
        "3": Decimal("3.00"),
        "-0.5": Decimal("-0.50"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
    },
    DATE: {"2024-02-29": date(2024, 2, 29), " 0001-01-01": date(1, 1, 1)},
    TIME: {"2023-03-12 02:30:00 ": datetime(2023, 3, 12, 2, 30)},
}
INVALID_INPUTS = {
    ID: ["-1", "+1", "1.0", "1e3", "1 2", "1\n", "\t1", "١", "9" * 19],
    INT: ["-", "1" * 10, "1.5"],
    AMOUNT: ["1.", ".5", "1.234", "12,50", "NaN", "1" * 17],
    DATE: ["2023-02-29", "0000-01-01", "2023-1-1", "2023", "2023-01-01 00:00:00"],
    TIME: [
        "2023-01-01",
        "2023-01-01T00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "2023-02-30 01:01:01",
    ],
}


@pytest.mark.parametrize("form", VALID_INPUTS, ids=lambda parser: parser.name)
def test_casts_only_strings_matching_expected_format(spark, form):
    expected = VALID_INPUTS[form] | dict.fromkeys(
        [None, "", "  ", "N/A", *INVALID_INPUTS[form]]
    )
    raw_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert_rows(raw_df.select("text", form("text")), expected.items())
    assert_rows(
        run_sql(
            spark, f"SELECT text, AS_{form.name}(text) FROM feed", {"feed": raw_df}
        ),
        expected.items(),
    )


def test_text_normalization_is_ascii_only(spark):
    df = create_local_df(
        spark,
        [(" ÉVA Ng ", "+1 (20) ٣-4"), ("  ", "none")],
        "name string, phone string",
    )
    assert_rows(
        df.select(folded("name"), extract_digits("phone")),
        [("Éva ng", "1204"), (None, None)],
    )


def test_utc_timestamp_ignores_session_dst_transitions(spark):
    df = create_local_df(
        spark, [(datetime(2023, 3, 12, 2, 30, 0, 1),)], "at timestamp_ntz"
    )
    assert_rows(
        df.select(unix_micros(as_utc_timestamp("at"))), [(1_678_588_200_000_001,)]
    )


def test_generates_unique_uuid_per_row_without_python_udf(spark):
    uuid_df = run_sql(
        spark,
        "SELECT FN_UUID() FROM `1CP`",
        {"1CP": spark.range(1000).select(lit("same"))},
    )
    keys = {row[0] for row in uuid_df.collect()}
    assert len(keys) == 1000 and all(
        re.match(UUID4_PATTERN.replace(r"\z", "$"), key) for key in keys
    )
    assert "Python" not in get_executed_plan(uuid_df)


def test_views_are_query_scoped_and_preserve_existing_temp_views(spark):
    spark.range(5).createOrReplaceTempView("mine")
    views = {"mine": spark.range(2), "1CP": spark.range(3), "a.b": spark.range(1)}
    assert (
        run_sql(
            spark, "TABLE mine UNION ALL TABLE `1CP` UNION ALL TABLE `a.b`", views
        ).count()
        == 6
    )
    assert spark.table("mine").count() == 5
    for view_name in ("`1CP`", "`a.b`"):
        with pytest.raises(AnalysisException):
            run_sql(spark, f"TABLE {view_name}", {})


def test_concurrent_actions_all_finish_even_if_one_fails(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(2).count())]
        )
    assert results == [2]


def test_session_settings_are_restored(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
