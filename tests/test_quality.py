"""Test that each data quality check detects the issues it targets."""

from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from starload.functions.frames import create_local_df
from starload.functions.typed import ID
from starload.quality.control_totals import (
    compute_control_totals,
    publish_if_reconciled,
)
from starload.quality.drift import compute_column_drift, value_counts
from starload.quality.keys import audit_keys, mart_key_audit
from starload.quality.store_txns import find_sequence_gaps
from tests.support import assert_rows, collect_rows

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def test_candidate_is_published_only_if_control_totals_reconcile(spark, warehouse):
    def make_fact_df(*txn_dates):
        rows = [("SB", txn_date, Decimal(1)) for txn_date in txn_dates]
        return create_local_df(
            spark, rows, "feed string, txn_date date, amount decimal(18,2)"
        )

    source_df = make_fact_df(JANUARY, None)
    for candidate_df in (
        source_df,
        make_fact_df(JANUARY),
        make_fact_df(JANUARY, None, MARCH),
    ):
        result_df = publish_if_reconciled(
            candidate_df, compute_control_totals(source_df), warehouse, "FACT"
        )
        assert set(collect_rows(result_df, "published")) == {
            (candidate_df is source_df,)
        }
        assert_rows(warehouse.read("FACT"), source_df.collect())


def test_key_audit_detects_duplicate_missing_orphaned_and_mismatched_keys(
    spark, warehouse
):
    tables = {
        "REGIS_DIM": (
            "regis_key string, consumer_id bigint",
            [("k1", 1), ("k2", 2), ("k3", 2)],
        ),
        "CHILD_DIM": (
            "child_key string, consumer_id bigint, child_no int",
            [("c1", 1, 1), (None, 9, 1)],
        ),
        "RTL_TXN_FACT": (
            "txn_key string, regis_key string, consumer_id bigint",
            [("t1", "k1", 1), ("t1", None, 5), ("t3", "stale", 1), ("t4", "k1", 2)]
            + [("t5", "dangling", None), ("t6", "k1", None), ("t7", None, 1)],
        ),
    }
    for name, (schema, rows) in tables.items():
        warehouse.replace(name, create_local_df(spark, rows, schema))
    expected = [
        ("REGIS_DIM", "unique key", 3, 0),
        ("REGIS_DIM", "one row per consumer", 3, 2),
        ("CHILD_DIM", "unique key", 2, 1),
        ("CHILD_DIM", "one row per child", 2, 0),
        ("CHILD_DIM", "consumer found", 2, 1),
        ("RTL_TXN_FACT", "unique key", 7, 2),
        ("RTL_TXN_FACT", "consumer found", 5, 4),
        ("RTL_TXN_FACT", "consumer keyed", 4, 1),
    ]
    assert_rows(mart_key_audit(spark, "not read", warehouse), expected)


def test_drift_is_zero_for_identical_distributions_and_one_for_disjoint_ranges(spark):
    schema = "same string, moved string, gone string"
    old_df = create_local_df(spark, [("a", "9", "x"), ("b", "N/A", "x")], schema)
    new_df = create_local_df(spark, [("a", "10", " "), ("b", "011", None)] * 2, schema)
    drift_df = compute_column_drift(
        value_counts("S", old_df, new_df, {"same": None, "moved": ID, "gone": None})
    )
    expected = [
        ("same", 2, 4, 0, 0, 0),
        ("moved", 2, 4, 0.5, 0, 1),
        ("gone", 2, 4, 0, 1, None),
    ]
    assert_rows(drift_df.drop("source"), expected)


def test_uuid_audit_detects_duplicate_malformed_and_reused_keys(spark):
    valid_uuid = "00000000-0000-4000-8000-000000000000"
    keys_per_load = [
        [valid_uuid, valid_uuid, None],
        [valid_uuid, valid_uuid.replace("4", "1")],
    ]
    audit_df = audit_keys(
        [create_local_df(spark, zip(keys), "key string") for keys in keys_per_load],
        "key",
    )
    assert_rows(audit_df, [(1, 3, 1, 2, 1), (2, 2, 2, 1, 1)])


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [-(2**63), -65, -64, -1, 0, 62, 63, 64, 66, 10**15, 2**63 - 3, 2**63 - 1],
        [i * i // 7 for i in range(3, 3000)],
    ],
    ids=["none", "one", "extremes", "many"],
)
def test_finds_sequence_gaps_of_any_length_and_position(spark, as_if_large, ids):
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(ids)
        if high - low > 1
    ]
    assert_rows(
        find_sequence_gaps(
            create_local_df(spark, zip(reversed(ids)), "id bigint"), "id"
        ),
        expected,
    )
