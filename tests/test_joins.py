"""Tests that join operators match a plain join and distribute hot keys across tasks."""

import pytest

from starload.functions.frames import create_local_df
from starload.operators.joins import (
    null_safe_semi_join,
    join_and_drop_ids,
    null_safe_anti_join,
    salted_join,
)
from tests.support import assert_rows, largest_task_share, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third with key 7, a sixth with an unmatched key, and a sixth with a null key."""
    key_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN -1 WHEN 3 THEN NULL ELSE id END"
    return spark.range(12_000, numPartitions=2).selectExpr("id", f"{key_expr} AS k")


@pytest.fixture
def table(spark):
    return spark.range(5_000).selectExpr("nullif(id, 0) AS k").groupBy("k").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    as_if_large, skewed, table, how
):
    salted_df = salted_join(skewed, table, ["k"], how)
    plain_df = skewed.join(table, "k", how)
    assert salted_df.columns == plain_df.columns
    assert_rows(salted_df, plain_df.collect())
    assert largest_task_share(salted_df) < 0.2 < largest_task_share(plain_df)


def test_small_table_is_broadcast_without_salting(skewed, table):
    plan = get_executed_plan(salted_join(skewed, table, ["k"], "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_join_matches_keys_of_different_types(as_if_large, skewed, table):
    int_keys_df = table.selectExpr("CAST(k AS INT) AS k")
    assert (
        salted_join(skewed, int_keys_df, ["k"]).count()
        == skewed.join(int_keys_df, "k").count()
    )


def test_join_drops_id_columns_and_excludes_null_keys(spark):
    left_rows = [(1, 10, "a"), (2, 10, "b"), (3, None, "c"), (4, 99, "d")]
    left_df = create_local_df(spark, left_rows, "id int, fk int, l string")
    right_df = create_local_df(
        spark, [(10, "x"), (10, "y"), (None, "z")], "ID int, r string"
    )
    joined_df = join_and_drop_ids(left_df, right_df, "fk", "ID")
    assert joined_df.columns == ["fk", "l", "r"]
    assert_rows(
        joined_df, [(10, "a", "x"), (10, "a", "y"), (10, "b", "x"), (10, "b", "y")]
    )


def test_duplicate_join_keys_fan_out_hot_key_rows(spark, as_if_large, skewed):
    right_df = create_local_df(
        spark, [(7, "x"), (7, "x"), (None, "z")], "id bigint, `a.b` string"
    )
    assert_rows(join_and_drop_ids(skewed, right_df, "k", "id"), [(7, "x")] * 8_000)


def test_self_join_suffixes_duplicate_columns(spark):
    shops_df = create_local_df(
        spark, [(1, None, "chain"), (2, 1, "shop")], "id int, parent int, name string"
    )
    joined_df = join_and_drop_ids(
        shops_df, shops_df, "parent", "id", suffix="_of_owner"
    )
    assert joined_df.columns == ["parent", "name", "parent_of_owner", "name_of_owner"]
    assert_rows(joined_df, [(1, "shop", None, "chain")])


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = create_local_df(
        spark, [(None, "a"), (1, "b"), (2, "c")], "k int, v string"
    )
    right_df = create_local_df(spark, [(None,), (None,), (2,), (2,)], "k int")
    assert_rows(null_safe_semi_join(left_df, right_df, ["k"]), [(None, "a"), (2, "c")])
    assert_rows(null_safe_anti_join(left_df, right_df, ["k"]), [(1, "b")])
