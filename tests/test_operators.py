"""Tests that compare the operators with brute-force results on random data with hot keys and nulls."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from starload.functions.frames import create_local_df
from starload.operators import baskets, ordered
from starload.operators.graph import (
    build_ancestor_closure,
    connected_components,
    find_roots,
)
from starload.operators.latest import latest_per_key, top_n_per_key
from starload.operators.sketches import frequent_values, quantiles
from starload.session import session_settings
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def chance():
    return random.Random(3)


def test_latest_per_key_keeps_whole_row_and_uses_partial_aggregation(spark):
    df = create_local_df(
        spark,
        [(1, None, "z"), (1, 5, None), (2, 1, "\uffff"), (2, 1, "🍼")],
        "k int, at int, v string",
    )
    latest_df = latest_per_key(df, ["k"], ["at", "v"], seen=F.count("*"))
    assert_rows(latest_df, [(1, 5, None, 2), (2, 1, "🍼", 2)])
    assert "partial_max" in get_executed_plan(latest_df)


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("k", col("id") % 2), ["k"], [desc("id")], 1
    )
    assert_rows(top_df, [(98, 0, 1), (99, 1, 1)])
    assert ", 1, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("chunk_rows", [20, 100_000])
def test_window_calculations_are_exact_with_and_without_chunking(
    spark, chance, monkeypatch, chunk_rows
):
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", chunk_rows)
    rows = [
        (
            chance.choice([None, 0, chance.randrange(200)]),
            chance.randrange(3),
            row_id,
            row_id if row_id % 47 == 0 else None,
        )
        for row_id in range(1500)
    ]
    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    for group in groups.values():
        ids = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group):
            non_null_values = [
                window_row[3]
                for window_row in group[: index + 1]
                if window_row[3] is not None
            ]
            expected.append(
                (
                    row[2],
                    ids[index],
                    ids[index + 2],
                    *(
                        (sum(non_null_values), non_null_values[-1])
                        if non_null_values
                        else (None, None)
                    ),
                )
            )

    df = create_local_df(spark, rows, "k int, at int, id int, v int")
    result_df = ordered.OrderedGroups(df, ["k"], ["at", "id"]).calculate(
        df,
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
        total=ordered.running_total(col("v")),
        known=ordered.last_non_null(col("v")),
    )
    assert_rows(
        result_df.select("id", "before.id", "after.id", "total", "known"), expected
    )
    assert ("_chunk" in get_executed_plan(result_df)) == (chunk_rows == 20)


def test_skewed_group_is_split_into_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", 500)
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS k", "id")
    chunk_size = ordered.running_total(lit(1))._replace(
        combine=lambda chunk_value, carry: chunk_value
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        sizes_df = ordered.OrderedGroups(df, ["k"], ["id"]).calculate(
            df, size=chunk_size
        )
    assert sizes_df.agg(F.max("size")).first()[0] < 1500


def test_running_total_scales_to_thousands_of_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", 2)
    df = spark.range(40_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        groups = ordered.OrderedGroups(df, [], ["id"])
    numbered_df = groups.calculate(df, number=ordered.running_total(lit(1)))
    assert numbered_df.filter("number = id + 1").count() == 40_000


def test_as_of_join_never_matches_future_versions(spark, chance, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", 30)
    keys = [None, 1, 1, 1, 2, 3]
    days = [None, *range(40)]
    version_starts = {(chance.choice(keys[:5]), chance.choice(days)) for _ in range(25)}
    events = [
        (event_id, chance.choice(keys), chance.choice(days)) for event_id in range(500)
    ]

    def get_effective_version(key, day):
        matching_starts = (
            start
            for version_key, start in version_starts
            if None not in (key, day, start) and version_key == key
        )
        return max((start for start in matching_starts if start <= day), default=None)

    versions_df = create_local_df(
        spark,
        [(key, day, day) for key, day in version_starts],
        "k int, since int, version int",
    )
    joined_df = ordered.as_of_join(
        create_local_df(spark, events, "id int, k int, at int"),
        versions_df,
        "k",
        "at",
        "since",
        "id",
    )
    assert_rows(
        joined_df,
        [
            (event_id, key, day, get_effective_version(key, day))
            for event_id, key, day in events
        ],
    )


def test_connected_components_of_chains_stars_and_cycles(spark, chance):
    nodes = chance.sample(range(-500, 5000), 420)
    chain = nodes[:300]
    star = nodes[300:410]
    cycle = nodes[410:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
        (9999, 9999),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        components_df,
        [
            (node, min(component), len(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


@pytest.mark.parametrize("deepest", [0, 3, 4, 70])
def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark, deepest):
    chain_edges = [(node, node - 1 if node else None) for node in range(deepest + 1)]
    rootless_edges = [(100, 101), (101, 102), (102, 100), (103, 102), (104, 104)]
    roots_df = find_roots(
        create_local_df(
            spark, chain_edges + rootless_edges, "node bigint, parent bigint"
        )
    )
    assert_rows(
        roots_df,
        [(*edge, 0, edge[0]) for edge in chain_edges]
        + [(*edge, None, None) for edge in rootless_edges],
    )


def test_ancestor_closure_contains_each_pair_once(spark):
    parents = {node: node + 1 for node in range(20)} | {
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        34: 34,
        35: None,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert_rows(
        build_ancestor_closure(
            create_local_df(spark, parents.items(), "node bigint, parent bigint")
        ),
        expected,
    )


@pytest.mark.parametrize(("long_basket", "min_baskets"), [(256, 3), (5, 1), (5, 3)])
def test_pair_counts_are_exact_for_any_basket_size(
    spark, chance, monkeypatch, long_basket, min_baskets
):
    monkeypatch.setattr(baskets, "LONG_BASKET", long_basket)
    basket_items = [
        chance.choices(range(40), k=size)
        for size in [200, 30, 30, 12, 9, *chance.choices(range(1, 6), k=80)]
    ]
    item_counts = Counter(item for items in basket_items for item in set(items))
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(set(items)), 2)
    )
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    pairs_df, basket_count = baskets.frequent_pairs(
        create_local_df(spark, rows, "basket bigint, item bigint"), min_baskets
    )
    assert basket_count == len(basket_items)
    assert_rows(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    oversized_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    typical_df = create_local_df(
        spark, [(1, 7), (1, 8), (2, 7), (2, 8), (2, 9)], "basket bigint, item bigint"
    )
    assert_rows(
        baskets.frequent_pairs(oversized_df.union(typical_df), 3).pairs,
        [(7, 8, 3, 3, 3)],
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    values = sorted(2**60 + i * i % 99_991 for i in range(200_000))
    df = spark.range(200_000, numPartitions=8).selectExpr(
        f"{2**60} + id * id % 99991 AS v"
    )
    count, estimates = quantiles(df, [], col("v"), [0.5, 0.99]).first()
    assert count == len(values)
    for probability, value in zip([0.5, 0.99], estimates):
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert (
            lower_rank < upper_rank
            and lower_rank <= (probability + 0.002) * count
            and upper_rank >= (probability - 0.002) * count
        )


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_data(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 = 0 THEN NULL ELSE id END"
    df = spark.range(300_000, numPartitions=8).selectExpr(
        f"{key_expr} AS a", "id AS b", "CAST(NULL AS BIGINT) AS c"
    )
    ((column, value, estimate, count),) = frequent_values(
        df, ["a", "b", "c"], 0.01
    ).collect()
    assert (column, value, count) == ("a", -1, 300_000) and abs(estimate - 3000) <= 300
