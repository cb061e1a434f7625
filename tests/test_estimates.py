"""Test approximate aggregates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starload.analytics.estimates import (
    approx_active_consumers,
    approx_amount_quantiles,
)
from starload.functions.frames import create_local_df
from starload.quality.profiling import JOIN_KEYS, approx_hot_keys, compute_key_ranges
from starload.quality.sampling import consistent_mart_sample, is_sampled
from starload.retail.typed_sql import SOURCE_CTES, month
from tests.support import data_dir, connect_duckdb, collect_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def fetch(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(f"WITH {SOURCE_CTES} {sql}").fetchall()


def test_approx_distinct_consumers_are_within_tolerance_at_every_grain(spark, folder):
    exact = fetch(
        folder,
        f"""SELECT merchant_id, {month("txn_date")} AS m, count(*), count(DISTINCT consumer_id) FROM sb_txns
            WHERE consumer_id IS NOT NULL AND merchant_id IS NOT NULL AND txn_date IS NOT NULL
            GROUP BY CUBE (merchant_id, m)""",
    )
    estimates = {
        (row.merchant_id, row.month): row
        for row in approx_active_consumers(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for merchant_id, month_start, txns, consumers in exact:
        row = estimates[merchant_id, month_start]
        dimensions = {"merchant": merchant_id, "month": month_start}
        grain = "_".join(name for name, value in dimensions.items() if value) or "all"
        assert (row.grain, row.txns) == (grain, txns)
        assert abs(row.consumers - consumers) <= max(2, 0.05 * consumers)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, awkward_dir
):
    groups = fetch(
        awkward_dir,
        f"""SELECT feed, {month("txn_date")}, list(amount ORDER BY amount) FROM transactions
            WHERE amount > 0 AND txn_date IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        (row.feed, row.month): row
        for row in approx_amount_quantiles(spark, awkward_dir).collect()
    }
    assert len(estimates) == len(groups)
    for feed, month_start, amounts in groups:
        row = estimates[feed, month_start]
        assert row.txns == len(amounts)
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert amount in amounts
            assert bisect_left(amounts, amount) <= (quantile + 0.002) * row.txns + 1
            assert bisect_right(amounts, amount) >= (quantile - 0.002) * row.txns - 1


def test_detects_hot_keys_and_excludes_low_frequency_keys(spark, folder):
    ((total_rows,),) = fetch(folder, "SELECT count(*) FROM sb_txns")
    exact = {
        (column, value): count
        for column in JOIN_KEYS
        for value, count in fetch(
            folder, f"SELECT {column}, count({column}) FROM sb_txns GROUP BY 1"
        )
    }
    estimates = {
        (row.key_column, row.key_value): row
        for row in approx_hot_keys(spark, folder).collect()
    }
    assert estimates.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * total_rows
    }
    for key, row in estimates.items():
        assert exact[key] >= 0.005 * total_rows and row.table_rows == total_rows
        assert abs(row.estimated_rows - exact[key]) <= 0.005 * total_rows


@pytest.mark.parametrize("count", [0, 1, 7, 16, 17, 31, 50_000])
def test_key_ranges_are_balanced_for_skewed_keys(spark, count):
    keys = [2**61 + i**3 for i in range(count)]
    ranges = sorted(
        compute_key_ranges(
            create_local_df(spark, zip(keys), "id bigint"), "id", 16
        ).collect()
    )
    assert [row.range_no for row in ranges] == list(range(1, min(16, count) + 1))
    offset = 0
    for row in ranges:
        assert (row.first_id, row.last_id) == (
            keys[offset],
            keys[offset + row.row_count - 1],
        )
        assert abs(row.row_count - count / 16) <= 0.005 * count + 2
        offset += row.row_count
    assert offset == count


def test_sample_keeps_all_rows_for_sampled_consumers(spark, folder):
    population = fetch(
        folder,
        """SELECT consumer_id, count(*) FILTER (feed IS NULL), count(*) FILTER (feed = 'SB'),
                  count(*) FILTER (feed = 'OL')
           FROM (SELECT consumer_id, feed FROM transactions
                 UNION ALL SELECT consumer_id, NULL FROM registrations)
           WHERE consumer_id IS NOT NULL GROUP BY 1""",
    )
    sample = collect_rows(consistent_mart_sample(spark, folder))
    assert sample.keys() <= set(population)
    assert abs(len(sample) - len(population) / 10) <= 1 + 1.2 * math.sqrt(
        len(population)
    )


def test_sampling_depends_on_seed_and_not_on_partitioning(spark):
    def sample_ids(seed: int, num_partitions: int) -> set:
        ids_df = spark.range(20_000).repartition(num_partitions)
        return set(collect_rows(ids_df.filter(is_sampled(ids_df.id, 0.1, seed))))

    first_sample = sample_ids(1, 2)
    second_sample = sample_ids(2, 2)
    assert first_sample == sample_ids(1, 7)
    assert (
        1800 < len(first_sample) < 2200
        and 140 < len(first_sample & second_sample) < 260
    )
