"""Candidate pair generation tests. All names and contact details are synthetic."""

from itertools import combinations

from starload.functions.frames import create_local_df
from starload.identity.candidates import MAX_REPRESENTATIVES, candidate_pairs
from starload.session import session_settings
from tests.support import assert_rows

FIELDS = ("name", "email", "phone", "postal_code")


def test_singleton_blocking_keys_are_not_checkpointed(spark, tmp_path, as_if_large):
    accounts_df = spark.range(5_000).selectExpr(
        "id AS consumer_id", *(f"'' || id AS {name}" for name in FIELDS)
    )
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert candidate_pairs(accounts_df).isEmpty()
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 100 * 5_000
    )


def test_pairs_members_with_representatives_for_every_block_size(spark, as_if_large):
    blocks = [
        range(100 * size, 101 * size) for size in range(1, MAX_REPRESENTATIVES + 4)
    ]
    rows = [
        (id_, None, str(len(ids)), None, postal_code)
        for ids in blocks
        for id_ in ids
        for postal_code in (None, "1")
    ]
    schema = ", ".join(["consumer_id bigint", *(f"{field} string" for field in FIELDS)])
    expected = [
        (a, b)
        for block in blocks
        for a, b in combinations(block, 2)
        if a in block[:MAX_REPRESENTATIVES]
    ]
    assert_rows(candidate_pairs(create_local_df(spark, rows, schema)), expected)
