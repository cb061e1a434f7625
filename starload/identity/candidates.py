"""Blocking for record linkage: generate candidate pairs without enumerating all pairs that share a frequent value."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    dense_rank,
    explode,
    isnotnull,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from starload.identity.links import namesakes
from starload.operators.joins import salted_join
from starload.storage.scratch import materialize

MAX_REPRESENTATIVES = 5
"""Maximum number of accounts per block that every member is compared with, in addition to similar-name matches."""

_CONTACT_FIELDS = ("email", "phone", "postal_code")
_BLOCKING_FIELDS = ("name", *_CONTACT_FIELDS)
# Email and phone are blocking keys on their own. Compound keys stay selective even when a value is frequent.
_COMPOUND_KEYS = [
    key for size in (2, 3, 4) for key in combinations(_BLOCKING_FIELDS, size)
]
_BLOCKING_KEYS = [("email",), ("phone",), *_COMPOUND_KEYS]


def candidate_pairs(edits: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b`` of similar-name accounts, and of each account with its block representatives.

    Similar-name accounts share an email, phone or postal code and have names within edit distance 2. All are
    paired, however frequent the shared value. Accounts in a block share an email, a phone or any two fields.
    """
    key_hashes = (
        when(least(*map(isnotnull, key), lit(True)), xxhash64(lit(key_index), *key))
        for key_index, key in enumerate(_BLOCKING_KEYS)
    )
    account_keys = edits.select("consumer_id", explode(array(*key_hashes)).alias("key"))
    block_pairs = _pair_with_representatives(account_keys.dropna())

    contacts = edits.unpivot(
        ["consumer_id", "name"], list(_CONTACT_FIELDS), "field", "value"
    ).dropna()
    names = contacts.selectExpr(
        "consumer_id", "concat(field, ':', value) AS block", "name AS text"
    )
    similar_name_pairs = namesakes(names.distinct()).select("consumer_a", "consumer_b")
    pairs = block_pairs.union(similar_name_pairs).filter("a <> b")
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _pair_with_representatives(account_keys: DataFrame) -> DataFrame:
    """Pair each account ``b`` with every representative ``a`` of each blocking ``key`` it shares.

    Most keys belong to a single account and are dropped after one shuffle. Keeping one account beyond the
    representatives detects oversized blocks, and only those are joined back to find their remaining members.
    """
    block_window = Window.partitionBy("key")
    ranked = account_keys.withColumn(
        "place", dense_rank().over(block_window.orderBy("consumer_id"))
    )
    blocks = materialize(
        ranked.filter(col("place") <= MAX_REPRESENTATIVES + 1)
        .withColumn("last_place", F.max("place").over(block_window))
        .filter("last_place > 1")
        .groupBy("key")
        .agg(sort_array(collect_set("consumer_id")).alias("holders"))
    )
    is_oversized = F.size("holders") > MAX_REPRESENTATIVES
    representatives = blocks.withColumn(
        "a", explode(F.slice("holders", 1, MAX_REPRESENTATIVES))
    )
    small_block_pairs = representatives.filter(~is_oversized).select(
        "a", explode("holders").alias("b")
    )
    oversized_blocks = materialize(
        representatives.filter(is_oversized).select("a", "key")
    )
    return small_block_pairs.union(
        salted_join(account_keys.toDF("b", "key"), oversized_blocks, ["key"]).select(
            "a", "b"
        )
    )
