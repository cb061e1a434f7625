"""Exact item co-occurrence counts for baskets of any size.

Pairs from short baskets are generated locally and pre-aggregated before the shuffle. Long baskets
use two optimizations: candidate pruning and tiling.

A pair that occurs in at least ``m`` baskets must occur in one outside the ``m - 1`` longest of either
item. An item's ``m - 1`` longest baskets can therefore skip candidate generation and only be checked
against candidates found elsewhere, so an outlier basket costs linear work. The remaining work for long
baskets is split into tiles of bounded size and distributed across the cluster.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from starload.operators.joins import salted_join
from starload.operators.latest import top_n_per_key
from starload.session import get_shuffle_partitions
from starload.storage.scratch import materialize, materialize_with_metrics

LONG_BASKET = 256


class PairCounts(NamedTuple):
    """Item ``pairs`` with ``item_a`` < ``item_b``, and the total number of ``baskets``.

    Each pair has counts of the baskets containing both items (``together``) and each (``with_a``, ``with_b``).
    """

    pairs: DataFrame
    baskets: int


def frequent_pairs(rows: DataFrame, min_support: int) -> PairCounts:
    """Count frequent pairs in rows of non-null ``basket`` and ``item``, ignoring duplicates within a basket."""
    basket_sizes, metrics = materialize_with_metrics(
        rows.groupBy("basket").count(), longest=F.max("count")
    )
    if (metrics["longest"] or 0) <= LONG_BASKET:
        counts = _count(_generate_short_basket_pairs(rows))
    else:
        long_baskets = basket_sizes.filter(col("count") > LONG_BASKET)
        long_basket_items = materialize(
            salted_join(rows, long_baskets, ["basket"]).distinct()
        )
        pruned_items = top_n_per_key(
            long_basket_items, ["item"], [desc("count"), "basket"], min_support - 1
        )
        candidate_items = long_basket_items.join(
            pruned_items, ["basket", "item"], "left_anti"
        ).select("basket", "item")
        short_pairs = _generate_short_basket_pairs(
            salted_join(rows, long_baskets, ["basket"], "left_anti")
        )
        candidate_pairs = materialize(
            _count(
                short_pairs.union(
                    _generate_long_basket_pairs(materialize(candidate_items))
                )
            )
        )
        counts = _count(
            candidate_pairs.union(
                _match_candidate_pairs(candidate_pairs, pruned_items, long_basket_items)
            )
        )

    # Each item is also paired with itself, which gives the number of baskets containing it.
    frequent = materialize(counts.filter(col("together") >= min_support))
    item_support = frequent.filter("item_a = item_b").select("item_a", "together")
    pairs = (
        frequent.filter("item_a < item_b")
        .join(item_support.toDF("item_a", "with_a"), "item_a")
        .join(item_support.toDF("item_b", "with_b"), "item_b")
    )
    return PairCounts(
        pairs.select("item_a", "item_b", "together", "with_a", "with_b"),
        metrics["rows"],
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("together").alias("together"))


def _generate_short_basket_pairs(rows: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to have at most ``LONG_BASKET`` rows."""
    baskets = rows.groupBy("basket").agg(sort_array(collect_set("item")).alias("items"))
    exploded = baskets.select("items", posexplode("items").alias("place", "item_a"))
    remaining_items = F.slice("items", col("place") + 1, size("items"))
    return exploded.select(
        "item_a", explode(remaining_items).alias("item_b"), lit(1).alias("together")
    )


def _generate_long_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate item pairs for long baskets by hashing items into buckets, with one tile per bucket pair."""
    bucket_counts = items.groupBy("basket").agg(
        ceil(count("*") / LONG_BASKET).alias("strips")
    )
    buckets = (
        salted_join(items, bucket_counts, ["basket"])
        .groupBy(
            "basket", "strips", pmod(xxhash64("item"), col("strips")).alias("strip")
        )
        .agg(collect_list("item").alias("items"))
    )
    other_buckets = buckets.selectExpr(
        "basket", "strip AS other", "items AS other_items"
    )
    return (
        buckets.withColumn("other", explode(sequence("strip", col("strips") - 1)))
        .join(other_buckets, ["basket", "other"])
        .repartition(
            get_shuffle_partitions(items.sparkSession), "basket", "strip", "other"
        )
        .withColumn("x", explode("items"))
        .withColumn("y", explode("other_items"))
        .filter("strip < other OR x <= y")
        .selectExpr(
            "least(x, y) AS item_a", "greatest(x, y) AS item_b", "1 AS together"
        )
    )


def _match_candidate_pairs(
    candidate_pairs: DataFrame, pruned_items: DataFrame, long_basket_items: DataFrame
) -> DataFrame:
    """Return one row for each occurrence of a candidate pair that was skipped by pruning."""
    pruned_baskets = pruned_items.groupBy("item").agg(collect_list("basket"))
    basket_items = long_basket_items.select("basket", "item")
    baskets_to_check = array_union(coalesce("of_a", array()), coalesce("of_b", array()))
    return (
        candidate_pairs.join(pruned_baskets.toDF("item_a", "of_a"), "item_a", "left")
        .join(pruned_baskets.toDF("item_b", "of_b"), "item_b", "left")
        .select("item_a", "item_b", explode(baskets_to_check).alias("basket"))
        .join(basket_items.toDF("basket", "item_a"), ["basket", "item_a"], "left_semi")
        .join(basket_items.toDF("basket", "item_b"), ["basket", "item_b"], "left_semi")
        .selectExpr("item_a", "item_b", "1 AS together")
    )
