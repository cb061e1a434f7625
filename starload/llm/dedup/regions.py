"""Distributed metric-space similarity join. Spark splits regions until each fits in a task.

A large region is partitioned into chunks, each with a copy of the pivot candidates, so no task loads all of it.
If pivots don't shrink a region, its sets are all similar or all unrelated. It is then compared in *tiles* (pairs
of chunks), skipping tiles whose sets are all already connected through the pivot. A cluster of near-duplicates
thus costs a few comparisons per set; only a set that matches no candidate is compared with all the others.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starload.functions.frames import union_by_name
from starload.llm.arrays import change_mask
from starload.llm.dedup.voronoi import (
    SHRINKAGE,
    Links,
    ShingleSets,
    brute_force_join,
    join_region,
    split,
)
from starload.llm.frames import columns_to_numpy, rebatch_by_key
from starload.operators.joins import salted_join
from starload.storage.scratch import materialize, materialize_with_metrics

_LINKS_SCHEMA = "a bigint, b bigint, similarity double"
_ASSIGNED_SCHEMA = "node bigint, size bigint, shared binary, region bigint, members bigint, part bigint, pivot bigint"
_SET_COLUMNS = ["node", "size", "shared"]
# Fixed cost per set, on top of its shingle count. It caps the sets per task, as comparisons grow quadratically.
_SET_WEIGHT = 250
# More pivot candidates connect a larger share of a big cluster.
_CANDIDATES = 64


def find_links(
    sets: DataFrame, threshold: Fraction, task_shingles: int, every_pair: bool
) -> DataFrame:
    """Return the links (``a``, ``b``) within each ``region`` of ``sets``, possibly with duplicates.

    With ``every_pair``, return all similar pairs and their ``similarity``. Otherwise return edges that
    produce the same connected components, about one per set per task.
    """
    link_dfs = []
    root_columns = [
        "bigint(NULL) AS pivot",
        "region AS parent",
        "bigint(NULL) AS parent_members",
    ]
    sets = sets.selectExpr("region", *_SET_COLUMNS, *root_columns)
    for depth in count():
        sets, plan_counts = _plan_regions(materialize(sets), task_shingles)
        if plan_counts["task"] or not link_dfs:
            link_dfs.append(
                _join_in_tasks(sets.filter("plan = 'task'"), threshold, every_pair)
            )
        if plan_counts["tiles"]:
            link_dfs.append(
                _join_in_tiles(sets.filter("plan = 'tiles'"), threshold, every_pair)
            )
        if not plan_counts["split"]:
            return union_by_name(link_dfs)
        sets = _split_regions(
            sets.filter("plan = 'split'"), threshold, every_pair, depth
        )


def _plan_regions(
    sets: DataFrame, task_shingles: int
) -> tuple[DataFrame, dict[str, int]]:
    """Add each region's ``plan``, ``members`` and chunk counts. Also return the number of sets per plan."""
    weight = (length("shared") / 8 + _SET_WEIGHT).cast("bigint")

    def count_chunks(condition: Column) -> Column:
        required_chunks = ceil(F.sum(when(condition, weight)) / task_shingles)
        return least(required_chunks, count_if(condition))

    regions = sets.groupBy("region").agg(
        F.count("*").alias("members"),
        count_chunks(lit(True)).alias("chunks"),
        count_chunks(col("pivot").isNull()).alias("open_chunks"),
        count_chunks(col("pivot").isNotNull()).alias("core_chunks"),
        F.max("parent").alias("family"),
        F.pow(F.max("parent_members"), 2).alias("earlier_pairs"),
    )
    pair_count = F.sum(F.pow("members", 2)).over(Window.partitionBy("family"))
    plan = (
        when(col("chunks") == 1, "task")
        .when(
            (col("open_chunks") == 0) | (pair_count > SHRINKAGE * col("earlier_pairs")),
            "tiles",
        )
        .otherwise("split")
    )
    planned = salted_join(
        sets, regions.filter("members > 1").withColumn("plan", plan), ["region"]
    )
    metrics = {
        name: count_if(col("plan") == name) for name in ("task", "tiles", "split")
    }
    return materialize_with_metrics(planned, **metrics)


def _split_regions(
    sets: DataFrame, threshold: Fraction, every_pair: bool, depth: int
) -> DataFrame:
    """Assign each set to all of its subregions, with the ``pivot`` if it is in that subregion's core."""
    sample_hash = xxhash64(lit(depth), "node")
    candidates = (
        sets.groupBy(
            "region", "chunks", pmod(sample_hash, lit(_CANDIDATES)).alias("slot")
        )
        .agg(min_by(struct(*_SET_COLUMNS), sample_hash).alias("set"))
        .selectExpr(
            "region", "explode(sequence(0L, chunks - 1)) AS chunk", "slot", "set.*"
        )
    )
    chunked = sets.select(
        "region",
        pmod(F.hash("node"), "chunks").alias("chunk"),
        "members",
        *_SET_COLUMNS,
    )

    def assign_subregions(chunk: pa.Table, sample: pa.Table) -> pa.Table:
        pivots, is_member, is_core = split(
            *map(ShingleSets.from_table, (chunk, sample.sort_by("slot"))), threshold
        )
        row_idx, part_idx = np.nonzero(is_member)
        pivot = pa.array(
            np.r_[pivots, 0][part_idx], mask=~is_core[row_idx, part_idx] | every_pair
        )
        rows = chunk.select([*_SET_COLUMNS, "region", "members"]).take(row_idx)
        return rows.append_column("part", pa.array(part_idx)).append_column(
            "pivot", pivot
        )

    cogrouped = chunked.groupBy("region", "chunk").cogroup(
        materialize(candidates).groupBy("region", "chunk")
    )
    return cogrouped.applyInArrow(assign_subregions, _ASSIGNED_SCHEMA).selectExpr(
        "xxhash64(region, part) AS region",
        *_SET_COLUMNS,
        "pivot",
        "region AS parent",
        "members AS parent_members",
    )


def _join_in_tasks(sets: DataFrame, threshold: Fraction, every_pair: bool) -> DataFrame:
    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, ["region"]):
            batch_sets = ShingleSets.from_table(rows)
            for start, end in pairwise(
                [
                    *np.flatnonzero(change_mask(*columns_to_numpy(rows, "region"))),
                    len(rows),
                ]
            ):
                region = batch_sets.take(np.arange(start, end))
                yield from _to_link_batches(
                    region.node, join_region(region, threshold, every_pair), every_pair
                )

    by_region = (
        sets.select("region", *_SET_COLUMNS)
        .repartition("region")
        .sortWithinPartitions("region")
    )
    return by_region.mapInArrow(join_partition, _LINKS_SCHEMA)


def _join_in_tiles(sets: DataFrame, threshold: Fraction, every_pair: bool) -> DataFrame:
    """Join each open (non-core) chunk with itself and all later chunks. Core chunks are numbered last."""
    chunk_expr = "IF(pivot IS NULL, pmod(hash(node), open_chunks), open_chunks + pmod(hash(node), core_chunks))"
    partners_expr = "sequence(0L, open_chunks + IF(pivot IS NULL, core_chunks, 0) - 1)"
    replicated = sets.filter("open_chunks > 0").selectExpr(
        "region",
        f"{chunk_expr} AS chunk",
        f"explode({partners_expr}) AS partner",
        *_SET_COLUMNS,
    )

    def join_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        tile_sets, (chunk, partner) = ShingleSets.from_table(tile), columns_to_numpy(
            tile, "chunk", "partner"
        )
        sides = tile_sets.take(np.flatnonzero(chunk <= partner)), tile_sets.take(
            np.flatnonzero(chunk >= partner)
        )
        yield from _to_link_batches(
            tile_sets.node, brute_force_join(*sides, threshold), every_pair
        )

    tiles = replicated.groupBy(
        "region", least("chunk", "partner"), greatest("chunk", "partner")
    )
    pivot_links = sets.filter("pivot <> node").selectExpr("pivot AS a", "node AS b")
    return union_by_name([tiles.applyInArrow(join_tile, _LINKS_SCHEMA), pivot_links])


def _to_link_batches(
    nodes: np.ndarray, link_batches: Iterable[Links], every_pair: bool
) -> Iterator[pa.RecordBatch]:
    for links in (
        link_batches if every_pair else [_star_links(np.sort(nodes), link_batches)]
    ):
        yield pa.record_batch(list(links), Links._fields)


def _star_links(nodes: np.ndarray, link_batches: Iterable[Links]) -> Links:
    """Link each node to the smallest node in its connected component, using union-find."""
    root = np.arange(len(nodes))
    for links in link_batches:
        a = np.searchsorted(nodes, links.a)
        b = np.searchsorted(nodes, links.b)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    return Links.of_connected(nodes[root], nodes)
