"""Exact metric-space similarity join of documents, using the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Group representatives that share a rare shingle, directly or transitively, into initial regions. No similar
   pair spans two regions. Pivots cannot replace this step because they do not separate unrelated texts.
3. Recursively partition each region into Voronoi regions around pivots, then run an exact join in each.

Texts are lowercased (A to Z only) and split on ASCII whitespace. A shingle set holds the distinct
sequences of ``shingle_words`` words, or the whole sequence if the text is shorter. Shingles are identified
by 64-bit fingerprints. A null text or one without words has an empty set and matches nothing.
"""

from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starload.llm.blocks import BLOCK_BYTES, POSITION_BITS, Block, Blocks
from starload.llm.dedup.regions import find_links
from starload.llm.dedup.shingles import shingle_sets
from starload.llm.frames import checkpoint
from starload.operators.graph import connected_components
from starload.operators.joins import salted_join
from starload.storage.scratch import materialize, scratch_scope

# Sort key for choosing a group's representative: by id with nulls last, then by corpus position.
_PRECEDENCE = "struct(doc_id IS NULL AS nameless, doc_id, node)"


class SimilarTexts(NamedTuple):
    """All similar pairs in a corpus, with identical shingle sets collapsed into equivalence classes."""

    members: DataFrame
    """Each ``doc_id`` and its ``class_id``: the smallest id with the same non-empty set, otherwise its own."""
    pairs: DataFrame
    """``class_id``, ``other_class_id`` and ``similarity``, one row per similar pair of distinct sets."""


class JaccardJoin(NamedTuple):
    """Similarity join configuration. Documents match if their similarity is at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5
    text: str = "text"
    doc_id: str = "doc_id"
    task_shingles: int = 500_000
    """Approximate number of shingles on each side of a task's comparison. Does not affect the result."""
    block_bytes: int = BLOCK_BYTES

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` and ``is_representative``.

        ``component_id`` is the smallest integer id in the document's connected component, including its
        own. It is null only if all those ids are null. Each group has exactly one representative row,
        even when ids are null or duplicated.
        """
        blocks = Blocks.stored(docs, self.text, self.block_bytes)
        with scratch_scope(docs.sparkSession):
            members, links = self._join(blocks, every_pair=False)
            components = connected_components(links.select("a", "b")).selectExpr(
                "node AS class", "component"
            )
            joined = salted_join(members, materialize(components), ["class"], "left")
            grouped = materialize(
                joined.withColumn("component", coalesce("component", "class"))
            )
            representatives = grouped.groupBy("component").agg(
                expr(f"min({_PRECEDENCE}) AS first")
            )
            assignments = checkpoint(
                salted_join(grouped, representatives, ["component"]).selectExpr(
                    f"shiftright(node, {POSITION_BITS}) AS block",
                    "node",
                    "size",
                    "first.doc_id AS component_id",
                    "first.node = node AS is_first",
                )
            )

        def get_sorted_columns(_: Block, rows: pa.Table) -> list:
            return (
                rows.sort_by("node")
                .select(["size", "component_id", "is_first"])
                .columns
            )

        return blocks.annotate(
            get_sorted_columns,
            "n_shingles bigint, component_id bigint, is_representative boolean",
            assignments,
        )

    def pairs(self, docs: DataFrame) -> SimilarTexts:
        """Return all similar pairs of distinct sets. Unlike ``groups``, this is quadratic in cluster size."""
        with scratch_scope(docs.sparkSession):
            members, links = self._join(
                Blocks.stored(docs, self.text, self.block_bytes), every_pair=True
            )
            links = links.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
            ).distinct()
            for endpoint in ("a", "b"):
                ids = members.selectExpr(
                    f"node AS {endpoint}", f"doc_id AS {endpoint}_id"
                )
                links = salted_join(materialize(links), ids, [endpoint])
            pairs = links.selectExpr(
                "IF(a_id > b_id, b_id, a_id) AS class_id",
                "IF(a_id > b_id, a_id, b_id) AS other_class_id",
                "similarity",
            )
            return SimilarTexts(
                checkpoint(members.select("doc_id", "class_id")), checkpoint(pairs)
            )

    def _join(self, blocks: Blocks, every_pair: bool) -> tuple[DataFrame, DataFrame]:
        """Return each document with its set's representative node (``class``), and the links between those nodes."""
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        shards = blocks.shards(self.block_bytes)
        sets = materialize(
            shingle_sets(blocks, self.shingle_words, threshold, self.doc_id, shards)
        )
        classes = (
            sets.filter("size > 0")
            .groupBy("digest")
            .agg(expr(f"min({_PRECEDENCE}) AS first"))
        )
        members = materialize(
            salted_join(
                sets.drop("prefix", "shared"), classes, ["digest"], "left"
            ).selectExpr(
                "node",
                "doc_id",
                "size",
                "coalesce(first.node, node) AS class",
                "coalesce(first.doc_id, doc_id) AS class_id",
            )
        )
        representatives = members.filter("node = class").select("node")
        candidates = sets.filter("size(prefix) > 0")
        regions = _initial_regions(
            candidates.drop("shared").join(representatives, "node"), threshold
        )
        sets_with_region = candidates.select("node", "size", "shared").join(
            regions, "node"
        )
        return members, find_links(
            sets_with_region, threshold, self.task_shingles, every_pair
        )


def _initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each ``node`` that may have a match, using prefix filtering.

    The smaller set of a similar pair has the common shingle within an even shorter prefix (Xiao et al.,
    2008). Sets with a shingle in that prefix are its *hosts*. Each set gets an edge to only one host per shingle.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_host = (
        f"(size - unique - place) * {numerator + denominator} >= size * {2 * numerator}"
    )
    exploded = sets.selectExpr(
        "node", "size", "unique", "posexplode(prefix) AS (place, shingle)"
    )
    prefixes = materialize(
        exploded.selectExpr("shingle", "node", "size", f"{is_host} AS is_host")
    )
    hosts = (
        prefixes.filter("is_host")
        .groupBy("shingle")
        .agg(
            F.min("node").alias("host"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    edges = salted_join(prefixes, hosts, ["shingle"]).filter(
        f"size >= smallest AND size * {numerator} <= largest * {denominator}"
    )
    return connected_components(edges.select("node", "host")).selectExpr(
        "node", "component AS region"
    )
