"""Graph algorithms that take a logarithmic number of iterations, each materialized to scratch storage.

They run to convergence regardless of graph depth and handle cycles safely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from starload.jvm import is_broadcastable
from starload.operators.joins import salted_join
from starload.storage.scratch import materialize, materialize_with_metrics

_JUMPS_PER_PASS = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` (its smallest node) and its ``size`` for each node of a two-column edge list.

    Each iteration contracts every node into its first neighbour in a new pseudo-random order, which
    shrinks any graph, including long chains, by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Nodes with only self-loops are excluded.
    """
    contractions = []
    edges, num_edges = _distinct_edges(input_edges)
    while num_edges or not contractions:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges, representatives.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        edges, num_edges = _distinct_edges(edges.select("new_a", "new_b"))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = salted_join(
            contraction, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(labels, components, ["leader"]).drop("leader")


def _distinct_edges(input_edges: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated edges as ``a`` < ``b``, excluding self-loops, along with their count."""
    edges = (
        input_edges.toDF("x", "y")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )
    edges, metrics = materialize_with_metrics(edges.distinct())
    return edges, metrics["rows"]


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours.

    This alone would only halve a star graph. The first iteration therefore orders by node ID, since edges
    often point to a component's smallest node, and odd iterations map each leaf node to its only neighbour.
    """
    rank_expr = f"xxhash64({seed}, {{}})".format if seed else str
    candidate_expr = f"IF({rank_expr('a')} < {rank_expr('b')}, a, b) AS offer"
    candidates = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", candidate_expr
    )
    representative_expr = f"IF(count(*) = 1 AND {seed % 2 == 1}, min(neighbour), min_by(offer, {rank_expr('offer')}))"
    return candidates.groupBy("node").agg(expr(representative_expr).alias("leader"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth``, given one row per ``node`` whose ``parent`` is another node or null.

    Both are null for nodes in a cycle or leading into one. Uses pointer jumping, so the depth
    covered grows geometrically with each iteration.
    """
    state = materialize(
        parents.select(
            "node",
            "parent",
            coalesce("parent", "node").alias("ancestor"),
            col("parent").isNotNull().cast("bigint").alias("steps"),
            col("parent").isNull().alias("rooted"),
        )
    )
    depth_bound = 1
    while True:
        unresolved = state.filter("NOT rooted")
        for jump in range(_JUMPS_PER_PASS):
            # A salted join samples its input first, which would recompute all previous jumps.
            unresolved = _jump_pointers(
                (
                    unresolved
                    if not jump or is_broadcastable(state)
                    else materialize(unresolved)
                ),
                state,
            )
        state, metrics = materialize_with_metrics(
            state.filter("rooted").union(unresolved),
            deepest=F.max(when(col("rooted"), col("steps"))),
        )
        depth_bound *= _JUMPS_PER_PASS + 1
        # All depths less than the bound are resolved. If the last level is empty, no deeper nodes exist.
        if metrics["deepest"] != depth_bound - 1:
            return state.selectExpr(
                "node",
                "parent",
                "IF(rooted, ancestor, NULL) AS root",
                "CAST(IF(rooted, steps, NULL) AS INT) AS depth",
            )


def _jump_pointers(unresolved: DataFrame, state: DataFrame) -> DataFrame:
    """Replace each node's ancestor pointer with that ancestor's own pointer."""
    pointers = state.selectExpr(
        "node AS ancestor", "struct(ancestor, steps, rooted) AS further"
    )
    return salted_join(unresolved, pointers, ["ancestor"]).selectExpr(
        "node",
        "parent",
        "further.ancestor",
        "steps + further.steps AS steps",
        "further.rooted",
    )


def build_ancestor_closure(parents: DataFrame) -> DataFrame:
    """Return all distinct (``node``, ``ancestor``) pairs, including self-pairs. Unknown parents end a path."""
    nodes = parents.select("node")
    edges = salted_join(parents, nodes.toDF("parent"), ["parent"], "left_semi")
    self_pairs = nodes.selectExpr("node", "node AS ancestor", "0 AS steps")
    closure = self_pairs.union(edges.select("node", "parent", lit(1)))
    depth_bound = 1
    while True:
        frontier = closure.filter(col("steps") == depth_bound).select(
            "node", col("ancestor").alias("via")
        )
        extended_paths = salted_join(
            frontier, closure.toDF("via", "ancestor", "steps"), ["via"]
        )
        closure, metrics = materialize_with_metrics(
            closure.union(
                extended_paths.select("node", "ancestor", col("steps") + depth_bound)
            )
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps")),
            longest=F.max("steps"),
        )
        depth_bound *= 2
        if metrics["longest"] != depth_bound:
            return closure.drop("steps")
