"""Test the metric-space Jaccard join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starload.llm import reports
from starload.llm.arrays import Ragged
from starload.llm.dedup import voronoi
from starload.llm.dedup.jaccard import JaccardJoin
from starload.llm.dedup.voronoi import ShingleSets, join_region
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    label_components,
    make_documents,
    apply_random_edits,
    random_text,
    shingles_of,
    table,
)
from tests.support import assert_rows, data_dir


def near_duplicate_texts() -> list[str | None]:
    """Generate a dense cluster, a long chain, pairs on both sides of the threshold and texts with a shared footer."""
    rng = random.Random(6)
    original = random_text(rng, 120)
    chain_words = random_text(rng, 500).split()
    footer = random_text(rng, 40)
    cluster = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(70)]
    chain = [
        " ".join(chain_words[start : start + 60])
        for start in range(0, 440, 5)
        if start != 200
    ]
    words_by_prefix_size = {size: random_text(rng, 54).split() for size in (43, 44)}
    borderline = [
        " ".join(words[:end])
        for size, words in words_by_prefix_size.items()
        for end in (size, None)
    ]
    with_footer = [f"{random_text(rng, rng.randrange(12))} {footer}" for _ in range(30)]
    return [
        *EDGE_CASE_TEXTS,
        *cluster,
        *chain,
        *borderline,
        *with_footer,
        original.upper(),
        "A",
        "É",
        "é",
        "ha " * 9,
    ]


def build_sets(sets: list[frozenset]) -> ShingleSets:
    shared = Ragged.from_bytes(
        [np.array(sorted(shingles), np.uint64).tobytes() for shingles in sets],
        np.uint64,
    )
    return ShingleSets(np.arange(len(sets)), shared.lengths, shared)


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.sampled_from([Fraction(3, 10), Fraction(4, 5), Fraction(1)]),
)
def test_boundary_windows_preserve_cross_region_pairs(seed, threshold):
    rng = random.Random(seed)
    starts = [rng.randrange(rng.choice([10, 300])) for _ in range(rng.randint(1, 150))]
    sets = [frozenset(range(start, start + rng.randint(15, 25))) for start in starts]
    expected = brute_force_similar_pairs(sets, threshold)

    def find_pairs(all_pairs: bool) -> set:
        edge_batches = join_region(build_sets(sets), threshold, all_pairs)
        return {
            tuple(sorted(pair))
            for edges in edge_batches
            for pair in zip(edges.a.tolist(), edges.b.tolist())
        }

    assert find_pairs(all_pairs=True) == expected.keys()
    assert label_components(len(sets), find_pairs(all_pairs=False)) == label_components(
        len(sets), expected
    )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    original_compare = voronoi.compare
    comparisons = []

    def compare_spy(left: ShingleSets, right: ShingleSets, threshold: Fraction):
        comparisons.append(len(left.node) * len(right.node))
        return original_compare(left, right, threshold)

    monkeypatch.setattr(voronoi, "compare", compare_spy)
    dense_cluster = build_sets(
        [frozenset([*range(100), 1000 + i]) for i in range(1000)]
    )
    assert (
        sum(
            len(edges.a)
            for edges in join_region(dense_cluster, Fraction(4, 5), every_pair=False)
        )
        == 999
    )
    assert sum(comparisons) < 3000

    # Most pairs fall below the threshold, but every set matches the few unedited ones.
    edits = [range(1000 + 20 * i, 1020 + 20 * i) if i % 4 else () for i in range(1000)]
    sparse_cluster = build_sets(
        [frozenset([*range(100), *extra_shingles]) for extra_shingles in edits]
    )
    assert (
        sum(
            len(edges.a)
            for edges in join_region(sparse_cluster, Fraction(4, 5), every_pair=False)
        )
        == 999
    )
    assert sum(comparisons) < 20_000


@pytest.mark.parametrize("task_shingles", [500_000, 4_000])
def test_groups_match_brute_force(spark, task_shingles):
    texts = near_duplicate_texts()
    sets = list(map(shingles_of, texts))
    roots = label_components(len(sets), brute_force_similar_pairs(sets, Fraction(4, 5)))
    join = JaccardJoin(task_shingles=task_shingles, block_bytes=20_000)
    assert_rows(
        join.groups(make_documents(spark, enumerate(texts))).drop("text"),
        [
            (doc_id, len(sets[doc_id]), root, root == doc_id)
            for doc_id, root in enumerate(roots)
        ],
    )


def test_pairs_and_members_cover_all_similar_pairs(spark):
    texts = near_duplicate_texts()
    sets = [shingles_of(text, 3) for text in texts]
    class_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    similarities = brute_force_similar_pairs(sets, Fraction(7, 10))
    members, pairs = JaccardJoin(0.7, 3, task_shingles=15_000).pairs(
        make_documents(spark, enumerate(texts))
    )
    assert_rows(members, enumerate(class_ids))
    assert_rows(
        pairs,
        [
            (*pair, value)
            for pair, value in similarities.items()
            if set(pair) <= set(class_ids)
        ],
    )


def test_each_group_has_one_representative_with_null_and_duplicate_ids(spark):
    rows = [(7, "one two"), (9, None)] * 2 + [
        (None, "ONE  two"),
        (None, "alone"),
        (7, "x"),
    ]
    docs = make_documents(spark, rows).withColumns(
        {"node": lit("kept"), "component_id": lit("stale")}
    )
    assert_rows(
        JaccardJoin()
        .groups(docs)
        .filter("node = 'kept'")
        .drop("text", "node", "n_shingles"),
        [(7, 7, True), (9, 9, True)] * 2
        + [(7, 7, False), (None, 7, False), (None, None, True)],
    )


def test_near_duplicate_report_covers_every_document(spark):
    ids, sets = zip(
        *sorted((row["doc_id"], shingles_of(row["text"])) for row in table("documents"))
    )
    roots = label_components(len(sets), brute_force_similar_pairs(sets, Fraction(4, 5)))
    expected = zip(ids, map(len, sets), (ids[root] for root in roots))
    assert_rows(reports.near_duplicate_groups(spark, data_dir("sf0.001")), expected)
