"""Small synthetic test corpora and naive reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starload.functions.frames import create_local_df
from tests.support import data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "a",
    "It's 12 o'clock,  isn't   it?\n\n They'LL see ",
    "naïve  café   東京　\n😀😀 \u0085 x\x1c y\x00z",
    "before<|endoftext|>after <|endoftext|> <|endoftext|",
    "ha " * 400,
    "z" * 3000,
]


def table(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(
        partitions
    )


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def without_repeated_bytes(
    texts: Sequence[str | None], width: int
) -> list[tuple[list, bytes]]:
    """Remove repeated byte windows and return the removed spans and remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for content in contents for window in sliding_windows(content, width)
    )
    results = []
    for content in contents:
        mask = bytearray(len(content))
        for start, window in enumerate(sliding_windows(content, width)):
            if window_counts[window] > 1:
                mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_removed in zip(content, mask) if not is_removed
                ),
            )
        )
    return results


def remove_duplicate_windows(rows: Sequence[tuple], width: int) -> list[tuple]:
    """Return the ID, word count, removed word count and remaining text of each document."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, tuple(words_of(text)))
        for doc_id, text in rows
    ]
    min_rank: dict[tuple, float] = {}
    for rank, words in sorted(ranked):
        for window in sliding_windows(words, width):
            min_rank.setdefault(window, rank)
    results = []
    for (doc_id, _), (rank, words) in zip(rows, ranked):
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if min_rank[window] < rank
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), kept_text))
    return results


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = tuple(words_of((text or "").encode().lower().decode()))
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def brute_force_similar_pairs(
    sets: Sequence[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    overlapping = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in overlapping
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def label_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]
