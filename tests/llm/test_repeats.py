"""Test byte-level and word-window deduplication against brute-force window counting."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from starload.llm import reports
from starload.llm.dedup import count_min, suffix_seeds
from starload.llm.dedup.substrings import remove_repeated_windows
from starload.llm.dedup.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    table,
    remove_duplicate_windows,
    without_repeated_bytes,
)
from tests.support import assert_rows, data_dir


def overlapping_texts(seed: int, fragment_bytes: int) -> list[str | None]:
    """Generate texts by concatenating overlapping fragments of one passage, many about ``fragment_bytes`` long."""
    rng = random.Random(seed)
    passage = random_text(rng, fragment_bytes + 10).replace("e", "é")

    def sample_fragment() -> str:
        start = rng.randrange(len(passage))
        return passage[
            start : start
            + rng.randint(fragment_bytes * 3 // 4, fragment_bytes * 3 // 2 + 1)
        ]

    concatenated = [
        "".join(
            sample_fragment() + random_text(rng, rng.randrange(3)) for _ in range(3)
        )
        for _ in range(25)
    ]
    periodic = [
        (random_text(rng, 9)[:n] * 400)[: fragment_bytes + n - 1 + n % 2]
        for n in range(1, 45)
    ]
    long_text = random_text(rng, 12_000)
    return [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *periodic,
        long_text,
        apply_random_edits(rng, long_text, 150),
        concatenated[0],
    ]


def assert_bytes_removed(docs, texts, min_bytes: int, **options) -> None:
    actual = (
        remove_repeated_bytes(docs, min_bytes, **options).orderBy("doc_id").collect()
    )
    expected = without_repeated_bytes(texts, min_bytes)
    assert any(spans for spans, _ in expected)
    for row, text, (spans, kept_bytes) in zip(actual, texts, expected, strict=True):
        assert (list(map(tuple, row.spans)), row.kept_bytes) == (spans, kept_bytes)
        assert (row.n_bytes, row.n_bytes - row.n_removed) == (
            len((text or "").encode()),
            len(kept_bytes),
        )


@pytest.mark.parametrize("min_bytes", [1, 7, 200, 301])
def test_remove_repeated_bytes_matches_brute_force(spark, min_bytes):
    texts = overlapping_texts(min_bytes, min_bytes)
    assert_bytes_removed(
        make_documents(spark, enumerate(texts)), texts, min_bytes, block_bytes=8_000
    )


def test_skew_handling_for_frequent_passage_preserves_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(suffix_seeds, "CROWD", 5)
    rng = random.Random(3)
    passage = random_text(rng, 45)
    texts = [
        random_text(rng, 8) + passage[rng.randrange(60) : -rng.randrange(1, 60)]
        for _ in range(300)
    ]
    assert_bytes_removed(
        make_documents(spark, enumerate(texts)), texts, 200, block_bytes=20_000
    )


def test_byte_removal_respects_document_and_character_boundaries(spark):
    rows = [
        (1, "abc"),
        (1, "def"),
        (None, "abcdef"),
        (None, "xé12345éy"),
        (4, "zĩ12345èw"),
        (5, None),
    ]
    docs = make_documents(spark, rows, partitions=1).withColumns(
        {"spans": lit(1), "rank": lit("kept")}
    )
    assert_rows(
        remove_repeated_bytes(docs, 5).select(
            "doc_id", "rank", "n_removed", "kept_text"
        ),
        [(1, "kept", 0, "abc"), (1, "kept", 0, "def"), (None, "kept", 0, "abcdef")]
        + [(None, "kept", 7, "xy"), (4, "kept", 7, "zw"), (5, "kept", 0, "")],
    )


@pytest.mark.parametrize("width", [1, 4, 50])
def test_remove_repeated_windows_matches_brute_force(spark, width):
    texts = overlapping_texts(width, 8 * width)
    rows = list(zip(random.Random(4).sample(range(-50, 500), len(texts)), texts))
    rows += [rows[12], (None, texts[13])] + [(None, "only without an id " * 20)] * 2
    docs = make_documents(spark, rows).withColumn("n_words", lit("stale"))
    actual = remove_repeated_windows(docs, width, block_bytes=8_000)
    assert_rows(actual.drop("text"), remove_duplicate_windows(rows, width))


def test_saturated_count_min_sketch_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(count_min, "_LINE_BITS", 1)
    rows = list(enumerate(overlapping_texts(5, 80)))
    actual = remove_repeated_windows(make_documents(spark, rows), 10)
    assert_rows(actual.drop("text"), remove_duplicate_windows(rows, 10))


def test_reports_cover_every_document(spark):
    folder = data_dir("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in table("documents")]
    expected_bytes, expected_windows = [], []
    for (doc_id, text), (spans, kept_bytes) in zip(
        rows, without_repeated_bytes([text for _, text in rows], 200)
    ):
        size = len(text.encode())
        expected_bytes.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    for *counts, kept_text in remove_duplicate_windows(rows, 50):
        expected_windows.append(
            (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        )
    assert_rows(reports.repeated_bytes(spark, folder), expected_bytes)
    assert_rows(reports.repeated_windows(spark, folder), expected_windows)
