"""Decontamination tests. The benchmark items and their leaks are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sort_array

from starload.functions.frames import create_local_df
from starload.llm import reports
from starload.llm.arrays import Ragged
from starload.llm.leakage.checks import Criteria, common_subsequence_length
from starload.llm.leakage.decontamination import find_leaks
from starload.llm.leakage.latent import LatentIndex, randomised_svd
from starload.llm.leakage.passages import (
    STRIDE,
    Passages,
    compute_idf,
    normalized_word_fingerprints,
    normalized_tfidf,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    table,
    sliding_windows,
)
from tests.support import assert_rows, data_dir

WORDS = st.lists(st.integers(0, 4), max_size=70)


def extract_terms(texts) -> np.ndarray:
    return Passages.of(
        normalized_word_fingerprints(
            Ragged.from_bytes([text.encode() for text in texts])
        )
    ).terms()


def dense_tfidf_vectors(
    terms: np.ndarray, idf: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Return each passage's normalized TF-IDF vector, restricted to the vocabulary."""
    matrix = np.zeros((len(terms), len(vocabulary)), np.float32)
    in_vocab = np.isin(terms, vocabulary)
    matrix[np.nonzero(in_vocab)[0], np.searchsorted(vocabulary, terms[in_vocab])] = (
        normalized_tfidf(terms, idf)[in_vocab]
    )
    return matrix


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, lengths = lengths, [0]
        for column, right_word in enumerate(right):
            lengths.append(
                prev_row[column] + 1
                if left_word == right_word
                else max(prev_row[column + 1], lengths[-1])
            )
    assert common_subsequence_length(left, right) == lengths[-1]


def test_latent_search_has_high_recall_against_exact_cosine_search(spark):
    items = [row["text"] for row in table("benchmark", "sf0.1")]
    texts = [row["text"] for row in table("documents")]
    rng = random.Random(1)
    paraphrases = (
        apply_random_edits(rng, item, len(item.split()) // 5) for item in items
    )
    texts += [f"{random_text(rng, rng.randrange(40))} {item}" for item in paraphrases]
    idf = compute_idf(make_documents(spark, enumerate(items + texts)))
    item_terms = extract_terms(items)
    queries = extract_terms(texts)
    vocabulary = np.unique(item_terms[item_terms > 0])
    latent_space = randomised_svd(
        make_documents(spark, enumerate(items)), vocabulary, idf, 192
    )

    matrix = dense_tfidf_vectors(item_terms, idf, vocabulary)
    optimal_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-192:].sum()
    assert np.square(latent_space.project(item_terms)).sum() > 0.95 * optimal_energy
    expected = set(
        zip(
            *np.nonzero(
                dense_tfidf_vectors(queries, idf, vocabulary) @ matrix.T
                >= Criteria().min_cosine
            )
        )
    )
    actual = {
        pair[:2]
        for pair in LatentIndex.of(latent_space, item_terms).search(
            queries, Criteria().min_cosine
        )
    }
    assert (
        len(expected) > 400
        and len(actual & expected) > 0.9 * len(expected)
        and len(actual) < 3 * len(expected)
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 5_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, part_bytes):
    rng = random.Random(2)
    questions = [
        random_text(rng, size) for size in [12, 40, 40, 40, 40, 600] + [30] * 9
    ]
    answers = [random_text(rng, 3) for _ in questions]
    items = [
        *zip(range(len(questions)), questions, answers),
        (1, questions[1], answers[1]),
    ]
    items += [
        (None, questions[0], None),
        (50, None, "x"),
        (51, "", None),
        (52, "?!", "x"),
    ]

    def edit_and_reorder(question: str) -> str:
        words = question.split()
        words[5::10] = random_text(rng, 4).split()
        return " ".join(words[20:] + words[:20])

    leaks = {
        f"“{questions[0].upper().replace(' ', ',  ')}”": [None, 0],
        apply_random_edits(rng, questions[1], 8): [1],
        f"{edit_and_reorder(questions[2])} {answers[2]}": [2],
        edit_and_reorder(questions[3]): [],
        " ".join(sorted(questions[4].split())[:25]): [],
        f"{questions[5]} {questions[6]} {questions[6]}": [5, 6],
        " ".join(questions[5].split()[300:325]): [5],
        " ".join(questions[5].split()[300:312]): [],
        answers[7]: [],
    }
    cases = [
        (f"{random_text(rng, 5_000)} {leak} {random_text(rng, 70)}", item_ids)
        for leak, item_ids in leaks.items()
    ]
    cases += [(questions[8], [8]), *((text, []) for text in EDGE_CASE_TEXTS)]
    docs = make_documents(
        spark, [(doc_id or None, text) for doc_id, (text, _) in enumerate(cases)]
    )
    benchmark = create_local_df(
        spark, items, "item_id int, text string, solution string"
    )
    result = find_leaks(
        docs.withColumn("leaks", lit(1)), benchmark, "solution", part_bytes=part_bytes
    )
    assert_rows(
        result.select("doc_id", "contaminated", sort_array("leaks.item_id")),
        [
            (doc_id or None, bool(item_ids), item_ids)
            for doc_id, (_, item_ids) in enumerate(cases)
        ],
    )


def test_detects_short_excerpts_at_every_offset_regardless_of_word_frequency(spark):
    rng = random.Random(3)
    items = [random_text(rng, 80).split() for _ in range(STRIDE + 1)]

    def make_rare_words(count: int) -> list[str]:
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    cases = []
    for size, offset, item_id in product(range(12, 17), range(STRIDE), range(STRIDE)):
        words = (
            make_rare_words(STRIDE + offset)
            + items[item_id][STRIDE + item_id :][:size]
            + make_rare_words(40)
        )
        cases.append((words, [(item_id, size)] if size >= 13 else []))
    shared = items[STRIDE][-13:]
    items.append(shared + make_rare_words(50))
    shared_leaks = [(STRIDE, 13), (STRIDE + 1, 13)]
    cases += [
        (make_rare_words(i % 50) + shared + make_rare_words(i % 3 * 20), shared_leaks)
        for i in range(600)
    ]
    # An excerpt must not match across a document boundary.
    cases += [
        (make_rare_words(30) + shared[:7], []),
        (shared[7:] + make_rare_words(30), []),
    ]

    docs = make_documents(spark, enumerate(" ".join(words) for words, _ in cases))
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id int, text string"
    )
    rows_by_id = {row.doc_id: row for row in find_leaks(docs, benchmark).collect()}
    mismatched_ids = [
        doc_id
        for doc_id, (_, expected_leaks) in enumerate(cases)
        if sorted((leak.item_id, leak.verbatim) for leak in rows_by_id[doc_id].leaks)
        != expected_leaks
    ]
    assert (
        not mismatched_ids
    ), f"{len(mismatched_ids)} of {len(cases)} documents have the wrong leaks"
    assert all(
        row.contaminated == bool(cases[doc_id][1]) for doc_id, row in rows_by_id.items()
    )


@pytest.mark.parametrize("size", [5, 40])
def test_minimum_excerpt_length_is_configurable(spark, size):
    rng = random.Random(4)
    item = [f"w{i}" for i in range(300)]
    excerpts = [item[:size], item[-size:], item[100 : 99 + size]]
    docs = make_documents(
        spark,
        enumerate(f"{random_text(rng, 59)} {' '.join(words)}" for words in excerpts),
    )
    benchmark = create_local_df(
        spark, [(1, " ".join(item))], "item_id int, text string"
    )
    result = find_leaks(docs, benchmark, criteria=Criteria(excerpt_words=size))
    assert_rows(
        result.select("doc_id", "leaks.verbatim"), [(0, [size]), (1, [size]), (2, [])]
    )


def test_leak_report_matches_brute_force_ngram_overlap(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        return set(
            sliding_windows(
                tuple(
                    normalized_word_fingerprints(
                        Ragged.from_bytes([text.encode()])
                    ).values.tolist()
                ),
                4,
            )
        )

    item_ngrams = [extract_ngrams(row["text"]) for row in table("benchmark", "sf0.01")]
    expected = []
    for row in table("documents", "sf0.01"):
        doc_ngrams = extract_ngrams(row["text"])
        expected.append(
            (
                row["doc_id"],
                any(
                    len(ngrams & doc_ngrams) > len(ngrams) / 2 for ngrams in item_ngrams
                ),
            )
        )
    assert sum(contaminated for _, contaminated in expected) > 10
    assert_rows(
        reports.benchmark_leaks(spark, data_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
