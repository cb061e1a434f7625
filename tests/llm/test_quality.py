"""Test text statistics against reference counts and evaluate both quality models on held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starload.functions.frames import create_local_df
from starload.llm import reports
from starload.llm.labels import is_held_out, join_labels, clean_labels
from starload.llm.quality.discriminant import fit_discriminant
from starload.llm.quality.rules import apply_rules, fit_rules
from starload.llm.quality.statistics import feature_vector, with_statistics
from starload.llm.quality.trees import BoostingParams, fit_forest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    sliding_windows,
    words_of,
)
from tests.support import assert_rows, data_dir

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    words = tuple(words_of(text))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    window_counts = Counter(sliding_windows(words, 8))
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, 8))
        if window_counts[window] > 1
    ]
    repeated_indices = {start + offset for start in starts for offset in range(8)}
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def make_labels(spark, rows):
    return clean_labels(
        create_local_df(spark, rows, "doc_id bigint, quality int"), "quality"
    )


def test_statistics_match_reference_counts(spark):
    eight_gram = random_text(random.Random(1), 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\r\na\n\na <b>",
        eight_gram,
        eight_gram,
        f"{eight_gram} x {eight_gram}\n" * 20_000,
    ]
    doc_stats = with_statistics(
        make_documents(spark, enumerate(texts), 1).withColumn("statistics", lit(0))
    )
    actual = doc_stats.select("doc_id", *(f"statistics.{name}" for name in BASE_COUNTS))
    assert_rows(
        actual,
        [(doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_clean_labels_drops_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (None, 1), (4, 7)]
    assert_rows(make_labels(spark, rows), [(1, 1), (3, 0)])


def test_label_sample_has_requested_size_regardless_of_partitioning(spark):
    labels = spark.range(5_000).selectExpr("id AS doc_id", "1 AS label")
    sample, repartitioned_sample = (
        join_labels(labels.drop("label"), labels.repartition(n), 30) for n in (1, 7)
    )
    assert sample.count() == 30
    assert_rows(sample, repartitioned_sample.collect())


def test_scores_match_two_class_gaussian_posterior(spark):
    folder = data_dir("sf0.01")
    doc_stats = (
        with_statistics(reports.read_table(spark, folder, "documents"))
        .drop("text")
        .checkpoint()
    )
    model = fit_discriminant(
        doc_stats, clean_labels(reports.read_table(spark, folder, "labels"), "quality")
    )
    rows = model.score(doc_stats).select("doc_id", feature_vector(), "score").collect()
    ids, features, scores = map(np.array, zip(*rows))
    labels_by_id = {row["doc_id"]: row["quality"] for row in table("labels", "sf0.01")}

    log_densities = []
    for label, gaussian in enumerate(model):
        class_features = features[[labels_by_id.get(doc_id) == label for doc_id in ids]]
        assert gaussian.mean == pytest.approx(class_features.mean(axis=0))
        precision = gaussian.whitening.T @ gaussian.whitening
        centred = features - gaussian.mean
        distances = np.einsum("ni,ij,nj->n", centred, precision, centred)
        log_densities.append(
            np.log(len(class_features) + 1)
            + (np.linalg.slogdet(precision)[1] - distances) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), abs=1e-9
    )


def test_both_models_are_accurate_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    held_out = reports.read_table(spark, folder, "labels").filter(
        is_held_out(*reports.QUALITY_FOLD)
    )
    scores = reports.quality_scores(spark, folder).join(held_out, "doc_id").collect()
    verdicts = (
        reports.quality_verdicts(spark, folder).join(held_out, "doc_id").collect()
    )
    assert all(row.held_out and row.predicted == (row.score >= 0.5) for row in scores)
    assert np.mean([row.predicted == row.quality for row in scores]) > 0.97
    assert (
        np.mean([row.kept == row.quality for row in verdicts if not row.base_failed])
        > 0.98
    )


def test_verdicts_include_counts_and_base_rule_results(spark):
    expected = []
    for row in table("documents"):
        n_words, *_, n_repeat_words = counts = compute_base_counts(row["text"])
        expected.append(
            (
                row["doc_id"],
                *counts,
                n_words < 20 or 100 * n_repeat_words > 30 * n_words,
            )
        )
    verdicts = reports.quality_verdicts(spark, data_dir("sf0.001"))
    assert_rows(
        verdicts.filter("NOT (kept AND base_failed)").drop("kept", "rule_score"),
        expected,
    )


@pytest.mark.parametrize(("rows", "share"), [([], 0.5), ([(3, 1), (4, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, rows, share):
    doc_stats = with_statistics(
        make_documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x")])
    )
    doc_stats = doc_stats.withColumns(
        {"score": lit("stale"), "label": lit("unrelated")}
    )
    scored = fit_discriminant(doc_stats, make_labels(spark, rows)).score(doc_stats)
    assert [row.score for row in scored.collect()] == pytest.approx(
        [share] * (len(EDGE_CASE_TEXTS) + 1)
    )
    verdicts = apply_rules(
        doc_stats, fit_rules(doc_stats, make_labels(spark, rows))
    ).collect()
    assert all(
        row.rule_score >= 0.5 and row.base_failed and not row.kept for row in verdicts
    )


def test_trees_learn_interactions_and_respect_monotonic_constraints():
    rng = np.random.default_rng(2)
    features = rng.random((4000, 3))
    labels = (features[:, 0] + 0.3 * np.sin(12 * features[:, 0]) > features[:, 1]) & (
        abs(features[:, 2] - 0.5) < 0.3
    )
    unconstrained = fit_forest(
        features[:3000], labels[:3000], np.zeros(3, int), BoostingParams()
    )
    constrained = fit_forest(
        features[:3000], labels[:3000], np.array([1, -1, 0]), BoostingParams()
    )
    assert (
        (unconstrained.probability(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.95
    assert (
        (constrained.probability(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.9

    def compute_log_odds_deltas(forest, feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:100, None], 50, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 50)
        return np.diff(forest.log_odds(grid.reshape(-1, 3)).reshape(100, 50))

    assert compute_log_odds_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_log_odds_deltas(constrained, 0).min()
        >= 0
        >= compute_log_odds_deltas(constrained, 1).max()
    )
