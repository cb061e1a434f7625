"""Quality filters: two fixed rules, plus boosted trees that learn additional thresholds from labels."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from starload.llm.frames import map_vectors
from starload.llm.labels import join_labels
from starload.llm.quality.statistics import FEATURES, feature_vector
from starload.llm.quality.trees import BoostingParams, Forest, fit_forest

MONOTONE_CONSTRAINTS = {
    "length": 1,
    "brevity": -1,
    "symbols": -1,
    "capitals": -1,
    "exclamations": -1,
    "echoes": -1,
    "repeats": -1,
    "duplicate_lines": -1,
}
"""The score is non-decreasing in features marked 1 and non-increasing in features marked -1."""


def fit_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees on rows with ``doc_id``, ``statistics`` and a label from ``clean_labels``.

    Collects a deterministic sample of at most ``max_examples`` rows to the driver for training. If there
    are no labels, the model scores every text 0.5.
    """
    examples = join_labels(
        stats_df.select("doc_id", feature_vector().alias("point")), labels, max_examples
    )
    sample = examples.orderBy(xxhash64("doc_id"), "point").limit(max_examples).toArrow()
    features = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    constraints = np.array([MONOTONE_CONSTRAINTS.get(name, 0) for name in FEATURES])
    return fit_forest(features, sample["label"].to_numpy(), constraints, params)


def apply_rules(
    stats_df: DataFrame,
    forest: Forest,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add ``base_failed``, the model's ``rule_score`` and ``kept`` based on ``statistics``.

    A text fails the base rules if it has too few words (including null and empty texts) or too high a
    percentage of words in repeated n-grams. Any other text is kept if it scores at least 0.5.
    """
    num_words = col("statistics.n_words")
    num_repeated = col("statistics.n_repeat_words")
    scored_df = stats_df.withColumns(
        {
            "base_failed": (num_words < min_words)
            | (100 * num_repeated > max_repeat_percent * num_words),
            "rule_score": map_vectors(
                feature_vector(), len(FEATURES), forest.probability
            ),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("rule_score") >= 0.5)
    )
