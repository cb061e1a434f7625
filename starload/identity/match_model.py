"""The record linkage model, which classifies a pair of accounts by its agreement pattern.

This is a Fellegi-Sunter (1969) style mixture model with three pair classes: same person, same
household, and strangers. Chance agreement between strangers is estimated from random pairs; the other
parameters are fitted by unsupervised expectation maximisation (EM). The model only needs the count of
each pattern, and there are at most a few hundred patterns regardless of the number of consumers.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starload.functions.frames import create_local_df

FIELDS = ("name", "email", "phone", "postal_code", "children")
AGREEMENT_LEVELS = ("missing", "different", "close", "equal")
PAIR_CLASSES = ("person", "household", "strangers")
MISSING, DIFFERENT, CLOSE, EQUAL = range(len(AGREEMENT_LEVELS))
PERSON, HOUSEHOLD, STRANGERS = range(len(PAIR_CLASSES))

# Prior probabilities of the different, close and equal agreement levels.
_SAME_PERSON_NAME_PRIOR = (0.02, 0.49, 0.49)
_DEFAULT_FIELD_PRIOR = (0.4, 0.0, 0.6)
# Weight of the priors as a fraction of the related pairs. The priors are what separates the person and
# household classes, since both can share contact details equally often.
_PRIOR_WEIGHT = 0.1
_MAX_ITERATIONS = 500


class MatchModel(NamedTuple):
    """Expected pair counts by class (``pairs``) and agreement level probabilities by class and field (``chances``).

    A missing value is uninformative, so its likelihood is 1 for every class.
    """

    pairs: np.ndarray
    chances: np.ndarray

    def weights(self, patterns: np.ndarray) -> np.ndarray:
        """Return the expected pair count for each class (rows) and agreement pattern (columns)."""
        return self.pairs[:, None] * self.chances[
            :, np.arange(len(FIELDS)), patterns
        ].prod(axis=2)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each class (rows) given each agreement pattern (columns)."""
        weights = self.weights(patterns)
        return weights / weights.sum(axis=0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a human-readable DataFrame."""
        rows = (
            (
                PAIR_CLASSES[class_id],
                float(self.pairs[class_id]),
                FIELDS[field],
                AGREEMENT_LEVELS[level],
                float(prob),
            )
            for (class_id, field, level), prob in np.ndenumerate(self.chances)
            if level != MISSING
        )
        schema = "kind string, expected_pairs double, field string, level string, chance double"
        return create_local_df(spark, rows, schema)


def fit_match_model(
    patterns: np.ndarray,
    candidate_counts: np.ndarray,
    random_counts: np.ndarray,
    num_consumers: int,
) -> MatchModel:
    """Fit the model by EM from the candidate and random pair counts for each agreement pattern."""
    one_hot_levels = np.eye(len(AGREEMENT_LEVELS))[patterns][:, :, DIFFERENT:]

    def estimate_probs(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        level_counts = np.einsum("p,pfl->fl", counts, one_hot_levels) + prior
        return np.hstack(
            [
                np.ones((len(FIELDS), 1)),
                level_counts / level_counts.sum(axis=1, keepdims=True),
            ]
        )

    name_index = FIELDS.index("name")
    prior_probs = np.array(
        [
            _SAME_PERSON_NAME_PRIOR if field == "name" else _DEFAULT_FIELD_PRIOR
            for field in FIELDS
        ]
    )
    strangers = estimate_probs(random_counts, 0.5)
    related = np.zeros((2, len(patterns)))
    class_counts = np.array(
        [
            candidate_counts.sum() / 2 + 1,
            candidate_counts.sum() / 2 + 1,
            num_consumers**2 / 2 + 1,
        ]
    )
    for _ in range(_MAX_ITERATIONS):
        prior = prior_probs * (1 + _PRIOR_WEIGHT * related.sum())
        person = estimate_probs(related[PERSON], prior)
        household = estimate_probs(related[HOUSEHOLD], prior)
        household[name_index] = strangers[name_index]
        model = MatchModel(class_counts, np.stack([person, household, strangers]))
        prev_related = related
        related = model.posterior(patterns)[:STRANGERS] * candidate_counts
        class_counts = np.append(related.sum(axis=1) + 1, class_counts[STRANGERS])
        if np.allclose(prev_related, related, atol=1e-4):
            break
    return model
