"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over text features. Spark aggregates the moments over all labelled rows.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col

from starload.llm.frames import map_vectors
from starload.llm.labels import join_labels, with_prediction
from starload.llm.quality.statistics import FEATURES, feature_vector

# Prevents a feature with zero variance in the training data from dominating the score.
_MIN_VARIANCE = 1e-3


class Gaussian(NamedTuple):
    """The distribution of one class. Its covariance is factorised once, at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    """The inverse of the covariance's Cholesky factor."""
    log_weight: float
    """The log prior minus half the log determinant of the covariance."""

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


class Discriminant(NamedTuple):
    """A binary QDA model with one Gaussian for label 0 (``poor``) and one for label 1 (``good``)."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        return (
            1
            + np.tanh(
                (self.good.log_density(features) - self.poor.log_density(features)) / 2
            )
        ) / 2

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` based on ``statistics``. Null and empty texts get the same score."""
        return with_prediction(
            stats_df, map_vectors(feature_vector(), len(FEATURES), self.probability)
        )


def fit_discriminant(
    stats_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the model on all rows with ``doc_id``, ``statistics`` and a label from ``clean_labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, or more for small classes,
    then towards the diagonal matrix of overall variances by ``shrinkage``. If either class is missing,
    every text is scored with the smoothed prior of label 1, which is 0.5 when there are no labels.
    """
    counts, means, covariances = _class_moments(
        join_labels(stats_df.select("doc_id", "statistics"), labels)
    )
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        means = np.zeros_like(means)
        covariances = np.zeros_like(covariances)
    pooled_cov = np.average(covariances, axis=0, weights=priors)
    diagonal_cov = np.diag(
        np.diag(pooled_cov)
        + priors.prod() * np.square(means[1] - means[0])
        + _MIN_VARIANCE
    )
    gaussians = []
    for count, prior, mean, covariance in zip(counts, priors, means, covariances):
        pooled_weight = max(pooling, len(FEATURES) / (count + len(FEATURES)))
        blended_cov = (1 - pooled_weight) * covariance + pooled_weight * pooled_cov
        cholesky = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        )
        gaussians.append(
            Gaussian(
                mean,
                np.linalg.inv(cholesky),
                np.log(prior) - np.log(np.diag(cholesky)).sum(),
            )
        )
    return Discriminant(*gaussians)


def _class_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each class's count, mean and covariance from the summed outer products of (1, features)."""
    vectors = examples.select(
        "label", array_prepend(feature_vector(), 1.0).alias("point")
    )
    exploded = vectors.selectExpr(
        "label", "point", "posexplode(point) AS (row, factor)"
    )
    products = (
        F.sum(col("factor") * col("point")[column])
        for column in range(len(FEATURES) + 1)
    )
    sums = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
    for label, row, *totals in (
        exploded.groupBy("label", "row").agg(*products).collect()
    ):
        sums[label, row] = totals
    counts = sums[:, 0, 0]
    moments = sums / np.maximum(counts, 1)[:, None, None]
    means = moments[:, 0, 1:]
    return counts, means, moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
