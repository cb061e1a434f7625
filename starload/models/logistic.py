"""Logistic regression, persisted as a small coefficient table and scored with a column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit

from starload.functions.frames import create_local_df
from starload.storage.scratch import materialize_with_metrics, scratch_scope


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model defined by (name, SQL expression, weight) terms. Null features are treated as 0."""

    terms: list[tuple[str, str, float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        label_col: str,
        l2_penalty: float = 2.0,
    ) -> "LogisticModel":
        """Fit the model on all rows. ``l2_penalty`` is fixed, so its effect shrinks as the data grows.

        Labels may be booleans or probabilities. If either class is absent, returns an intercept-only
        model that predicts the smoothed base rate.
        """
        feature_vector = array_to_vector(
            array(*map(_to_numeric_feature, features.values()))
        )
        with scratch_scope(df.sparkSession):
            train_df, metrics = materialize_with_metrics(
                df.select(
                    col(label_col).cast("double").alias("label"),
                    feature_vector.alias("features"),
                ),
                positives=coalesce(F.sum("label"), lit(0)),
            )
            positives = metrics["positives"]
            negatives = metrics["rows"] - metrics["positives"]
            if not (positives and negatives):
                return cls(
                    [("intercept", "1", math.log((positives + 1) / (negatives + 1)))]
                )
            # With few features, Newton's method needs far fewer passes over the data than gradient descent.
            reg_param = l2_penalty / metrics["rows"]
            model = GeneralizedLinearRegression(
                family="binomial", regParam=reg_param, tol=1e-4
            ).fit(train_df)
        feature_terms = zip(features, features.values(), map(float, model.coefficients))
        return cls([("intercept", "1", model.intercept), *feature_terms])

    @classmethod
    def from_frame(cls, terms_df: DataFrame) -> "LogisticModel":
        """Load a model from a DataFrame of terms."""
        return cls([tuple(term) for term in terms_df.collect()])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per term."""
        return create_local_df(
            spark, self.terms, "feature string, expression string, weight double"
        )

    @property
    def probability(self) -> Column:
        """The score of a row that has the columns which the features use."""
        log_odds = sum(
            weight * _to_numeric_feature(expression)
            for _, expression, weight in self.terms
        )
        return 1 / (1 + exp(-log_odds))


def _to_numeric_feature(expression: str) -> Column:
    return expr(f"coalesce(CAST(({expression}) AS DOUBLE), 0)")
