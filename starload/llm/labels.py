"""Helpers for training labels and holdout splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from starload.operators.joins import salted_join


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``. Null IDs are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and IDs with conflicting labels."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).try_cast("double").isin(0, 1)
    )
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return bounds.filter("label = highest").selectExpr("doc_id", "int(label) AS label")


def join_labels(
    df: DataFrame, labels: DataFrame, max_labels: int | None = None
) -> DataFrame:
    """Inner join labels on ``doc_id``, using a deterministic sample of at most ``max_labels`` if set."""
    if max_labels is None:
        return salted_join(df, labels, ["doc_id"])
    # Pre-filter by hash before the limit; otherwise every partition would send a full sample of its own.
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_labels + 100) / (labels.count() + 1)
    sample = (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_labels)
    )
    return df.join(broadcast(sample), "doc_id")


def with_prediction(docs: DataFrame, score: Column) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )
