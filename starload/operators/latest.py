"""Select the latest or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_columns: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the ``order_columns`` of the row that sorts highest by them for each key. Nulls sort lowest.

    All values come from the same row. Using an aggregation allows partial aggregation before the
    shuffle, and computes any additional per-key ``aggregates`` in the same pass.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = df.groupBy(*key).agg(
        F.max(struct(*order_columns)).alias("_latest"), *agg_exprs
    )
    return aggregated_df.select(*key, "_latest.*", *aggregates)


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str | None = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key. ``place`` names the row number column; pass None to omit it.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    top_df = df.withColumn(place or "_place", row_number).filter(
        col(place or "_place") <= n
    )
    return top_df.drop("_place")
