"""Separate temporary volume spikes, such as a one-off sale, from baseline demand.

Each day is compared only with the surrounding weeks, so trend and seasonality are not treated as spikes.
Spike days are downweighted rather than dropped: weights are always positive, and 1 for most days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    explode,
    lit,
    percentile,
    sequence,
    when,
)


def with_baseline_share(
    df: DataFrame, volume: Column, quantile: float = 0.85, half_window_days: int = 28
) -> DataFrame:
    """Add ``habitual``, the share of the volume on the row's ``txn_date`` attributed to baseline demand.

    ``volume`` is summed per day. The baseline is the rolling ``quantile`` of daily volumes within
    ``half_window_days`` on either side. Days with null volume are excluded from it and get a null share.
    """
    daily_volumes = df.groupBy("txn_date").agg(F.sum(volume).alias("volume")).dropna()
    with_offsets = daily_volumes.withColumn(
        "offset", explode(sequence(lit(-half_window_days), lit(half_window_days)))
    )
    shares = (
        with_offsets.groupBy(date_add("txn_date", "offset").alias("txn_date"))
        .agg(
            percentile("volume", quantile).alias("ordinary"),
            F.max(when(col("offset") == 0, col("volume"))).alias("volume"),
        )
        .filter("volume > 0")
        .selectExpr("txn_date", "least(ordinary / volume, 1) AS habitual")
    )
    # Safe to broadcast: at most one row per calendar day, regardless of transaction volume.
    return df.join(broadcast(shares), "txn_date", "left")
