"""Top-N recommendations of products that each buyer has not yet purchased.

A product's score is its share of all purchases multiplied by the buyer's category and brand
affinities. An affinity is the buyer's purchase share divided by the global share, shrunk towards 1 for
buyers with few purchases. Every product is scored for every buyer with vectorized operations inside
the buyer's partition, so the buyer-product cross join is never materialized.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, collect_list, desc, struct

from starload.functions.frames import union_by_name
from starload.operators.joins import salted_join
from starload.operators.latest import top_n_per_key
from starload.retail.tables import RetailTables, filter_purchases
from starload.storage.scratch import materialize_with_metrics
from starload.storage.warehouse import Warehouse, publish

# Product attributes used for affinities, each with its prior strength: the number of purchases at
# which a buyer's own history and the global shares have equal weight.
ATTRIBUTE_WEIGHTS = {"category": 3.0, "brand": 10.0}

# Tasks hold about this many products at a time; a larger catalogue is scored in chunks.
PRODUCTS_PER_PART = 50_000
_MAX_SCORES_PER_BATCH = 2_000_000


def recommend(history: DataFrame, products: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` products per buyer in ``history``, among those only others have purchased."""
    attributes = products.selectExpr(
        "id AS product_id",
        *(f"xxhash64({attr}) AS {attr}" for attr in ATTRIBUTE_WEIGHTS),
    )
    purchase_counts, metrics = materialize_with_metrics(
        salted_join(
            history.groupBy("consumer_id", "product_id").count(),
            attributes,
            ["product_id"],
        ),
        purchases=F.sum("count"),
        products=approx_count_distinct("product_id"),
    )
    total_purchases = metrics["purchases"] or 1
    product_sales = purchase_counts.groupBy("product_id", *ATTRIBUTE_WEIGHTS).agg(
        F.sum("count").alias("sold")
    )
    candidates = product_sales.withColumn(
        "share", col("sold") / total_purchases
    ).withColumns(
        {
            f"{attr}_share": F.sum("sold").over(Window.partitionBy(attr))
            / total_purchases
            for attr in ATTRIBUTE_WEIGHTS
        }
    )

    # A buyer has one entry per product, so the list is bounded by the catalogue size.
    purchase_list = collect_list(struct("product_id", "count", *ATTRIBUTE_WEIGHTS))
    buyers = purchase_counts.groupBy("consumer_id").agg(purchase_list.alias("bought"))
    num_chunks = metrics["products"] // PRODUCTS_PER_PART + 1
    chunks = (
        candidates.filter(f"pmod(hash(product_id), {num_chunks}) = {chunk}")
        for chunk in range(num_chunks)
    )
    top_per_chunk = [
        _score_top_candidates(buyers, chunk.toArrow(), places) for chunk in chunks
    ]
    if num_chunks == 1:
        return top_per_chunk[0]
    merged = top_n_per_key(
        union_by_name(top_per_chunk).drop("place"),
        ["consumer_id"],
        [desc("score"), "product_id"],
        places,
    )
    return merged.select(*top_per_chunk[0].columns)


def _score_top_candidates(
    buyers: DataFrame, candidates: pa.Table, places: int
) -> DataFrame:
    """Score one chunk of the catalogue. The helpers are nested so that executors need only NumPy and Arrow."""
    candidates = candidates.sort_by("product_id")
    columns = {name: candidates[name].to_numpy() for name in candidates.column_names}
    broadcast_cols = buyers.sparkSession.sparkContext.broadcast(columns)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(candidates)))

    def pivot_weights(buyer_indices, values, weights, sorted_keys, num_buyers):
        """Sum the weights into a matrix with one row per buyer and one column per key in ``sorted_keys``."""
        col_indices = np.searchsorted(sorted_keys, values).clip(
            max=len(sorted_keys) - 1
        )
        is_match = sorted_keys[col_indices] == values
        sums = np.bincount(
            buyer_indices * len(sorted_keys) + col_indices,
            weights * is_match,
            num_buyers * len(sorted_keys),
        )
        return sums.reshape(num_buyers, len(sorted_keys))

    def score_batch(batch: pa.RecordBatch, candidate_cols: dict) -> pa.RecordBatch:
        purchases = batch["bought"].flatten()
        buyer_indices = np.repeat(
            np.arange(len(batch)), batch["bought"].value_lengths()
        )
        counts = purchases.field("count").to_numpy()
        totals = np.bincount(buyer_indices, counts)[:, None]
        scores = np.tile(candidate_cols["share"], (len(batch), 1))
        for attr, prior in ATTRIBUTE_WEIGHTS.items():
            values, inverse = np.unique(candidate_cols[attr], return_inverse=True)
            attr_counts = pivot_weights(
                buyer_indices,
                purchases.field(attr).to_numpy(),
                counts,
                values,
                len(batch),
            )[:, inverse]
            scores *= (attr_counts / candidate_cols[f"{attr}_share"] + prior) / (
                totals + prior
            )
        product_counts = pivot_weights(
            buyer_indices,
            purchases.field("product_id").to_numpy(),
            counts,
            candidate_cols["product_id"],
            len(batch),
        )
        scores[product_counts > 0] = 0
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :places]
        row_indices, ranks = np.nonzero(np.take_along_axis(scores, top_indices, axis=1))
        product_indices = top_indices[row_indices, ranks]
        return pa.record_batch(
            {
                "consumer_id": batch["consumer_id"].take(row_indices),
                "place": (ranks + 1).astype(np.int32),
                "product_id": candidate_cols["product_id"][product_indices],
                "score": scores[row_indices, product_indices],
            }
        )

    def score_partition(batches):
        for batch in batches:
            for start in range(
                0,
                len(batch) if len(broadcast_cols.value["product_id"]) else 0,
                batch_size,
            ):
                yield score_batch(batch.slice(start, batch_size), broadcast_cols.value)

    return buyers.mapInArrow(
        score_partition,
        "consumer_id bigint, place int, product_id bigint, score double",
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = date(2023, 11, 1),
    places: int = 10,
) -> DataFrame:
    """Publish the top ``places`` recommendations per store buyer, based on purchases before ``cutoff``."""
    tables = RetailTables(spark, data_dir)
    history = filter_purchases(tables.store()).filter(col("txn_date") < cutoff)
    return publish(
        recommend(history, tables.raw("products"), places), "RECOMMENDATIONS", warehouse
    )
