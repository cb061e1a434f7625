"""Source samples that preserve referential integrity, for testing load queries."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from starload.functions.frames import union_by_name
from starload.functions.typed import ID
from starload.retail.mart import SOURCE_TABLES
from starload.retail.tables import AS_OF, RetailTables
from starload.session import run_concurrently
from starload.storage.scratch import new_scratch_folder
from starload.storage.staging import StagingArea

_HASH_BUCKETS = 2**40
_ROW_COUNT_COLUMNS = {
    "1CP": "registration_rows",
    "SB": "store_rows",
    "OL": "online_rows",
}


def is_sampled(key: Column, rate: float, seed: int) -> Column:
    """Return whether a key is in the sample.

    The hash depends only on the key and seed, so all tables sample the same keys without a join.
    """
    if not 0 <= rate <= 1:
        raise ValueError("the rate must be from 0 to 1")
    bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
    return key.isNotNull() & (bucket < int(rate * _HASH_BUCKETS))


def consistent_mart_sample(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.1,
    seed: int = 1,
    folder: str | None = None,
    load_date: date = AS_OF,
) -> DataFrame:
    """Stage all rows for a random sample of consumers, for testing load queries.

    Samples are written to a separate staging area at ``folder``, which a plan can use as its root.
    Returns the row count per source for each sampled consumer.
    """
    staging = StagingArea(spark, folder or new_scratch_folder(spark, "sample"))
    tables = RetailTables(spark, data_dir)

    def stage_sample(source: str) -> DataFrame:
        consumer_id = col("consumer_id") if source == "SB" else ID("consumer_id")
        sample_df = tables.raw(SOURCE_TABLES[source]).filter(
            is_sampled(consumer_id, rate, seed)
        )
        staging.stage(source, sample_df, load_date)
        return staging.read(source).select(
            consumer_id.alias("consumer_id"), lit(source).alias("source")
        )

    sample_dfs = run_concurrently(
        spark, [partial(stage_sample, source) for source in SOURCE_TABLES]
    )
    count_exprs = (
        count_if(col("source") == source).alias(name)
        for source, name in _ROW_COUNT_COLUMNS.items()
    )
    return union_by_name(sample_dfs).groupBy("consumer_id").agg(*count_exprs)
