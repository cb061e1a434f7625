"""File stream sources and checkpointed micro-batch processing."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload.retail.tables import SCHEMAS, RetailTables
from starload.session import session_settings
from starload.storage.scratch import scratch_scope
from starload.storage.staging import StagingArea
from starload.storage.warehouse import ParquetWarehouse

# No stream here waits on a watermark to emit output, so state eviction can wait for the next non-empty batch.
_DEFAULT_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in ``folder`` or its subfolders, using an explicit schema.

    By default Spark ignores files over a week older than the newest; ``maxFileAge`` is raised to include them.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder, file_format)


def read_raw_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that land in a raw table's folder."""
    return read_file_stream(
        spark, RetailTables(spark, data_dir).path(table), SCHEMAS[table]
    )


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger configuration for a stream. ``folder`` must be on durable storage.

    With an ``interval`` such as "5 minutes" the stream keeps running. Without one it processes the available
    data and stops, and the next run resumes from the checkpoint. ``settings`` are Spark SQL settings for
    this stream only, such as its shuffle partitions or its state store.
    """

    folder: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def beside(
        cls, storage: ParquetWarehouse | StagingArea, name: str, interval: str | None
    ) -> "Progress":
        """Return a configuration that checkpoints next to the target table or dataset ``name``."""
        return cls(f"{storage.root}/_progress/{name}", interval)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and a name that is stable on replay."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                write_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.folder
        )
        with session_settings(
            stream_df.sparkSession, {**_DEFAULT_SETTINGS, **self.settings}
        ):
            return writer.trigger(**trigger).foreachBatch(process_batch).start()
