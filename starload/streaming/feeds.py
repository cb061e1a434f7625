"""Streaming ingestion of the online feed: stage files as they land and deduplicate transaction versions."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload.functions.frames import create_local_df
from starload.functions.typed import ID, TIME, cast_columns
from starload.operators.merge import append_batch_idempotently, insert_missing
from starload.retail.tables import FEED_COLUMNS, ONLINE_FORMATS, SCHEMAS
from starload.sources.delimited import FeedLines, with_line_position, with_source_block
from starload.sources.origin import FILE_NAME
from starload.storage.staging import LOAD_DATE, StagingArea, today
from starload.storage.table import Layout
from starload.storage.warehouse import ParquetWarehouse
from starload.streaming.batches import Progress, read_raw_table_stream, read_file_stream

log = logging.getLogger(__name__)

ONLINE_VERSIONS = "ONLINE_VERSIONS"
VERSION_KEY = ["txn_id", "sent_at", "consumer_id", "txn_date", "amount"]


def start_feed_staging(
    staging: StagingArea,
    name: str,
    landing: str,
    columns: Sequence[str],
    checkpoint: Progress,
    load_date: date | None = None,
    delimiter: str = "|",
) -> StreamingQuery:
    """Append each new file to the staged dataset exactly once, and report files with a mismatched header.

    Without a ``load_date``, a batch uses the date of its first attempt, so that a replay after
    midnight overwrites that attempt instead of duplicating it under the next date.
    """
    batch_dates = staging.control_folder("batches", name)
    rejects_table = staging.rejected_files(name)

    def get_or_create_load_date(batch_name: str) -> date:
        if batch_dates.read_json(batch_name) is None:
            batch_dates.write_json(batch_name, today(staging.spark).isoformat())
        return date.fromisoformat(batch_dates.read_json(batch_name))

    def stage_batch(lines_df: DataFrame, batch_name: str) -> None:
        accepted_df, rejected_df = FeedLines(
            with_line_position(lines_df), delimiter
        ).accept(columns)
        if rejected_count := append_batch_idempotently(
            rejects_table, rejected_df, batch_name
        ):
            log.warning(
                "%s: %d files rejected, listed in %s",
                name,
                rejected_count,
                rejects_table.path,
            )
        staging.append(
            name,
            accepted_df,
            load_date or get_or_create_load_date(batch_name),
            batch_name,
        )

    return checkpoint.start(
        with_source_block(
            read_file_stream(staging.spark, landing, "value string", "text")
        ),
        stage_batch,
    )


def start_online_dedup(
    feed: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: Progress,
    name: str = ONLINE_VERSIONS,
) -> StreamingQuery:
    """Append each version of an online transaction exactly once, however late a duplicate arrives.

    Stateful deduplication would require unbounded state or drop late rows. Instead each batch is
    deduplicated against the target table, reading only the batch's ``sent_at`` range.
    Rows without a valid ID or timestamp are written unparsed to ``<name>_QUARANTINE``.
    """
    versions = warehouse.table(name, Layout.by_month("sent_at", order="sent_at"))
    quarantine = warehouse.table(f"{name}_QUARANTINE")
    is_valid = ID("txn_id").isNotNull() & TIME("sent_at").isNotNull()

    def deduplicate_batch(df: DataFrame, batch_name: str) -> None:
        append_batch_idempotently(quarantine, df.filter(~is_valid), batch_name)
        insert_missing(
            versions,
            cast_columns(df.filter(is_valid), ONLINE_FORMATS).select(*VERSION_KEY),
            VERSION_KEY,
        )

    return checkpoint.start(feed, deduplicate_batch)


def stream_feed_staging(
    spark: SparkSession,
    landing: str,
    staging: StagingArea,
    load_date: date | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stage the online feed's delimited files as they land in a directory, each exactly once."""
    checkpoint = Progress.beside(staging, "OL", interval)
    start_feed_staging(
        staging, "OL", landing, FEED_COLUMNS["ol"], checkpoint, load_date
    ).awaitTermination()
    if not staging.holds("OL"):
        return create_local_df(
            spark, [], f"file_name string, {SCHEMAS['ol_txns']}, {LOAD_DATE} date"
        )
    return staging.read("OL").withColumnRenamed(FILE_NAME, "file_name")


def stream_online_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse: ParquetWarehouse,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming online transactions, storing each version exactly once."""
    checkpoint = Progress.beside(warehouse, ONLINE_VERSIONS, interval)
    start_online_dedup(
        read_raw_table_stream(spark, data_dir, "ol_txns"), warehouse, checkpoint
    ).awaitTermination()
    return warehouse.table(ONLINE_VERSIONS).read_or_empty(
        "txn_id bigint, sent_at timestamp_ntz, consumer_id bigint, txn_date date, amount decimal(18,2)"
    )
