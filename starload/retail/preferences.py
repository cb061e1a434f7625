"""Ingestion of the preference centre's JSON files: profiles, consents and erasure requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    inline,
    inline_outer,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from starload.functions.text import folded
from starload.functions.typed import ID, TIME
from starload.operators.latest import latest_per_key
from starload.retail import typed_sql
from starload.retail.tables import RetailTables
from starload.sources.delimited import FILE_NAME
from starload.sources.documents import (
    CORRUPT_RECORD_COLUMN,
    extract_field,
    parse_documents,
    read_json,
)
from starload.storage.warehouse import Warehouse, publish, create_scratch_warehouse

log = logging.getLogger(__name__)

CORRUPT_FILES_TABLE = "BROKEN_PROFILE_FILES"

_CONSENT_FIELDS = "consumer_id string, consents array<struct<channel string, granted boolean, at string>>"


def scan_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into one flat row per record, plus one row of raw text per corrupt file.

    The nested schema is inferred. Primitives are read as strings and cast as in the other feeds, so
    an out-of-range number in one file cannot widen the whole id column to floating point.
    """
    string_array = ArrayType(StringType())
    records = read_json(
        spark, path, values_as_text=True, fallback={"consents": string_array}
    )
    flattened = records.select(
        col(FILE_NAME).alias("file_name"),
        col(CORRUPT_RECORD_COLUMN).isNotNull().alias("corrupt"),
        extract_field(records, "consumer_id").alias("consumer_id"),
        extract_field(records, "address.city").alias("city"),
        extract_field(records, "address.postal_code").alias("postal_code"),
        extract_field(records, "tags", string_array).alias("tags"),
        coalesce(
            array_size(extract_field(records, "consents", string_array)), lit(0)
        ).alias("consent_count"),
        col(CORRUPT_RECORD_COLUMN).alias("broken_text"),
    )
    return flattened.withColumns(
        {
            "consumer_id": ID("consumer_id"),
            "consent_count": when(~col("corrupt"), col("consent_count")),
        }
    )


def get_current_consents(files: DataFrame) -> DataFrame:
    """Return the latest consent decision per consumer and channel. Refusals take precedence on ties."""
    entries = (
        _records(files, _CONSENT_FIELDS)
        .select("consumer_id", inline("consents"))
        .select(
            ID("consumer_id").alias("consumer_id"),
            folded("channel").alias("channel"),
            TIME("at").alias("decided_at"),
            (~col("granted")).alias("refused"),
        )
        .dropna(subset=["consumer_id", "channel", "refused"])
    )
    key_columns = ["consumer_id", "channel"]
    latest = latest_per_key(
        entries, key_columns, ["decided_at", "refused"], entries=F.count("*")
    )
    return latest.selectExpr(
        *key_columns, "NOT refused AS granted", "decided_at", "entries"
    )


def get_erasure_requests(files: DataFrame) -> DataFrame:
    """Return the distinct ids of consumers who requested erasure."""
    requests = _records(files, "consumer_id string, erase boolean").filter("erase")
    return requests.select(ID("consumer_id").alias("consumer_id")).dropna().distinct()


def report_corrupt_files(files: DataFrame, warehouse: Warehouse) -> int:
    """Store the names of corrupt files so they can be requested again, and return their count."""
    corrupt_files = (
        parse_documents(files, StructType()).filter("broken").select("file_name")
    )
    count = warehouse.replace(CORRUPT_FILES_TABLE, corrupt_files)
    if count:
        log.warning(
            "%d profile files are broken; see the table %s", count, CORRUPT_FILES_TABLE
        )
    return count


def _records(files: DataFrame, record_schema: str) -> DataFrame:
    return parse_documents(files, record_schema).select(inline_outer("records"))


def profile_files_load(
    spark: SparkSession, path: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read a directory of JSON profile files with schema inference, and write one flat row per record.

    A corrupt file does not fail the load. It becomes a row flagged ``corrupt``; the table keeps its raw text.
    """
    return publish(scan_profiles(spark, path), "PROFILE_RECORDS", warehouse).drop(
        "broken_text"
    )


def json_consent_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the profile files into the table of current consents, and report corrupt files."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    files = RetailTables(spark, data_dir).raw("profile_files")
    report_corrupt_files(files, warehouse)
    return publish(get_current_consents(files), "CONSENTS", warehouse)


# CTEs for the records in valid files and the current consents.
PREFERENCES_SQL = f"""
documents AS (
    SELECT json_extract(CASE WHEN json_type(doc) = 'ARRAY' THEN doc ELSE json_array(doc) END, '$[*]') AS items
    FROM (SELECT try_cast(body AS JSON) AS doc FROM profile_files)),
profile_records AS (
    SELECT {typed_sql.cast_sql("(item ->> 'consumer_id')", ID)} AS consumer_id, item
    FROM (SELECT unnest(items) AS item FROM documents
          WHERE len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items))),
consent_entries AS (
    SELECT consumer_id, {typed_sql.normalize_text_sql("(entry ->> 'channel')")} AS channel,
           CAST(entry ->> 'granted' AS BOOLEAN) AS granted,
           {typed_sql.cast_sql("(entry ->> 'at')", TIME)} AS decided_at
    FROM (SELECT consumer_id, unnest(json_extract(item, '$.consents[*]')) AS entry FROM profile_records)),
consents AS (
    SELECT *, count(*) OVER (PARTITION BY consumer_id, channel) AS entries
    FROM consent_entries WHERE consumer_id IS NOT NULL AND granted IS NOT NULL AND channel <> ''
    QUALIFY row_number() OVER (
        PARTITION BY consumer_id, channel ORDER BY decided_at DESC NULLS LAST, granted) = 1)"""

CURRENT_CONSENTS_SQL = f"WITH {PREFERENCES_SQL} SELECT * FROM consents"
