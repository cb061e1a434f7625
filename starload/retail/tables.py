"""Schemas, readers and shared transformations for the retail mart's raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starload.functions.typed import AMOUNT, DATE, ID, INT, TIME, cast_columns
from starload.operators.latest import latest_per_key
from starload.sources.delimited import FeedLines

# Default as-of date for loads and reports.
AS_OF = date(2024, 2, 1)

# Columns of the two text feeds in file order, each mapped to the format used to cast it.
ONLINE_FORMATS = {
    "txn_id": ID,
    "consumer_id": ID,
    "txn_date": DATE,
    "amount": AMOUNT,
    "merchant_id": ID,
    "product_id": ID,
    "quantity": INT,
    "sent_at": TIME,
    "memo": None,
}
REGISTRATION_FORMATS = {
    "consumer_id": ID,
    "consumer_name": None,
    "country": None,
    "segment": None,
    "child_no": INT,
    "child_birth_year": INT,
    "email": None,
    "phone": None,
    "postal_code": None,
    "referred_by": ID,
    "registered_on": DATE,
    "updated_at": TIME,
    "note": None,
}
FEED_COLUMNS = {"ol": list(ONLINE_FORMATS), "1cp": list(REGISTRATION_FORMATS)}

PROFILE_COLUMNS = ["consumer_name", "country", "segment"]
TRANSACTION_COLUMNS = [
    "txn_id",
    "consumer_id",
    "merchant_id",
    "product_id",
    "txn_date",
    "amount",
]

SCHEMAS = {
    "sb_txns": (
        "txn_id bigint, consumer_id bigint, txn_date date, amount decimal(18,2), merchant_id bigint, "
        "product_id bigint, quantity int, receipt_id bigint, tender string, promo boolean, "
        "refund_of bigint, auth_code binary, created_at timestamp_ntz, memo string"
    ),
    "ol_txns": ", ".join(f"{name} string" for name in ONLINE_FORMATS),
    "cp_registrations": ", ".join(f"{name} string" for name in REGISTRATION_FORMATS),
    "feed_lines": "folder string, file_name string, line_no bigint, line string",
    "profile_files": "file_name string, body string",
    "sb_txn_changes": (
        "change_id bigint, op string, changed_at timestamp_ntz, txn_id bigint, "
        "consumer_id bigint, txn_date date, amount decimal(18,2), merchant_id bigint"
    ),
    "txn_fct": (
        "id bigint, txn_id bigint, merchant_id bigint, posted_at timestamp_ntz, "
        "amount decimal(18,2), status string"
    ),
    "merchants": "id bigint, merchant_name string, parent_id bigint, kind string, country string",
    "products": "id bigint, product_name string, brand string, category string, list_price decimal(18,2)",
}


class RetailTables:
    """Reader for the raw tables in ``data_dir``, each a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a raw table with an explicit schema, so no files are opened during planning."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def store(self) -> DataFrame:
        """Read the store database's transactions."""
        return self.raw("sb_txns")

    def online(self) -> DataFrame:
        """Read the online feed and cast its columns."""
        return cast_columns(self.raw("ol_txns"), ONLINE_FORMATS)

    def transactions(self) -> DataFrame:
        """Return all store and online transactions, with ``feed`` identifying the source."""
        return union_transaction_feeds(self.store(), self.raw("ol_txns"))

    def registrations(self) -> DataFrame:
        """Return all parsed profile updates that have a valid consumer id."""
        return parse_registrations(self.raw("cp_registrations"))

    def categories(self) -> DataFrame:
        """Return the category of each product in the catalogue."""
        return self.raw("products").select(col("id").alias("product_id"), "category")

    def delivery(self, folder: str) -> FeedLines:
        """Return the lines of the pipe-delimited files in a landing folder."""
        return FeedLines.from_table(
            self.raw("feed_lines").filter(col("folder") == folder)
        )


def union_transaction_feeds(store_txns: DataFrame, online_feed: DataFrame) -> DataFrame:
    """Cast the raw online feed and union it with the store transactions; ``feed`` identifies the source."""
    online_txns = cast_columns(online_feed, ONLINE_FORMATS).select(
        lit("OL"), *TRANSACTION_COLUMNS
    )
    return store_txns.select(lit("SB").alias("feed"), *TRANSACTION_COLUMNS).union(
        online_txns
    )


def parse_registrations(feed: DataFrame) -> DataFrame:
    """Cast the registration feed's columns and drop rows with a missing or invalid consumer id."""
    return cast_columns(feed, REGISTRATION_FORMATS).filter(
        col("consumer_id").isNotNull()
    )


def get_current_profiles(registrations: DataFrame) -> DataFrame:
    """Return the latest profile for each consumer, breaking timestamp ties on the profile columns."""
    return latest_per_key(
        registrations, ["consumer_id"], ["updated_at", *PROFILE_COLUMNS]
    )


def get_current_children(registrations: DataFrame) -> DataFrame:
    """Return the most recently reported birth year for each child of each consumer."""
    children = registrations.filter(col("child_no").isNotNull())
    latest = latest_per_key(
        children, ["consumer_id", "child_no"], ["updated_at", "child_birth_year"]
    )
    return latest.drop("updated_at")


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep sales with a date and a consumer id, excluding refunds, zero amounts and guest transactions."""
    return transactions.filter(
        "consumer_id IS NOT NULL AND txn_date IS NOT NULL AND amount > 0"
    )
