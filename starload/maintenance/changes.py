"""Apply the store database's change log (CDC) to stored transactions and their daily summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from starload.functions.frames import union_by_name
from starload.functions.measures import sum_counts, to_money, sum_money
from starload.operators.latest import latest_per_key
from starload.operators.merge import append_batch_idempotently, upsert, with_stored_row
from starload.retail.tables import RetailTables
from starload.retail.typed_sql import total
from starload.session import run_concurrently
from starload.storage.files import Folder
from starload.storage.table import Layout, ParquetTable
from starload.storage.warehouse import ParquetWarehouse, create_scratch_warehouse

VALUE_COLUMNS = ["consumer_id", "txn_date", "amount", "merchant_id"]
MERCHANT_DAY_KEY = ["merchant_id", "txn_date"]


def latest_states(change_log: DataFrame) -> DataFrame:
    """Return the latest state of each transaction, taken from its entry with the highest ``change_id``."""
    is_deleted = col("op") == "D"
    entries = change_log.select(
        "txn_id",
        col("change_id").alias("last_change_id"),
        is_deleted.alias("deleted"),
        *(when(~is_deleted, col(name)).alias(name) for name in VALUE_COLUMNS),
    )
    return latest_per_key(
        entries, ["txn_id"], ["last_change_id", "deleted", *VALUE_COLUMNS]
    )


def _initial_states(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "txn_id", "bigint(NULL) AS last_change_id", "false AS deleted", *VALUE_COLUMNS
    )


class TransactionTable:
    """A transaction table maintained from a change log. Each row tracks the last change applied to it.

    With ``keep_deleted``, deleted transactions are kept as tombstones with null values. This is required
    when batches can arrive out of order, since an older change would otherwise restore a deleted row.
    """

    def __init__(
        self,
        warehouse: ParquetWarehouse,
        name: str = "STORE_TXNS",
        keep_deleted: bool = True,
    ):
        self.table = warehouse.table(name, Layout(order="txn_id"))
        self.keep_deleted = keep_deleted

    def load(self, transactions: DataFrame) -> None:
        """Overwrite the table with a full snapshot of the source."""
        self.table.replace(_initial_states(transactions))

    def append(self, transactions: DataFrame) -> None:
        """Append source rows that have never appeared in the table or in a merged change log."""
        append_batch_idempotently(self.table, _initial_states(transactions))

    def current(self) -> DataFrame:
        """Return the transactions that haven't been deleted."""
        return (
            self.table.read()
            .filter("NOT deleted")
            .select("txn_id", *VALUE_COLUMNS, "last_change_id")
        )

    def newer_states(self, change_log: DataFrame) -> DataFrame:
        """Return the states in ``change_log`` newer than the table's, each with the ``stored`` row it replaces."""
        joined = with_stored_row(self.table, latest_states(change_log), ["txn_id"])
        return joined.filter(
            "stored.last_change_id IS NULL OR last_change_id > stored.last_change_id"
        )

    def merge(self, change_log: DataFrame) -> int:
        """Apply inserts, updates and deletes, and return the number of transactions that changed."""
        states = self.newer_states(change_log)
        if self.keep_deleted:
            return upsert(self.table, states.drop("stored"), ["txn_id"])
        effective_changes = states.filter("NOT deleted OR stored IS NOT NULL").drop(
            "stored"
        )
        return upsert(self.table, effective_changes, ["txn_id"], remove=col("deleted"))


class DailySummary:
    """Transaction count and revenue per merchant and day, updated incrementally from each change's delta.

    A batch must update two tables: the summary, and the transactions that record which day a changed
    row belonged to. The results for both are therefore staged first, as final values that can be
    upserted idempotently. If a run is interrupted, the next call completes the pending writes.
    """

    def __init__(self, warehouse: ParquetWarehouse, name: str = "DAILY_SUMMARY"):
        self.spark = warehouse.spark
        self.transactions = TransactionTable(warehouse, f"{name}_TXNS")
        self.table = warehouse.table(name, Layout.by_month("txn_date"))
        self._notes = Folder(self.spark, f"{warehouse.root}/_pending/{name}")
        self._pending_states = ParquetTable(self.spark, f"{self._notes.uri}/states")
        self._pending_days = ParquetTable(self.spark, f"{self._notes.uri}/days")

    def is_loaded(self) -> bool:
        """Return whether the full load of both tables has completed."""
        return self._notes.read_json("phase") in ("settled", "pending")

    def load(self, transactions: DataFrame) -> None:
        """Rebuild both tables from a full snapshot of the source."""
        self._notes.write_json("phase", "loading")
        daily_totals = _daily_totals(transactions.withColumn("txns", lit(1)))
        writes = [
            partial(self.transactions.load, transactions),
            partial(self.table.replace, daily_totals),
        ]
        run_concurrently(self.spark, writes)
        self._notes.write_json("phase", "settled")

    def apply(self, change_log: DataFrame) -> None:
        """Apply a batch of changes idempotently. Batches may arrive in any order."""
        self._finish_pending()
        if not self._pending_states.replace(self.transactions.newer_states(change_log)):
            return
        deltas = _daily_deltas(self._pending_states.read())
        updated_totals = with_stored_row(self.table, deltas, MERCHANT_DAY_KEY).select(
            *MERCHANT_DAY_KEY,
            (coalesce("stored.txns", lit(0)) + col("txns")).alias("txns"),
            to_money(to_money("stored.revenue") + col("revenue")).alias("revenue"),
        )
        self._pending_days.replace(updated_totals)
        self._notes.write_json("phase", "pending")
        self._finish_pending()

    def _finish_pending(self) -> None:
        if self._notes.read_json("phase") != "pending":
            return
        daily_totals = self._pending_days.read()
        states = self._pending_states.read().drop("stored")
        writes = [
            partial(
                upsert,
                self.table,
                daily_totals,
                MERCHANT_DAY_KEY,
                remove=col("txns") == 0,
            ),
            partial(upsert, self.transactions.table, states, ["txn_id"]),
        ]
        run_concurrently(self.spark, writes)
        self._notes.write_json("phase", "settled")


def _daily_deltas(states: DataFrame) -> DataFrame:
    """Compute the net change per merchant and day: the new states minus the rows they replace."""
    additions = states.filter("NOT deleted").selectExpr(
        *MERCHANT_DAY_KEY, "1 AS txns", "amount"
    )
    previous_states = states.select("stored.*").filter("NOT deleted")
    retractions = previous_states.selectExpr(
        *MERCHANT_DAY_KEY, "-1 AS txns", "-amount AS amount"
    )
    return _daily_totals(union_by_name([additions, retractions]))


def _daily_totals(df: DataFrame) -> DataFrame:
    by_merchant_day = df.groupBy(*MERCHANT_DAY_KEY)
    return by_merchant_day.agg(
        sum_counts("txns").alias("txns"), sum_money("amount").alias("revenue")
    )


def txn_change_merge(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse | None = None
) -> DataFrame:
    """Incrementally merge the change log into the stored transactions and return the current rows.

    The first run performs a full load of the store table. Change logs must be merged in order.
    """
    tables = RetailTables(spark, data_dir)
    transactions = TransactionTable(
        warehouse or create_scratch_warehouse(spark), keep_deleted=False
    )
    if not transactions.table.exists():
        transactions.load(tables.store())
    transactions.merge(tables.raw("sb_txn_changes"))
    return transactions.current()


def daily_summary_update(
    spark: SparkSession, data_dir: str, warehouse: ParquetWarehouse | None = None
) -> DataFrame:
    """Apply the change log to the stored totals per merchant and day, and return the updated totals.

    The first run builds the summary by aggregating the full store table.
    """
    tables = RetailTables(spark, data_dir)
    summary = DailySummary(warehouse or create_scratch_warehouse(spark))
    if not summary.is_loaded():
        summary.load(tables.store())
    summary.apply(tables.raw("sb_txn_changes"))
    return summary.table.read()


MERGED_TRANSACTIONS_SQL = """
SELECT txn_id, consumer_id, txn_date, amount, merchant_id, CAST(NULL AS BIGINT) AS last_change_id
FROM sb_txns WHERE txn_id NOT IN (SELECT txn_id FROM sb_txn_changes)
UNION ALL
SELECT txn_id, consumer_id, txn_date, amount, merchant_id, change_id
FROM sb_txn_changes
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC) = 1 AND op <> 'D'
"""

DAILY_SUMMARY_SQL = f"""
SELECT merchant_id, txn_date, count(*) AS txns, {total("amount")} AS revenue
FROM ({MERGED_TRANSACTIONS_SQL}) GROUP BY merchant_id, txn_date
"""
