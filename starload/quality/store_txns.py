"""Data quality checks for the store database: missing rows, duplicates, invalid refunds, ledger mismatches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    col,
    count,
    datediff,
    expr,
    inline,
    lit,
    when,
)

from starload.functions.frames import union_by_name
from starload.functions.measures import interval_to_micros, to_money
from starload.operators.joins import null_safe_semi_join, salted_join
from starload.operators.ordered import OrderedGroups, previous_row, running_total
from starload.retail.tables import RetailTables
from starload.storage.scratch import materialize_with_metrics

DUPLICATE_SALE_KEY = ["consumer_id", "merchant_id", "product_id", "amount"]
ARRIVAL_ORDER = ["created_at", "txn_id"]


def find_sequence_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return one row per contiguous range of values missing from an integer key.

    Each block of 64 consecutive ids is packed into a bitmap before the shuffle, so a dense key shuffles
    and sorts 1/64 of its rows. Each block only needs the last id of the previous block.
    """
    blocks, metrics = materialize_with_metrics(
        df.select(col(key).cast("bigint").alias("id"))
        .groupBy(expr("id & -64").alias("start"))
        .agg(expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT)))").alias("bits"))
    )
    ids = expr(
        "transform(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1), bit -> start + bit)"
    )
    unpacked = blocks.withColumn("ids", ids).withColumn("last_id", array_max("ids"))
    ordered_blocks = OrderedGroups(blocks, [], ["start"], metrics["rows"])
    with_previous = ordered_blocks.calculate(unpacked, before=previous_row("last_id"))
    adjacent_ids = arrays_zip(array_prepend("ids", col("before.last_id")), "ids")
    return (
        with_previous.select(inline(adjacent_ids).alias("previous", "id"))
        .filter("previous < id AND previous + 1 < id")
        .selectExpr(
            "previous + 1 AS gap_start",
            "id - 1 AS gap_end",
            "id - 1 - previous AS missing",
        )
    )


def find_duplicate_postings(
    store_txns: DataFrame, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find rows created at most ``within`` after another with the same ``DUPLICATE_SALE_KEY``."""
    sales = store_txns.select(*DUPLICATE_SALE_KEY, *ARRIVAL_ORDER).dropna(
        subset=DUPLICATE_SALE_KEY
    )
    groups = OrderedGroups(sales, DUPLICATE_SALE_KEY, ARRIVAL_ORDER)
    with_previous = groups.calculate(sales, before=previous_row(*ARRIVAL_ORDER))
    gap = col("created_at") - col("before.created_at")
    return with_previous.filter(gap <= lit(within)).select(
        "txn_id",
        col("before.txn_id").alias("previous_txn_id"),
        "consumer_id",
        "amount",
        interval_to_micros(gap).alias("gap_micros"),
    )


def match_refunds(store_txns: DataFrame) -> DataFrame:
    """Join each refund to its sale, add the running refund total, and flag 'ok', 'exceeds' or 'no_sale'."""
    refunds = store_txns.filter("refund_of IS NOT NULL").select(
        "refund_of", *ARRIVAL_ORDER, "txn_date", "amount"
    )
    groups = OrderedGroups(refunds, ["refund_of"], ARRIVAL_ORDER)
    sales = store_txns.selectExpr(
        "txn_id AS refund_of", "struct(txn_date, amount) AS sale"
    )
    # Few sales are ever refunded, so filtering to those first can avoid shuffling the rest.
    sales = null_safe_semi_join(sales, refunds, ["refund_of"])
    refunds = groups.calculate(refunds, refunded=running_total(F.abs("amount")))
    refunded = to_money("refunded")
    finding = when(col("sale").isNull(), "no_sale").when(
        refunded > col("sale.amount"), "exceeds"
    )
    return salted_join(refunds, sales, ["refund_of"], "left").select(
        "txn_id",
        "refund_of",
        col("sale.amount").alias("sale_amount"),
        datediff("txn_date", "sale.txn_date").alias("days_after"),
        refunded.alias("refunded_so_far"),
        finding.otherwise("ok").alias("finding"),
    )


def reconcile(store_txns: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return mismatches between card transactions and the deduplicated ledger postings.

    Uses a union and one aggregation instead of an outer join, so many postings for one id cause no join skew.
    """
    card_txns = store_txns.filter("tender = 'CARD'").selectExpr(
        "txn_id", "amount AS source_amount", "true AS is_card"
    )
    postings = (
        ledger.filter("txn_id IS NOT NULL").select("txn_id", "id", "amount").distinct()
    )
    txn_totals = (
        union_by_name([card_txns, postings])
        .groupBy("txn_id")
        .agg(
            F.max("is_card").alias("is_card"),
            F.max("source_amount").alias("source_amount"),
            F.sum("amount").alias("posted_amount"),
            count("id").alias("postings"),
        )
    )
    finding = (
        when(col("postings") == 0, "unposted")
        .when(col("is_card").isNull(), "no_card_txn")
        .when(~col("source_amount").eqNullSafe(col("posted_amount")), "amount_differs")
    )
    findings = txn_totals.select(
        "txn_id", finding.alias("finding"), "source_amount", "posted_amount", "postings"
    )
    return findings.filter("finding IS NOT NULL")


def txn_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction id sequence to detect rows missing from an extract."""
    return find_sequence_gaps(RetailTables(spark, data_dir).store(), "txn_id")


def double_posted_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate store transactions posted within a minute of each other."""
    return find_duplicate_postings(RetailTables(spark, data_dir).store())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each store refund to its sale, flagging unmatched refunds and over-refunds."""
    return match_refunds(RetailTables(spark, data_dir).store())


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every difference between the store's card transactions and the warehouse ledger."""
    tables = RetailTables(spark, data_dir)
    return reconcile(tables.store(), tables.raw("txn_fct"))


ID_GAPS_SQL = """
SELECT txn_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - txn_id - 1 AS missing
FROM (SELECT txn_id, lead(txn_id) OVER (ORDER BY txn_id) AS next_id FROM sb_txns)
WHERE next_id - 1 > txn_id
"""

DUPLICATE_POSTINGS_SQL = """
SELECT txn_id, lag(txn_id) OVER sale AS previous_txn_id, consumer_id, amount,
       epoch_us(created_at) - epoch_us(lag(created_at) OVER sale) AS gap_micros
FROM sb_txns
WHERE consumer_id IS NOT NULL AND merchant_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
WINDOW sale AS (PARTITION BY consumer_id, merchant_id, product_id, amount ORDER BY created_at, txn_id)
QUALIFY gap_micros <= 60000000
"""

MATCHED_REFUNDS_SQL = """
SELECT r.txn_id, r.refund_of, s.amount AS sale_amount, CAST(r.txn_date - s.txn_date AS INTEGER) AS days_after,
       CAST(coalesce(sum(abs(r.amount)) OVER earlier, 0) AS DECIMAL(28,2)) AS refunded_so_far,
       CASE WHEN s.txn_id IS NULL THEN 'no_sale' WHEN refunded_so_far > s.amount THEN 'exceeds'
            ELSE 'ok' END AS finding
FROM sb_txns r LEFT JOIN sb_txns s ON s.txn_id = r.refund_of
WHERE r.refund_of IS NOT NULL
WINDOW earlier AS (PARTITION BY r.refund_of ORDER BY r.created_at, r.txn_id)
"""

LEDGER_DIFFERENCES_SQL = """
WITH cards AS (SELECT txn_id, amount FROM sb_txns WHERE tender = 'CARD'),
posted AS (
    SELECT txn_id, CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(*) AS postings
    FROM (SELECT DISTINCT * FROM txn_fct) WHERE txn_id IS NOT NULL GROUP BY txn_id)
SELECT coalesce(c.txn_id, p.txn_id) AS txn_id,
       CASE WHEN p.txn_id IS NULL THEN 'unposted' WHEN c.txn_id IS NULL THEN 'no_card_txn'
            ELSE 'amount_differs' END AS finding,
       c.amount AS source_amount, p.amount AS posted_amount, coalesce(p.postings, 0) AS postings
FROM cards c FULL JOIN posted p ON c.txn_id = p.txn_id
WHERE c.txn_id IS NULL OR p.txn_id IS NULL OR c.amount IS DISTINCT FROM p.amount
"""
