"""Money, count and date/time expressions shared by loads and reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_micros, trunc

MONEY_TYPE = "decimal(28,2)"
MICROS_PER_SECOND = 1_000_000


def to_money(amount: Column | str) -> Column:
    """Cast the amount to the exact decimal ``MONEY_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return to_money(F.sum(amount))


def sum_counts(counts: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if there are none."""
    return coalesce(F.sum(counts), lit(0))


def start_of_month(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def start_of_day(day: date) -> Column:
    """Return midnight as a ``timestamp_ntz``, which supports filter pushdown to Parquet and JDBC scans."""
    return lit(day).cast("timestamp_ntz")


def interval_to_micros(duration: Column) -> Column:
    """Return the exact length of a day-time interval in microseconds."""
    return (duration.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def as_utc_timestamp(column_name: str) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, independent of the session time zone and DST."""
    since_epoch = col(column_name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(interval_to_micros(since_epoch))
