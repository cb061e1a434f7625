"""Strict parsing of feed strings into typed values.

A plain cast is too lenient for feed data (it accepts ``1e3`` as an amount and ``2023`` as a date) and,
in ANSI mode, fails the job on malformed input. Here, values that don't match their format become null.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class TypeFormat:
    """The pattern a string must match, ignoring surrounding spaces, to be cast to ``sql_type``."""

    name: str
    sql_type: str
    pattern: str

    def sql(self, text: str) -> str:
        """Return SQL that validates and casts the SQL expression ``text``."""
        anchored_pattern = rf"\A *+{self.pattern} *+\z"
        return f"CASE WHEN {text} RLIKE r'{anchored_pattern}' THEN try_cast({text} AS {self.sql_type}) END"

    def __call__(self, text: str) -> Column:
        """Validate and cast the column named ``text``."""
        return expr(self.sql(text))


DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

ID = TypeFormat("id", "BIGINT", r"[0-9]{1,18}+")
INT = TypeFormat("int", "INT", r"-?[0-9]{1,9}+")
AMOUNT = TypeFormat("amount", "DECIMAL(18,2)", r"-?[0-9]{1,16}+(?:\.[0-9]{1,2})?")
DATE = TypeFormat("date", "DATE", DAY_PATTERN)
TIME = TypeFormat("time", "TIMESTAMP_NTZ", f"{DAY_PATTERN} {CLOCK_PATTERN}")

TYPE_FORMATS = (ID, INT, AMOUNT, DATE, TIME)


def cast_columns(df: DataFrame, formats: Mapping[str, TypeFormat | None]) -> DataFrame:
    """Cast each column that has a format, leaving the other columns unchanged."""
    return df.withColumns(
        {
            name: type_format(name)
            for name, type_format in formats.items()
            if type_format
        }
    )
