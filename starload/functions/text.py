"""Text normalisation that does not depend on locale or Unicode tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    unhex,
    when,
)


def folded(text: Column | str) -> Column:
    """Trim spaces and lower-case the ASCII letters; blank text becomes null."""
    return translate(nullif(trim(text), lit("")), ascii_uppercase, ascii_lowercase)


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def extract_digits(text: Column | str) -> Column:
    """Return the ASCII digits in the text, or null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def quoted(name: str) -> str:
    """Quote a column name that comes from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def pack_key(name: str) -> Column:
    """Encode a string key as binary without collisions. A lowercase UUID takes 16 bytes instead of 36."""
    key = col(name).cast("string")
    is_uuid = key.rlike(
        r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
    )
    # The 17-byte prefix makes other keys longer than any packed UUID, so they cannot collide with one.
    prefixed_key = concat(lit(bytes(17)), key.cast("binary"))
    return when(is_uuid, unhex(replace(key, lit("-")))).otherwise(prefixed_key)
