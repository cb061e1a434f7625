"""DuckDB SQL equivalents of the shared raw table transformations.

Each job whose result can be specified exactly has a ``..._SQL`` reference query built on these helpers.
Reference queries are written for clarity rather than scale, and the tests compare job output against them.
"""

from collections.abc import Mapping

from starload.functions.typed import TypeFormat
from starload.retail.tables import ONLINE_FORMATS, REGISTRATION_FORMATS

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMAT_SPECS = {
    "id": ("[0-9]{1,18}", "BIGINT"),
    "int": ("-?[0-9]{1,9}", "INTEGER"),
    "amount": ("-?[0-9]{1,16}([.][0-9]{1,2})?", "DECIMAL(18,2)"),
    "date": (_DATE_PATTERN, "DATE"),
    "time": (f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", "TIMESTAMP"),
}

IS_LATEST_EDIT = """row_number() OVER (
        PARTITION BY consumer_id
        ORDER BY updated_at DESC NULLS LAST, consumer_name DESC NULLS LAST,
                 country DESC NULLS LAST, segment DESC NULLS LAST) = 1"""


def cast_sql(expr: str, type_format: TypeFormat) -> str:
    """Build SQL that casts a feed string to its target type, or to null if it is invalid."""
    pattern, sql_type = _FORMAT_SPECS[type_format.name]
    trimmed = f"trim({expr}, ' ')"
    is_valid = f"regexp_full_match({trimmed}, '{pattern}')"
    if pattern.startswith(_DATE_PATTERN):
        is_valid += f" AND {trimmed} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({trimmed} AS {sql_type}) END"


def total(amount_expr: str) -> str:
    """Build SQL that sums the non-null amounts, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount_expr}), 0) AS DECIMAL(28,2))"


def month(date_expr: str) -> str:
    """Build SQL that truncates a date to the first day of its month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def normalize_text_sql(expr: str) -> str:
    """Build SQL that trims spaces and lowercases ASCII letters."""
    return f"translate(trim({expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _cast_columns_sql(formats: Mapping[str, TypeFormat | None]) -> str:
    return ", ".join(
        f"{cast_sql(name, fmt)} AS {name}" if fmt else name
        for name, fmt in formats.items()
    )


def build_source_ctes(
    online_feed: str = "ol_txns", registration_feed: str = "cp_registrations"
) -> str:
    """Build the source CTEs: online, registrations, transactions, purchases, profiles and children."""
    return f"""
online AS (SELECT {_cast_columns_sql(ONLINE_FORMATS)} FROM {online_feed}),
registrations AS (
    SELECT * FROM (SELECT {_cast_columns_sql(REGISTRATION_FORMATS)} FROM {registration_feed})
    WHERE consumer_id IS NOT NULL),
transactions AS (
    SELECT 'SB' AS feed, txn_id, consumer_id, merchant_id, product_id, txn_date, amount FROM sb_txns
    UNION ALL
    SELECT 'OL', txn_id, consumer_id, merchant_id, product_id, txn_date, amount FROM online),
purchases AS (
    SELECT * FROM transactions WHERE consumer_id IS NOT NULL AND txn_date IS NOT NULL AND amount > 0),
profiles AS (
    SELECT consumer_id, consumer_name, country, segment, updated_at FROM registrations
    QUALIFY {IS_LATEST_EDIT}),
children AS (
    SELECT consumer_id, child_no, child_birth_year FROM registrations WHERE child_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consumer_id, child_no
        ORDER BY updated_at DESC NULLS LAST, child_birth_year DESC NULLS LAST) = 1)"""


SOURCE_CTES = build_source_ctes()

# CTEs that parse the pipe-delimited files in feed_lines into headers and records (lists of fields).
FEED_FILE_CTES = r"""
split_lines AS (
    SELECT folder, file_name, line,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_no) = 1 AS is_header,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || '|', '("(?:[^"\\]|\\.)*"|[^|]*)\|', 1)] AS fields
    FROM feed_lines WHERE trim(line, ' ') <> ''),
headers AS (SELECT folder, file_name, line AS header, fields AS names FROM split_lines WHERE is_header),
records AS (
    SELECT folder, file_name, header, names, fields
    FROM split_lines JOIN headers USING (folder, file_name) WHERE NOT is_header)"""


def accepted_records_sql(folder: str, columns: list[str]) -> str:
    """Build a query over ``FEED_FILE_CTES`` for records in files whose header is exactly ``columns``."""
    fields = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(columns, start=1)
    )
    header = "|".join(columns)
    return f"SELECT file_name, {fields} FROM records WHERE folder = '{folder}' AND header = '{header}'"
