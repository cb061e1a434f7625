"""Generate a copy of the smallest raw tables with as many edge cases as their key constraints allow.

All injected values are synthetic test data: nulls, duplicate rows, hot keys and malformed text.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starload.retail.tables import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "sb_txns": {"txn_id", "created_at"},
    "sb_txn_changes": {"change_id", "changed_at", "op", "txn_id"},
    "txn_fct": {"id"},
    "merchants": {"id"},
    "products": {"id"},
    "feed_lines": {"folder", "file_name", "line_no", "line"},
    "profile_files": {"file_name", "body"},
}
TABLES_ALLOWING_DUPLICATES = (
    "ol_txns",
    "cp_registrations",
    "sb_txn_changes",
    "txn_fct",
)
SKEWED_COLUMNS = {
    "sb_txns": ("consumer_id", "merchant_id", "receipt_id"),
    "ol_txns": ("txn_id", "consumer_id"),
    "cp_registrations": ("consumer_id", "postal_code", "email"),
    "sb_txn_changes": ("txn_id",),
    "txn_fct": ("txn_id", "merchant_id"),
}
EDGE_CASE_IDS = [
    "",
    " ",
    "007",
    " 7 ",
    "7\n",
    "\t7",
    "-7",
    "+7",
    "7.0",
    "1e3",
    "٧",
    "9" * 18,
    "9" * 19,
]
EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "2023-01-01 24:00:00",
    "2023-01-01T00:00:00",
    "2023-01-01",
]
EDGE_CASE_VALUES = {
    "ol_txns": {
        "txn_id": EDGE_CASE_IDS,
        "consumer_id": EDGE_CASE_IDS,
        "amount": [
            "-0",
            "1.",
            ".5",
            "1.234",
            "NaN",
            "12,50",
            "9" * 16 + ".99",
            "9" * 17,
            "  ",
        ],
        "txn_date": [
            "0000-01-01",
            "0001-01-01",
            "9999-12-31",
            "2023-02-29",
            "2024-02-29",
            "2023-1-1",
            "2023",
        ],
        "sent_at": [
            *EDGE_CASE_TIMESTAMPS,
            "0001-01-01 00:00:00",
            "9999-12-31 23:59:59",
        ],
        "memo": ["", " ", "é" * 40_000],
    },
    "cp_registrations": {
        "consumer_id": EDGE_CASE_IDS,
        "updated_at": EDGE_CASE_TIMESTAMPS,
        "child_birth_year": ["-5", "0", "1999", "999999999", "2024", "x"],
        "country": ["", "us", " US", "UNREGISTERED", "\uffff", "🍼"],
    },
    "sb_txns": {
        "amount": [Decimal("9" * 16 + ".99")] * 12,
        "created_at": [
            datetime(2023, 3, 12, 2, 30),
            datetime(2024, 1, 1),
            datetime(2024, 2, 1),
        ],
        "tender": ["card", "CARD ", ""],
    },
    "sb_txn_changes": {"op": ["d", "X", ""]},
}
EDGE_CASE_FILES = {
    ("ol", "_only blanks.csv"): ["", "  "],
    ("ol", "late+header%20.csv"): [
        " ",
        "",
        "<header>",
        "<header>",
        "#1|2",
        '""',
        "|||||||||",
        ' | |"a|\\"b\\""',
    ],
    ("ol", "drifted.csv"): ['"TXN_ID"|| Memo |memo|a.b|ins_ts', "1|2|3|4|5|6|7", "8"],
    ("1cp", "only header.csv"): ["consumer_id|"],
}
EDGE_CASE_PROFILES = {
    "blank.json": " ",
    "null.json": "null",
    "mixed.json": '[{"consumer_id": 7, "erase": true}, null]',
    "cut.json": '[{"consumer_id": 4000000001, "erase": true}, {"consumer_id":',
    "one.json": """{"consumer_id": " 007",
                    "consents": [{"channel": " EMAIL ", "granted": true}, {"channel": " "}]}""",
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        # Deduplicate now and add duplicates last, so rows sharing a log position or posting number stay identical.
        rows = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        for column in SKEWED_COLUMNS.get(name, ()):
            hot_key = next(row[column] for row in rows if row[column] is not None)
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_key
        for column in table.column_names:
            if column not in NON_NULLABLE_COLUMNS.get(name, ()):
                for row in rng.sample(rows, len(rows) // 30):
                    row[column] = None
        for column, values in EDGE_CASE_VALUES.get(name, {}).items():
            for row, value in zip(rng.sample(rows, len(values)), values):
                row[column] = value
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rows += _extra_rows(name)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _extra_rows(table_name: str) -> list[dict]:
    if table_name == "profile_files":
        return [
            {"file_name": name, "body": body}
            for name, body in EDGE_CASE_PROFILES.items()
        ]
    if table_name != "feed_lines":
        return []
    header = SCHEMAS["ol_txns"].replace(" string", "").replace(", ", "|")
    return [
        {
            "folder": folder,
            "file_name": name,
            "line_no": 150_000 * index - 9,
            "line": line.replace("<header>", header),
        }
        for (folder, name), lines in EDGE_CASE_FILES.items()
        for index, line in enumerate(lines)
    ]
