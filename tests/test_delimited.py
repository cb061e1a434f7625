import random
from datetime import date, datetime

import pytest

from starload.functions.frames import create_local_df
from starload.quality.feed_files import audit_files
from starload.session import session_settings
from starload.sources.delimited import FeedFiles, FeedLines
from starload.sources.inferred import describe_columns, infer_types, read_inferred_csv
from starload.sources.origin import FILE_NAME
from tests.support import assert_rows, get_executed_plan


@pytest.fixture(params=["files", "lines"])
def feed_of(request, spark, tmp_path):
    """Provide a factory that builds a feed from ``{file name: text}``, backed by files or a DataFrame of lines."""

    def make_feed(files: dict[str, str], delimiter: str = "|"):
        if request.param == "lines":
            rows = [
                (name, line_no, line)
                for name, text in files.items()
                for line_no, line in enumerate(text.splitlines())
            ]
            lines_df = create_local_df(
                spark, reversed(rows), "file_name string, line_no bigint, line string"
            )
            return FeedLines.from_table(lines_df, delimiter)
        for name, text in files.items():
            (tmp_path / name).write_text(text, encoding="utf-8")
        return FeedFiles(spark, str(tmp_path), delimiter)

    return make_feed


def test_preserves_raw_field_values(feed_of):
    text = (
        '\n  \nid|name|zip\n1|"a|b"|00501\n2||\n\n3|""| 7 \n4|short\n'
        '5|"say \\"é\\""|9|extra\nid|name|zip\n#6| |\n'
    )
    records_df, rejected_df = feed_of({"a b+%41.csv": text}).accept(
        ["id", "name", "zip"]
    )
    expected = [
        ("1", "a|b", "00501"),
        ("2", None, None),
        ("3", None, " 7 "),
        ("4", "short", None),
        ("5", 'say "é"', "9"),
        ("id", "name", "zip"),
        ("#6", " ", None),
    ]
    assert_rows(records_df, [("a b+%41.csv", *row) for row in expected])
    assert rejected_df.isEmpty()


@pytest.mark.parametrize("delimiter", ["|", "::"])
def test_random_records_round_trip_across_file_splits(spark, feed_of, delimiter):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('ab0 |:,"é🍼#', k=rng.randrange(6))) for _ in range(3)]
        + [str(i)]
        for i in range(600)
    ]
    rows.append(["x|" * 20_000, "", "", "long"])

    def format_field(field: str) -> str:
        needs_quotes = set(field) & set('"' + delimiter) or rng.random() < 0.2
        return '"' + field.replace('"', '\\"') + '"' if needs_quotes else field

    text = "\n".join(
        [
            delimiter.join("abcd"),
            *(delimiter.join(map(format_field, row)) for row in rows),
        ]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        feed = feed_of({"f.csv": text}, delimiter)
        assert_rows(
            feed.accept(list("abcd")).records.drop(FILE_NAME),
            [[v or None for v in row] for row in rows],
        )
        assert_rows(
            audit_files(feed, list("abcd")), [("f.csv", "exact", len(rows), 0, 0, 0)]
        )


def test_very_wide_record_does_not_fail_read(feed_of):
    records_df, _ = feed_of({"f.csv": "a|b\n" + "x|" * 30_000}).accept(["a", "b"])
    assert_rows(records_df, [("f.csv", "x", "x")])


SCHEMA_DRIFT_FILES = {
    "1.csv": "a|b\n1|2\n",
    "2.csv": "b|a\n4|3\n4\n4|3|\n",
    "3.csv": '"A"| B ||new|a\n5|6|x|7|y|z\n',
    "4.csv": "a|b|\n",
    "5.csv": " \n\n",
}


def test_header_mismatch_rejects_entire_file(feed_of):
    records_df, rejected_df = feed_of(SCHEMA_DRIFT_FILES).accept(["a", "b"])
    assert_rows(records_df, [("1.csv", "1", "2")])
    headers = [
        ("2.csv", "b|a"),
        ("3.csv", '"A"| B ||new|a'),
        ("4.csv", "a|b|"),
        ("5.csv", None),
    ]
    assert_rows(rejected_df.select("file_name", "header"), headers)


def test_file_arriving_mid_read_does_not_bypass_header_validation(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a|b\n1|2\n")
    feed = FeedFiles(spark, str(tmp_path))
    (tmp_path / "2.csv").write_text("b|a\n4|3\n")
    assert_rows(feed.accept(["a", "b"]).records, [("1.csv", "1", "2")])


def test_accepting_many_files_does_not_shuffle_records(spark, tmp_path):
    for i in range(24):
        (tmp_path / random.randbytes(100).hex()).write_text(
            "a|b\n1|2\n" if i else "b|a\n4|3\n"
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        records_df, _ = FeedFiles(spark, str(tmp_path)).accept(["a", "b"])
        plan = get_executed_plan(records_df)
    assert (
        plan.count("FileScan csv") == 1
        and "LeftAnti" in plan
        and "hashpartitioning" not in plan
    )
    assert records_df.count() == 23


def test_align_maps_columns_by_file_header(feed_of):
    aligned_df = feed_of(SCHEMA_DRIFT_FILES).align().drop(FILE_NAME)
    assert aligned_df.columns == ["a", "b", "new"]
    assert_rows(
        aligned_df,
        [
            ("1", "2", None),
            ("3", "4", None),
            (None, "4", None),
            ("3", "4", None),
            ("5", "6", "7"),
        ],
    )


def test_audit_classifies_headers_and_counts_malformed_records(feed_of):
    expected = [
        ("1.csv", "exact", 1, 0, 0, 0),
        ("2.csv", "compatible", 3, 1, 1, 0),
        ("3.csv", "changed", 1, 0, 1, 0),
        ("4.csv", "changed", 0, 0, 0, 0),
        ("5.csv", "none", 0, 0, 0, 2),
    ]
    assert_rows(audit_files(feed_of(SCHEMA_DRIFT_FILES), ["a", "b"]), expected)


def test_inferred_type_fits_all_column_values(spark):
    cases = [
        ("int", ["00501", "-2147483648"]),
        ("bigint", ["1", "2147483648"]),
        ("double", ["1", "2.50"]),
        ("double", ["1", "9" * 30]),
        ("boolean", ["TRUE", "false"]),
        ("date", ["2024-02-29", None]),
        ("timestamp_ntz", ["2024-02-29", "2024-01-02 03:04:05"]),
        ("string", ["2023-02-29", "2024-02-29"]),
        ("string", ["2024-02-29", "2024"]),
        ("string", ["true", "1"]),
        ("string", [None, None]),
    ]
    schema = ", ".join(f"c{i} string" for i in range(len(cases)))
    raw_df = create_local_df(spark, zip(*(values for _, values in cases)), schema)
    assert list(infer_types(raw_df).values()) == [type_ for type_, _ in cases]


def test_inferred_csv_uses_header_of_first_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "zip,a.b,day,seen\n00501,1,2024-01-02,2023-03-12 02:30:00\n"
    )
    (tmp_path / "b.csv").write_text("other\nx\n")
    (tmp_path / "c.csv").write_text("zip,a.b,day,seen\n501,1.5\n")
    typed_df, rejected_df = read_inferred_csv(spark, str(tmp_path))
    assert_rows(
        typed_df,
        [
            (501, 1.0, date(2024, 1, 2), datetime(2023, 3, 12, 2, 30)),
            (501, 1.5, None, None),
        ],
    )
    assert_rows(rejected_df.select("file_name"), [("b.csv",)])
    assert_rows(
        describe_columns(typed_df),
        [
            (1, "zip", "int", 2, 1),
            (2, "a.b", "double", 2, 2),
            (3, "day", "date", 1, 1),
            (4, "seen", "timestamp", 1, 1),
        ],
    )
