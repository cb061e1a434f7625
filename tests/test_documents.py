"""JSON ingestion tests. The malformed JSON is intentional."""

import gzip
import json
from datetime import datetime

from starload.retail.preferences import (
    CORRUPT_FILES_TABLE,
    get_current_consents,
    report_corrupt_files,
    scan_profiles,
)
from starload.sources.documents import CORRUPT_RECORD_COLUMN, parse_documents, read_json
from tests.support import assert_rows, make_raw_df

MALFORMED_DOCUMENTS = [
    '[{"consumer_id": 1},\n{"consumer_id":',
    "<html>",
    "null",
    "42",
    "[1]",
    "[{}, null]",
    "{'tags': []}",
]


def write_landing_files(landing_dir, *texts: str) -> str:
    for i, text in enumerate(texts):
        (landing_dir / f"{i}.json").write_text(text, encoding="utf-8")
    return str(landing_dir)


def test_nested_schema_is_inferred_from_all_files(spark, tmp_path):
    path = write_landing_files(
        tmp_path,
        '[{"id": 1, "tags": ["a"]},\n {"id": 2}]',
        '\ufeff{"id": 3,\n "home": {"size": 1.5}}',
    )
    records_df = read_json(spark, path)
    assert records_df.dtypes[:3] == [
        ("home", "struct<size:double>"),
        ("id", "bigint"),
        ("tags", "array<string>"),
    ]
    assert_rows(
        records_df.select("id", "home.size", "tags"),
        [(1, None, ["a"]), (2, None, None), (3, 1.5, None)],
    )


def test_reads_json_lines(spark, tmp_path):
    records_df = read_json(
        spark,
        write_landing_files(tmp_path, '{"id": 1}\n\n{"id"\n{"id": 2}'),
        multi_line=False,
    )
    assert_rows(
        records_df.select("id", CORRUPT_RECORD_COLUMN),
        [(1, None), (None, '{"id"'), (2, None)],
    )


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "0.json.gz").write_bytes(gzip.compress(b'[{"id": 1},\n{"id": 2}]'))
    assert_rows(
        read_json(spark, str(tmp_path), compressed=True).select("id"), [(1,), (2,)]
    )


def test_corrupt_file_yields_one_row_with_raw_text(spark, tmp_path):
    profiles_df = scan_profiles(
        spark,
        write_landing_files(tmp_path, *MALFORMED_DOCUMENTS, "[]", " \n", "", "{}"),
    )
    expected = [
        (f"{i}.json", True, *[None] * 5, text)
        for i, text in enumerate(MALFORMED_DOCUMENTS)
    ]
    assert_rows(
        profiles_df, [*expected, ("10.json", False, None, None, None, None, 0, None)]
    )


def test_truncated_or_malformed_files_yield_no_partial_records(spark):
    record = {
        "consumer_id": "1",
        "consents": [{"channel": "sms", "granted": True}, {"channel": "post"}],
    }
    valid_docs = [json.dumps(record), json.dumps([record, record])]
    corrupt_docs = [text[:end] for text in valid_docs for end in range(1, len(text))]
    corrupt_docs += [
        text.replace(*edit)
        for text in valid_docs
        for edit in (("true", "tru"), ('"post"', "post"))
    ]
    files_df = make_raw_df(
        spark, "profile_files", [{"body": text} for text in valid_docs + corrupt_docs]
    )
    parsed_df = parse_documents(
        files_df, "consumer_id string, consents array<struct<granted boolean>>"
    )
    assert_rows(
        parsed_df.filter("NOT broken OR records IS NOT NULL").select("body"),
        zip(valid_docs),
    )
    assert_rows(get_current_consents(files_df), [(1, "sms", True, None, 3)])


def test_type_mismatch_in_one_file_does_not_affect_others(spark, tmp_path):
    valid = """[{"consumer_id": 900000000000000001, "address": {"city": " K\\u00f6ln", "postal_code": "007"},
                 "tags": ["b", "a", "b"], "consents": [{"channel": "sms"}, {}]},
                {"consumer_id": " 012", "tags": [], "consents": null}]"""
    mismatched = (
        '{"consumer_id": 1.5e300, "address": "none", "tags": "x", "consents": 3}'
    )
    profiles_df = scan_profiles(
        spark, write_landing_files(tmp_path, valid, mismatched)
    ).filter("file_name = '0.json'")
    assert_rows(
        profiles_df.select(
            "consumer_id", "city", "postal_code", "tags", "consent_count"
        ),
        [
            (900000000000000001, " Köln", "007", ["b", "a", "b"], 2),
            (12, None, None, [], 0),
        ],
    )


def test_field_names_are_case_sensitive(spark, tmp_path):
    capitalized_doc = '{"Tags": ["no"], "address": {"City": "no"}, "_file_name": "no"}'
    path = write_landing_files(
        tmp_path, capitalized_doc, '{"tags": ["yes"], "address": {"city": "yes"}}'
    )
    profiles_df = scan_profiles(spark, path).select("file_name", "tags", "city")
    assert_rows(profiles_df, [("0.json", None, None), ("1.json", ["yes"], "yes")])
    assert_rows(
        read_json(spark, path).select("Tags_2", "address.City_2"),
        [(["no"], "no"), (None, None)],
    )


def test_counts_empty_consents_when_no_file_has_populated_consents(spark, tmp_path):
    profiles_df = scan_profiles(
        spark, write_landing_files(tmp_path, '{"consents": [null, {}]}')
    )
    assert_rows(profiles_df.select("consent_count"), [(2,)])


def test_keeps_latest_consent_and_prefers_opt_out_on_ties(spark, warehouse):
    bodies = [
        """{"consumer_id": 1,
            "consents": [{"channel": " EMAIL", "granted": true, "at": "2023-01-02 00:00:00"}]}""",
        """[{"consumer_id": "01", "consents": [
             {"channel": "email", "granted": false, "at": "2023-01-02 00:00:00"},
             {"channel": "sms", "granted": false},
             {"channel": "sms", "granted": true, "at": "2020-01-01 00:00:00"},
             {"channel": "sms"}, {"channel": " ", "granted": true}, null]}]""",
        '[{"consumer_id": 2, "consents": [{"channel": "sms", "granted": true}]},',
    ]
    files_df = make_raw_df(
        spark,
        "profile_files",
        [{"file_name": str(i), "body": body} for i, body in enumerate(bodies)],
    )
    expected = [
        (1, "email", False, datetime(2023, 1, 2), 2),
        (1, "sms", True, datetime(2020, 1, 1), 2),
    ]
    assert_rows(get_current_consents(files_df), expected)
    assert report_corrupt_files(files_df, warehouse) == 1
    assert_rows(warehouse.read(CORRUPT_FILES_TABLE), [("2",)])
