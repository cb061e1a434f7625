"""End-to-end pipeline tests on a synthetic corpus (including synthetic toxic text) and on empty tables."""

import random

import pytest

import corpus_pipeline
from starload.functions.frames import create_local_df
from starload.llm import reports
from starload.llm.__main__ import REPORTS, main
from starload.storage.scratch import materialize
from tests.llm.corpora import apply_random_edits, random_text
from tests.llm.test_tokens import load_tiktoken_encoding
from tests.support import assert_rows

# The trailing document columns deliberately collide with column names that the stages compute.
SCHEMAS = {
    "documents": "doc_id bigint, text string, n_chars bigint, score string, n_removed string, `a.b` int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(spark, folder, **rows) -> str:
    for name, schema in SCHEMAS.items():
        create_local_df(spark, rows.get(name, []), schema).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(8)
    original = random_text(rng, 300)
    passage = random_text(rng, 60)
    item = random_text(rng, 25)
    clean = {doc_id: random_text(rng, 60) for doc_id in range(60)}
    clean |= {60: None, 61: "", None: random_text(rng, 9_000)}
    toxic = {
        doc_id: f"{random_text(rng, 30)} dolt dolt {random_text(rng, 9)} dolt"
        for doc_id in range(100, 115)
    }
    duplicates = {201: original, 202: apply_random_edits(rng, original, 2)}
    unique_prefixes = {300: random_text(rng, 80) + "1", 301: random_text(rng, 80) + "2"}
    with_passage = {
        doc_id: text + passage for doc_id, text in unique_prefixes.items()
    } | {302: passage}
    contaminated = {400: f"{random_text(rng, 50)} {item}"}
    texts = clean | toxic | {200: original} | duplicates | with_passage | contaminated

    def to_rows(texts_by_id: dict) -> list[tuple]:
        return [
            (doc_id, text, text and len(text) or None, "mine", None, 1)
            for doc_id, text in texts_by_id.items()
        ]

    labels = [(doc_id, None, int(doc_id in toxic)) for doc_id in clean | toxic]
    duplicate_rows = to_rows({200: original})
    tables = {
        "documents": to_rows(texts) + duplicate_rows,
        "labels": labels,
        "benchmark": [(1, item)],
    }
    folder = write_corpus(spark, tmp_path, **tables)
    retained = clean | {200: original} | unique_prefixes
    expected = [
        to_rows(retained | duplicates | with_passage | contaminated) + duplicate_rows,
        to_rows(retained | with_passage | contaminated),
        to_rows(retained | contaminated),
        to_rows(retained),
    ]
    encode = load_tiktoken_encoding().encode_ordinary
    token_ids = {doc_id: encode(text or "") for doc_id, text in retained.items()}
    expected.append(
        [(doc_id, tokens, len(tokens), True) for doc_id, tokens in token_ids.items()]
    )

    docs = reports.read_table(spark, folder, "documents")
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected, strict=True):
        docs = materialize(stage(spark, docs, folder))
        assert_rows(docs, expected_rows)


def test_drops_documents_sharing_a_short_benchmark_excerpt(spark, tmp_path):
    rng = random.Random(9)
    item = random_text(rng, 80)
    folder = write_corpus(spark, tmp_path, benchmark=[(1, item)])
    excerpts = [" ".join(item.split()[20 : 20 + size]) for size in [12] + [13] * 200]
    texts = (
        f"{random_text(rng, 20 + i % 16)} {text} {random_text(rng, 30)}"
        for i, text in enumerate(excerpts)
    )
    docs = create_local_df(spark, enumerate(texts), "doc_id bigint, text string")
    assert_rows(
        corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).select("doc_id"),
        [(0,)],
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def null_folder(spark, tmp_path_factory):
    null_rows = {
        name: [[None] * len(schema.split(","))] * 2 for name, schema in SCHEMAS.items()
    }
    return write_corpus(spark, tmp_path_factory.mktemp("nulls"), **null_rows)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        reports.quality_scores,
        reports.quality_verdicts,
        reports.repeated_windows,
        reports.stored_tokens,
        reports.token_counts,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize("report", REPORTS)
def test_reports_include_all_null_rows(spark, null_folder, report):
    assert [row.doc_id for row in report(spark, null_folder).collect()] == [None, None]


def test_report_runs_from_cli(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, documents=[(1, "one two", None, None, None, None)]
    )
    main(["token_counts", folder, "--output", f"{folder}/counts"])
    assert_rows(spark.read.parquet(f"{folder}/counts"), [(1, 7, 2, False)])
