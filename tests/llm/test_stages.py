"""Test checkpointing and resuming a multi-stage pipeline run."""

import pytest

from starload.llm.stages import finished_stages, run_stages
from tests.llm.corpora import make_documents
from tests.support import assert_rows, data_files, with_failing_task


@pytest.fixture
def tables(spark, tmp_path):
    make_documents(spark, [(1, "a"), (2, None), (3, "c")]).write.parquet(
        f"{tmp_path}/tables/documents.parquet"
    )
    return f"{tmp_path}/tables"


def make_filter_stage(condition: str):
    return lambda spark, docs, tables: docs.filter(condition)


def breaking(spark, docs, tables):
    return with_failing_task(docs)


def test_failed_run_resumes_after_last_completed_stage(spark, tables, tmp_path):
    work_dir = f"{tmp_path}/work"
    assert finished_stages(spark, work_dir).isEmpty()
    with pytest.raises(Exception, match="boom"):
        run_stages(
            spark,
            [("texts", make_filter_stage("text IS NOT NULL")), ("late", breaking)],
            tables,
            work_dir,
        )
    (first_stage,) = finished_stages(spark, work_dir).collect()
    original_files = data_files(first_stage.path.removeprefix("file:"))

    resumed = run_stages(
        spark,
        [("texts", breaking), ("late", make_filter_stage("doc_id > 1"))],
        tables,
        work_dir,
    )
    assert_rows(resumed, [(3, "c")])
    assert_rows(
        finished_stages(spark, work_dir).drop("path"), [("texts", 2), ("late", 1)]
    )
    assert (
        original_files
        and data_files(first_stage.path.removeprefix("file:")) == original_files
    )
    assert_rows(
        run_stages(spark, [("texts", breaking), ("late", breaking)], tables, work_dir),
        [(3, "c")],
    )


def test_rejects_work_dir_from_run_with_different_tables_or_stages(
    spark, tables, tmp_path
):
    work_dir = f"{tmp_path}/work"
    stages = [("none", make_filter_stage("false"))]
    assert run_stages(spark, stages, tables, work_dir).columns == ["doc_id", "text"]
    for mismatched_args in (
        (stages, str(tmp_path)),
        ([("all", make_filter_stage("true"))], tables),
        ([], tables),
    ):
        with pytest.raises(ValueError, match="other tables or other stages"):
            run_stages(spark, *mismatched_args, work_dir)
