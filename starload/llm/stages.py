"""Sequential stage execution with support for resuming an interrupted run.

Each stage attempt writes to its own Parquet folder, which is committed by recording it in the journal.
Output from failed attempts is therefore never read, and nothing has to be overwritten.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starload.functions.frames import create_local_df
from starload.jvm import qualified_uri
from starload.llm.reports import read_table
from starload.storage.files import Folder
from starload.storage.scratch import observe, scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_JOURNAL_FILE = "_stages.json"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], input_dir: str, work_dir: str
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``input_dir``, skipping those completed in ``work_dir``.

    Raises ``ValueError`` if ``work_dir`` holds a run with a different input folder or different stages.
    Changes to the input data are not detected, so use a new ``work_dir`` after modifying the tables.
    """
    work_folder = Folder(spark, work_dir)
    source_uri = qualified_uri(spark, input_dir)
    journal = work_folder.read_json(_JOURNAL_FILE) or {
        "source": source_uri,
        "finished": [],
    }
    finished = journal["finished"]
    expected_names = [name for name, _ in stages[: len(finished)]]
    if (
        journal["source"] != source_uri
        or [entry["stage"] for entry in finished] != expected_names
    ):
        raise ValueError(
            f"{work_folder.uri} holds a run of other tables or other stages"
        )

    def read_latest_output() -> DataFrame:
        if not finished:
            return read_table(spark, input_dir, "documents")
        return spark.read.parquet(f"{work_folder.uri}/{finished[-1]['folder']}")

    for name, stage in stages[len(finished) :]:
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        with scratch_scope(spark):
            output_df, observation = observe(
                stage(spark, read_latest_output(), input_dir)
            )
            output_df.write.parquet(f"{work_folder.uri}/{attempt_dir}")
        finished.append(
            {"stage": name, "rows": observation.get["rows"], "folder": attempt_dir}
        )
        work_folder.write_json(_JOURNAL_FILE, journal)
    return read_latest_output()


def finished_stages(spark: SparkSession, work_dir: str) -> DataFrame:
    """List each finished ``stage`` in order, with its output row count (``rows``) and output ``path``."""
    work_folder = Folder(spark, work_dir)
    finished = (work_folder.read_json(_JOURNAL_FILE) or {}).get("finished", [])
    rows = [
        (entry["stage"], entry["rows"], f"{work_folder.uri}/{entry['folder']}")
        for entry in finished
    ]
    return create_local_df(spark, rows, "stage string, rows bigint, path string")
