"""Incremental extraction that stages each new source row exactly once."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from starload.functions.text import quoted
from starload.storage.files import Folder
from starload.storage.staging import StagingArea


class IncrementalExtract:
    """Appends rows created at or after the saved watermark to a staged dataset.

    A run extracts rows created before the start of its load date, which becomes the next watermark. With
    ``to_latest``, there is no upper bound and the watermark is set just past the latest row. This is only
    safe for sources without late-arriving data.

    Each run overwrites the whole partition for its load date, so retries are idempotent.
    If a run fails before saving its watermark, the next run completes it.
    """

    def __init__(
        self,
        staging: StagingArea,
        name: str,
        created_column: str,
        to_latest: bool = False,
    ):
        self.staging = staging
        self.name = name
        self._created = col(quoted(created_column))
        self._to_latest = to_latest
        self._marks = staging.control_folder("marks", name)
        self._attempts = staging.control_folder("attempts", name)

    @property
    def mark(self) -> datetime | None:
        """The current watermark. All rows created before it have been staged."""
        completed_date = _latest_checkpoint_date(self._marks)
        saved_watermark = (
            completed_date and self._marks.read_json(completed_date.isoformat())["mark"]
        )
        return saved_watermark and datetime.fromisoformat(saved_watermark)

    def run(self, source_df: DataFrame, load_date: date) -> int:
        """Stage new rows, save the watermark and return the row count. Completed dates are skipped."""
        if load_date <= (_latest_checkpoint_date(self._marks) or date.min):
            return 0
        row_count = self.write_rows(source_df, load_date)
        watermark = (
            self._past_newest(load_date)
            if self._to_latest
            else datetime.combine(load_date, time())
        )
        self._marks.write_json(
            load_date.isoformat(), {"mark": watermark and watermark.isoformat()}
        )
        return row_count

    def write_rows(self, source_df: DataFrame, load_date: date) -> int:
        """Stage new rows without saving this run's watermark. The time filter is pushed down to the source."""
        last_attempt_date = _latest_checkpoint_date(self._attempts)
        if last_attempt_date is None and self.staging.holds(self.name):
            raise ValueError(
                f"{self.name} was staged in full, so increments would repeat its rows"
            )
        if last_attempt_date not in (None, load_date):
            self.run(source_df, last_attempt_date)
        if load_date <= (_latest_checkpoint_date(self._marks) or date.min):
            return 0
        self._attempts.write_json(load_date.isoformat(), {})
        return self.staging.stage(
            self.name, self._new_rows(source_df, load_date), load_date, increment=True
        )

    def _new_rows(self, source_df: DataFrame, load_date: date) -> DataFrame:
        """Filter to new rows. A null creation time fails the load, since no run would ever extract that row."""
        is_new = lit(True)
        is_undated = self._created.isNull()
        if watermark := self.mark:
            is_new &= self._created >= _timestamp_ntz_literal(watermark)
        if not self._to_latest:
            is_new &= self._created < _timestamp_ntz_literal(load_date)
        error_expr = raise_error(lit(f"{self.name} has a row without a creation time"))
        return source_df.filter(is_new | is_undated).filter(
            when(is_undated, error_expr).otherwise(True)
        )

    def _past_newest(self, load_date: date) -> datetime | None:
        staged_df = self.staging.read(self.name, load_date)
        max_created_at = staged_df.agg(
            F.max(self._created.cast("timestamp_ntz"))
        ).first()[0]
        return (
            max_created_at + timedelta(microseconds=1) if max_created_at else self.mark
        )


def _timestamp_ntz_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")


def _latest_checkpoint_date(checkpoints: Folder) -> date | None:
    """Return the latest date with a checkpoint, ignoring files left empty by an interrupted write."""
    names = (
        name
        for name in reversed(checkpoints.entries())
        if checkpoints.read_json(name) is not None
    )
    return next(map(date.fromisoformat, names), None)
