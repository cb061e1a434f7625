"""Skew-resistant window calculations over groups of any size.

A regular window processes an entire group in one task. This module samples the data to find oversized
groups and splits them into consecutive chunks. Each chunk is windowed independently, then combined
with carry-over values from a small table of chunk summaries. Sampling only determines the chunk
boundaries; the result is exact.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from starload.session import get_shuffle_partitions
from starload.storage.scratch import materialize_with_metrics

# Below this chunk size, the overhead of splitting a group outweighs the benefit.
MIN_CHUNK_ROWS = 5_000
MAX_CHUNKS = 32_768
_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 16


class WindowCalculation(NamedTuple):
    """A window calculation decomposed into steps for chunked evaluation."""

    within: Callable[[WindowSpec], Column]
    """Computes the value within a single chunk."""
    summary: Callable[[Column], Column]
    """Aggregates a chunk into the summary that other chunks need, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a chunk's carry-over value from its group's summaries."""
    combine: Callable[[Column, Column], Column] = coalesce
    """Combines the chunk-local and carry-over values into the final value."""


def previous_row(*columns: str) -> WindowCalculation:
    """Compute a struct of the previous row's ``columns``, or null for a group's first row."""
    row_struct = struct(*columns)
    return WindowCalculation(
        lambda window: lag(row_struct).over(window),
        lambda sort_key: max_by(row_struct, sort_key),
        lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: str) -> WindowCalculation:
    """Compute a struct of the next row's ``columns``, or null for a group's last row."""
    row_struct = struct(*columns)
    return WindowCalculation(
        lambda window: lead(row_struct).over(window),
        lambda sort_key: min_by(row_struct, sort_key),
        lambda summary, window: lead(summary).over(window),
    )


def running_total(value: Column) -> WindowCalculation:
    """Compute the cumulative sum including the current row; null until the first non-null value."""
    return WindowCalculation(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local_sum, carry_sum: coalesce(
            local_sum + carry_sum, local_sum, carry_sum
        ),
    )


def last_non_null(value: Column) -> WindowCalculation:
    """Forward fill with the last non-null value up to and including the current row."""
    return WindowCalculation(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window, 0)),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


class OrderedGroups:
    """Rows grouped by ``key`` and sorted ascending by ``order``, which should be unique within a group.

    Chunk boundaries are sampled from ``rows`` and apply to any DataFrame with the same key and order
    columns. Null is a valid key value. With an empty key, all rows form one group. Pass ``row_count``,
    if known, to avoid an extra scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self._order = list(order)
        self._position = struct(*order)
        # With an empty key, use an expression that is always 0, because Spark cannot join on a literal.
        self._key = [col(name) for name in key] or [pmod(F.hash(*order), lit(1))]
        self._group = struct(*self._key)
        self._cuts, self._most_cuts = self._find_cuts(
            rows, rows.count() if row_count is None else row_count
        )

    def calculate(
        self, rows: DataFrame, **calculations: WindowCalculation
    ) -> DataFrame:
        """Add a column for each calculation."""
        if not self._most_cuts:
            window = Window.partitionBy(*self._key).orderBy(*self._order)
            return rows.withColumns(
                {name: calc.within(window) for name, calc in calculations.items()}
            )
        chunked_df = self._with_chunks(rows, "left")
        window = Window.partitionBy(*self._key, "_chunk").orderBy(*self._order)
        windowed_df = chunked_df.withColumns(
            {name: calc.within(window) for name, calc in calculations.items()}
        )
        join_condition = (self._group == col("_group")) & (
            col("_chunk") == col("_carry_to")
        )
        # Safe to broadcast: only split groups have summaries, so there are at most two per boundary.
        joined_df = windowed_df.join(
            broadcast(self._carries(rows, calculations)), join_condition, "left"
        )
        result_columns = (
            calc.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, calc in calculations.items()
        )
        return joined_df.select(*rows.columns, *result_columns)

    def _find_cuts(self, rows: DataFrame, total: int) -> tuple[DataFrame | None, int]:
        """Return each large group's sorted chunk boundaries and the maximum boundary count per group."""
        num_chunks = min(
            _CHUNKS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_CHUNKS
        )
        rows_per_chunk = max(MIN_CHUNK_ROWS, total // num_chunks)
        if total <= rows_per_chunk:
            return None, 0
        samples_per_chunk = min(_SAMPLES_PER_CHUNK, rows_per_chunk)
        sort_keys_df = rows.select(
            self._group.alias("_group"), self._position.alias("cut")
        )
        sample_df = sort_keys_df.sample(
            fraction=samples_per_chunk / rows_per_chunk, seed=0
        )
        row_number = F.row_number().over(Window.partitionBy("_group").orderBy("cut"))
        boundaries_df, metrics = materialize_with_metrics(
            sample_df.withColumn("nth", row_number)
            .filter(col("nth") % samples_per_chunk == 0)
            .groupBy("_group")
            .agg(sort_array(collect_list("cut")).alias("_cuts")),
            most=F.max(size("_cuts")),
        )
        return boundaries_df, metrics["most"] or 0

    def _with_chunks(self, rows: DataFrame, how: str) -> DataFrame:
        """Add ``_chunk``, the number of boundaries before the row. A left join keeps unsplit groups, with null."""
        # Safe to broadcast: the sample size is fixed, so any input has at most about MAX_CHUNKS boundaries.
        chunked_df = rows.join(broadcast(self._cuts), self._group == col("_group"), how)
        chunked_df = chunked_df.withColumn("_chunk", when(col("_cuts").isNotNull(), 0))
        chunk_index = col("_chunk")
        # Unroll the binary search so that it stays in generated code.
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_past_boundary = get("_cuts", chunk_index + (2**bit - 1)) < self._position
            chunked_df = chunked_df.withColumn(
                "_chunk",
                when(is_past_boundary, chunk_index + 2**bit).otherwise(chunk_index),
            )
        # The optimizer traces a join key back through every projection, tripling the work with each one.
        # It stops at a generator, so explode acts as an optimization barrier.
        return chunked_df.drop("_group", "_cuts").withColumn(
            "_chunk", explode(array(chunk_index))
        )

    def _carries(
        self, rows: DataFrame, calculations: dict[str, WindowCalculation]
    ) -> DataFrame:
        summaries_df = (
            self._with_chunks(rows, "inner")
            .groupBy(self._group.alias("_group"), "_chunk")
            .agg(
                *(
                    calc.summary(self._position).alias(name)
                    for name, calc in calculations.items()
                )
            )
        )
        group_window = Window.partitionBy("_group").orderBy("_chunk")
        carry_columns = (
            calc.carry(col(name), group_window).alias(f"_carried_{name}")
            for name, calc in calculations.items()
        )
        return summaries_df.select(
            "_group", col("_chunk").alias("_carry_to"), *carry_columns
        )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from`` at or before ``event_time``.

    ``versions_df`` must have one row per key and ``valid_from``. Both sides are unioned and sorted once,
    so the work is linear in the number of events and versions per key. Null keys and times never match.
    """
    value_columns = [
        name for name in versions_df.columns if name not in (key, valid_from)
    ]
    version_starts_df = versions_df.dropna(subset=[key, valid_from]).select(
        key, col(valid_from).alias(event_time), struct(*value_columns).alias("_version")
    )
    timeline_df = events_df.unionByName(version_starts_df, allowMissingColumns=True)
    timeline_df = timeline_df.withColumn("_is_event", col("_version").isNull())
    groups = OrderedGroups(timeline_df, [key], [event_time, "_is_event", event_id])
    filled_df = groups.calculate(timeline_df, _in_force=last_non_null(col("_version")))
    return filled_df.filter("_is_event").select(*events_df.columns, "_in_force.*")
