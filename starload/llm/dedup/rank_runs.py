"""Run-length encoded suffix ranks and a single prefix-doubling step.

A suffix's rank is the first position with the same prefix. In duplicated text, consecutive positions
therefore have consecutive ranks, so one ``(position, length, rank)`` row can encode a whole run.
A position outside all runs has a unique prefix. One unused position follows each document.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline

from starload.llm.arrays import (
    change_mask,
    min_by_code,
    lengths_to_offsets,
    parent_indices,
    portions,
    ranges,
)
from starload.llm.blocks import POSITION_BITS
from starload.llm.frames import arrow_schema, columns_to_numpy, rebatch_by_key
from starload.operators.joins import salted_join

RUNS_SCHEMA = "block bigint, position bigint, length bigint, rank bigint"

_PAIRS_SCHEMA = "position bigint, length bigint, rank bigint, next_rank bigint"
_PAIR_COLUMNS = ["rank", "next_rank", "length"]
_PIECE_TYPE = "struct<skip:int,size:int,first:bigint>"
_RERANKED_SCHEMA = (
    f"rank bigint, next_rank bigint, length bigint, pieces array<{_PIECE_TYPE}>"
)
# Runs are split where their rank crosses a multiple of this size. Only runs in the same cell can overlap,
# and a cell has fewer than _CELL_SIZE ** 2 distinct runs, no matter how often the text is duplicated.
_CELL_SIZE = 256
_RUNS_PER_BATCH = 4096


class Runs(NamedTuple):
    """The rank runs of one block, sorted by position."""

    position: np.ndarray
    length: np.ndarray
    rank: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Self:
        """Build runs from an Arrow table, sorting by position."""
        return cls(*columns_to_numpy(table.sort_by("position"), *cls._fields))

    def columns(self) -> list:
        """Return the columns in ``RUNS_SCHEMA`` order."""
        return [self.position >> POSITION_BITS, *self]

    def joined(self) -> Self:
        """Merge adjacent runs whose positions and ranks are both contiguous."""
        offsets = lengths_to_offsets(self.length)
        starts = np.flatnonzero(
            change_mask(self.position - offsets[:-1], self.position - self.rank)
        )
        return Runs(
            self.position[starts],
            np.diff(np.r_[offsets[starts], offsets[-1]]),
            self.rank[starts],
        )

    def rank_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank at each position, or -1 if its prefix is unique."""
        run_idx = np.searchsorted(self.position, positions, "right") - 1
        offsets = positions - self.position[run_idx]
        return np.where(
            (run_idx >= 0) & (offsets < self.length[run_idx]),
            self.rank[run_idx] + offsets,
            -1,
        )


def rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return runs pairing each rank with the ``next_rank`` ``offset`` bytes ahead, where neither is unique."""
    schema = arrow_schema(_PAIRS_SCHEMA)

    def build_pairs(rows: pa.Table) -> pa.Table:
        ranks = Runs.from_table(rows).joined()
        bounds = np.r_[ranks.position, ranks.position + ranks.length]
        bounds = np.sort(np.r_[bounds, bounds - offset])
        position, length = bounds[:-1], np.diff(bounds)
        rank = ranks.rank_at(position)
        next_rank = ranks.rank_at(position + offset)
        is_repeated = (length > 0) & (rank >= 0) & (next_rank >= 0)
        cell_counts = np.where(
            is_repeated, (rank + length - 1) // _CELL_SIZE - rank // _CELL_SIZE + 1, 0
        )
        run_idx = parent_indices(cell_counts)
        cell_start = _CELL_SIZE * ranges(rank // _CELL_SIZE, cell_counts)
        run_offset = np.maximum(cell_start - rank[run_idx], 0)
        size = (
            np.minimum(cell_start + _CELL_SIZE - rank[run_idx], length[run_idx])
            - run_offset
        )
        columns = [
            position[run_idx] + run_offset,
            size,
            rank[run_idx] + run_offset,
            next_rank[run_idx] + run_offset,
        ]
        return pa.table(columns, schema=schema)

    return runs.groupBy("block").applyInArrow(build_pairs, _PAIRS_SCHEMA)


def rerank(pairs: DataFrame) -> DataFrame:
    """Sort the pairs, rank each position by the first position with the same pair, and drop unique ones."""
    distinct = pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    # Both ranks increase together within a run, so runs that share a pair have the same rank difference.
    keyed = distinct.selectExpr(
        "*", f"rank DIV {_CELL_SIZE} AS cell", "next_rank - rank AS gap"
    )
    reranked = keyed.orderBy("cell", "gap").mapInArrow(_rerank_sorted, _RERANKED_SCHEMA)
    pieces = salted_join(pairs, reranked, _PAIR_COLUMNS).select(
        "position", inline("pieces")
    )
    return pieces.selectExpr(
        f"shiftright(position, {POSITION_BITS}) AS block",
        "position + skip AS position",
        "bigint(size) AS length",
        "first AS rank",
    )


def _rerank_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for runs in rebatch_by_key(batches, ["cell", "gap"]):
        bounds = np.r_[
            np.flatnonzero(change_mask(*columns_to_numpy(runs, "cell", "gap"))),
            len(runs),
        ]
        for start, end in portions(np.diff(bounds), _RUNS_PER_BATCH):
            chunk = runs.slice(bounds[start], bounds[end] - bounds[start])
            yield from chunk.select(_PAIR_COLUMNS).append_column(
                "pieces", _pieces(chunk)
            ).to_batches()


def _pieces(runs: pa.Table) -> pa.Array:
    """Return the repeated segments of each distinct run, with the position of their first occurrence."""
    cell, gap, rank, length, first, copies = columns_to_numpy(
        runs, "cell", "gap", "rank", "length", "first", "copies"
    )
    # Map all cells onto one axis. Run endpoints split it into intervals, each covered by a fixed set of runs.
    start = np.cumsum(change_mask(cell, gap)) * _CELL_SIZE + rank % _CELL_SIZE
    bounds, bound_idx = np.unique(np.r_[start, start + length], return_inverse=True)
    lower, upper = bound_idx.reshape(2, -1)
    run_idx = parent_indices(upper - lower)
    interval_idx = ranges(lower, upper - lower)
    is_repeated = (np.bincount(interval_idx, copies[run_idx]) > 1)[interval_idx]
    offset_to_first = min_by_code(interval_idx, (first - start)[run_idx], len(bounds))[
        interval_idx
    ]

    piece_starts = np.flatnonzero(change_mask(run_idx, is_repeated, offset_to_first))
    size = np.add.reduceat(np.diff(bounds)[interval_idx], piece_starts)[
        is_repeated[piece_starts]
    ]
    piece_starts = piece_starts[is_repeated[piece_starts]]
    run_idx = run_idx[piece_starts]
    coord = bounds[interval_idx[piece_starts]]
    columns = [
        (coord - start[run_idx]).astype(np.int32),
        size.astype(np.int32),
        coord + offset_to_first[piece_starts],
    ]
    offsets = np.searchsorted(run_idx, np.arange(len(runs) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["skip", "size", "first"])
    )
