"""Voronoi partitioning by Jaccard distance, and an exact similarity join for regions that fit in one task.

Two sets are *linked* if their distance is at most ``radius``. Each set's home region is that of its nearest
pivot. If it is linked to a set in another region, the triangle inequality puts it at most two radii further
from that region's pivot than from its own. Sets in this *window* are replicated to the other region, but only
towards the earlier pivot, so every linked pair shares at least one region (based on Jacox and Samet, 2008).

Unrelated texts are at distance 1 from all pivots and would fall in every window. A final *outer* region
therefore holds the sets with no pivot within ``REACH``, and windows are capped at ``REACH + radius``.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from starload.llm.arrays import Ragged, parent_indices
from starload.llm.frames import columns_to_numpy
from starload.llm.words import mix64

REACH = 0.5
PIVOT_CANDIDATES = 16
SHRINKAGE = 0.9
"""Keep splitting only if the total pair count across regions is at most this fraction of the original."""

_EPSILON = 1e-9
_MAX_MATRIX_CELLS = 1 << 21
_ROWS_PER_BATCH = 256


class ShingleSets(NamedTuple):
    """Shingle sets and their full sizes. Shingles unique to one set may be omitted from ``shared``."""

    node: np.ndarray
    size: np.ndarray
    shared: Ragged

    @classmethod
    def from_table(cls, rows: pa.Table) -> Self:
        """Build from the ``node``, ``size`` and ``shared`` columns of an Arrow table."""
        return cls(
            *columns_to_numpy(rows, "node", "size"),
            Ragged.from_binary(rows["shared"], np.uint64)
        )

    def take(self, rows: np.ndarray) -> Self:
        """Return the sets at the given row indices."""
        return ShingleSets(self.node[rows], self.size[rows], self.shared.take(rows))


class Links(NamedTuple):
    """Edges of the similarity graph, as pairs of nodes."""

    a: np.ndarray
    b: np.ndarray
    similarity: np.ndarray

    @classmethod
    def of_connected(cls, a: np.ndarray, b: np.ndarray) -> Self:
        """Build edges with NaN similarity for transitively connected pairs, dropping self-loops."""
        return cls(a[a != b], b[a != b], np.full((a != b).sum(), np.nan))


def compare(
    left: ShingleSets, right: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard similarities and a ``>= threshold`` mask computed in integer arithmetic."""
    intersection = _intersection_sizes(left.shared, right.shared)
    union = left.size[:, None] + right.size - intersection
    return (
        intersection / union,
        intersection * threshold.denominator >= union * threshold.numerator,
    )


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Count common shingles per pair by multiplying membership matrices, one chunk of columns at a time."""
    encoded = pa.array(np.r_[left.values, right.values]).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), [len(left.values)])
    in_both = np.logical_and(
        *(np.bincount(side, minlength=len(encoded.dictionary)) for side in codes)
    )
    columns = np.where(in_both, np.cumsum(in_both) - 1, -1)
    sides = [
        (len(sets), parent_indices(sets.lengths), columns[side])
        for sets, side in zip((left, right), codes)
    ]
    num_columns = int(in_both.sum())
    step = max(_MAX_MATRIX_CELLS // max(len(left), len(right), 1), 1)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, num_columns, step):
        matrices = []
        for num_rows, row, column in sides:
            in_chunk = (column >= start) & (column < start + step)
            matrices.append(
                np.zeros((num_rows, min(step, num_columns - start)), np.float32)
            )
            matrices[-1][row[in_chunk], column[in_chunk] - start] = 1
        intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
    return intersection


class Regions(NamedTuple):
    """A Voronoi partitioning. Matrices have one row per set and one column per region, outer region last."""

    pivots: np.ndarray
    """The node ID of each pivot."""
    members: np.ndarray
    cores: np.ndarray
    """Whether a set is known to be connected to the pivot, directly or through other candidates."""


def split(sets: ShingleSets, candidates: ShingleSets, threshold: Fraction) -> Regions:
    """Partition sets around pivots chosen more than ``REACH`` apart, so a dense cluster gets only one."""
    similarity, connected = compare(candidates, candidates, threshold)
    pivot_indices: list[int] = []
    for candidate, similarity_row in enumerate(similarity):
        connected |= connected[:, [candidate]] & connected[candidate]
        if (1 - similarity_row[pivot_indices] > REACH).all():
            pivot_indices.append(candidate)

    similarity, cores = compare(
        sets, candidates.take(np.array(pivot_indices)), threshold
    )
    unmatched = np.flatnonzero(
        ~cores.any(axis=1) & (1 - similarity.max(axis=1) <= REACH)
    )
    if len(unmatched):
        cores[unmatched] = (
            compare(sets.take(unmatched), candidates, threshold)[1]
            @ connected[:, pivot_indices]
        )

    radius = float(1 - threshold) + _EPSILON
    distance = np.column_stack([1 - similarity, np.full(len(similarity), REACH)])
    home_region = distance.argmin(axis=1)[:, None]
    min_distance = distance.min(axis=1)[:, None]
    in_window = distance <= np.minimum(min_distance + 2 * radius, REACH + radius)
    members = in_window & (np.arange(distance.shape[1]) <= home_region)
    return Regions(
        candidates.node[pivot_indices], members, np.pad(cores, [(0, 0), (0, 1)])
    )


def brute_force_join(
    left: ShingleSets, right: ShingleSets, threshold: Fraction
) -> Iterator[Links]:
    """Compare all left-right pairs and yield those that meet the threshold, excluding self-matches."""
    for start in range(0, len(left.node), _ROWS_PER_BATCH):
        batch = left.take(
            np.arange(start, min(start + _ROWS_PER_BATCH, len(left.node)))
        )
        similarity, linked = compare(batch, right, threshold)
        row, column = np.nonzero(linked & (batch.node[:, None] != right.node))
        yield Links(batch.node[row], right.node[column], similarity[row, column])


def join_region(
    sets: ShingleSets, threshold: Fraction, every_pair: bool
) -> Iterator[Links]:
    """Run a similarity self-join on a region by recursive partitioning. May yield duplicate links.

    Unless ``every_pair`` is set, core sets are paired only with their region's pivot, and only non-core
    members are compared against the region. If a split prunes too few pairs, all sets are assigned to the
    region with the largest core.
    """
    pending = [sets]
    while pending:
        sets = pending.pop()
        candidates = np.argsort(mix64(sets.node + len(sets.node)))[:PIVOT_CANDIDATES]
        pivots, members, cores = split(sets, sets.take(candidates), threshold)
        cores &= not every_pair
        reduces_pairs = (
            np.square(members.sum(axis=0)).sum() <= SHRINKAGE * len(members) ** 2
        )
        if not reduces_pairs:
            members[:] = np.arange(members.shape[1]) == cores.sum(axis=0).argmax()
        for region in np.flatnonzero(members.sum(axis=0) > 1):
            region_sets = sets.take(np.flatnonzero(members[:, region]))
            is_core = cores[members[:, region], region]
            if reduces_pairs and (~is_core).sum() > PIVOT_CANDIDATES:
                pending.append(region_sets)
                continue
            if is_core.any():
                yield Links.of_connected(
                    np.full(is_core.sum(), pivots[region]), region_sets.node[is_core]
                )
            yield from brute_force_join(
                region_sets.take(np.flatnonzero(~is_core)), region_sets, threshold
            )
