"""A sharded count-min sketch that scales with the corpus without having to fit on one machine.

The sketch is *blocked*: each key maps to a shard, a line within that shard, and one counter in each of
the line's rows. All counters for a key therefore fit in one 31-bit address. Counts saturate at two,
since only unique and duplicate keys need to be distinguished. A partial sketch, covering part of the
corpus, is sparse and is stored as a list of the addresses it has counted.
"""

import numpy as np
import pyarrow as pa

from starload.llm.lookups import ShardRouter, unpack_records

_LINE_BITS = 16
_ROWS = 3
_COUNTER_BITS = 5
_SEEN_TWICE_FLAG = 1 << (_LINE_BITS + _ROWS * _COUNTER_BITS)


class PartialSketch:
    """A sparse count-min sketch of one block's 64-bit keys."""

    def __init__(self, block: int, keys: np.ndarray, shards: int):
        cells, self._cell_of_key, counts = np.unique(
            keys & ~np.uint64(_SEEN_TWICE_FLAG), return_inverse=True, return_counts=True
        )
        self._entries = cells.astype(np.uint32) | (counts > 1) * np.uint32(
            _SEEN_TWICE_FLAG
        )
        self._route = ShardRouter(block, cells, shards)

    def parcels(self) -> list:
        """Return the sketch entries partitioned by shard."""
        return self._route.parcels(self._entries)

    def estimates(self, responses: pa.Table) -> np.ndarray:
        """Return each key's count from the merged sketch, capped at 2. Duplicates are never reported as 1."""
        return self._route.records(responses, np.uint8)[self._cell_of_key]


def merge_and_estimate(parcels: pa.Table) -> np.ndarray:
    """Merge one shard of all partial sketches and return the minimum counter for each address, capped at 2."""
    entries = unpack_records(parcels, np.uint32)
    seen_twice = entries >= _SEEN_TWICE_FLAG
    line_offsets = (entries & ((1 << _LINE_BITS) - 1)) << _COUNTER_BITS
    estimates = np.full(len(entries), 2)
    for row in range(_ROWS):
        counter_indices = line_offsets | (
            entries >> (_LINE_BITS + row * _COUNTER_BITS)
        ) & ((1 << _COUNTER_BITS) - 1)
        merged_counts = np.bincount(np.r_[counter_indices, counter_indices[seen_twice]])
        np.minimum(estimates, merged_counts[counter_indices], out=estimates)
    return estimates.astype(np.uint8)
