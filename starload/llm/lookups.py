"""Group small entries by key across the corpus and join the results back to their blocks.

Equivalent to ``groupBy(key)`` plus a join, for entries of a few bytes where per-row overhead would dominate.
Each block first pre-aggregates to one entry per key, so a hot key costs one entry per block. It then packs
its entries into one message row (a *parcel*) per *shard* of the key space, and Spark groups the messages by
shard. Responses preserve entry order, so they do not need to carry keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from starload.llm.arrays import Ragged, change_mask, lengths_to_offsets
from starload.llm.frames import arrow_schema, columns_to_numpy

MESSAGE_SCHEMA = "shard bigint, block bigint, entries bigint, records binary, lengths binary, lists binary"
"""Each entry may have a fixed-size record, a list, or both."""

# A list length is encoded as bytes that sum to it. The first byte below this value ends the sequence.
_UINT8_MAX = 255


class ShardRouter:
    """Routes one block's entries to shards by the upper 32 bits of their 64-bit keys."""

    def __init__(self, block: int, keys: np.ndarray, shards: int):
        shard_ids = ((keys >> 32) % shards).astype(np.min_scalar_type(shards))
        self._block = block
        self._order = np.argsort(shard_ids, kind="stable")
        self._shard = shard_ids[self._order]

    def parcels(
        self, records: np.ndarray | None = None, lists: Ragged | None = None
    ) -> list:
        """Pack the block's entries into one message per shard and return the ``MESSAGE_SCHEMA`` columns."""
        shard_starts = np.flatnonzero(change_mask(self._shard))
        return _pack_messages(
            self._shard[shard_starts].astype(np.int64),
            np.full(len(shard_starts), self._block),
            np.r_[shard_starts, len(self._shard)],
            None if records is None else records[self._order],
            None if lists is None else lists.take(self._order),
        )

    def records(self, responses: pa.Table, dtype: DTypeLike) -> np.ndarray:
        """Return the response record for each entry, in the original entry order."""
        return unpack_records(responses.sort_by("shard"), dtype)[
            self._places(responses)
        ]

    def lists(self, responses: pa.Table, dtype: DTypeLike) -> Ragged:
        """Return the response list for each entry, in the original entry order."""
        return lists_in(responses.sort_by("shard"), dtype).take(self._places(responses))

    def _places(self, responses: pa.Table) -> np.ndarray:
        if responses["entries"].to_numpy().sum() != len(self._order):
            raise RuntimeError(
                "the documents changed between two readings; store them first"
            )
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return inverse_order


def unpack_records(parcels: pa.Table, dtype: DTypeLike) -> np.ndarray:
    """Decode the fixed-size records of all entries in the messages."""
    return Ragged.from_binary(parcels["records"], dtype).values


def lists_in(parcels: pa.Table, dtype: DTypeLike = np.uint8) -> Ragged:
    """Decode the variable-length lists of all entries in the messages."""
    length_bytes = Ragged.from_binary(parcels["lengths"]).values
    offsets = lengths_to_offsets(length_bytes)[np.r_[True, length_bytes < _UINT8_MAX]]
    return Ragged(Ragged.from_binary(parcels["lists"], dtype).values, offsets)


def answer(
    parcels: DataFrame, handler: Callable[[pa.Table], np.ndarray | Ragged]
) -> DataFrame:
    """Build response messages. ``handler`` takes a shard's requests and returns a record or list per entry."""
    schema = arrow_schema(MESSAGE_SCHEMA)

    def process_shard(requests: pa.Table) -> pa.Table:
        shard_ids, block_ids, entry_counts = columns_to_numpy(
            requests, "shard", "block", "entries"
        )
        response = handler(requests)
        payload = (None, response) if isinstance(response, Ragged) else (response, None)
        return pa.table(
            _pack_messages(
                shard_ids, block_ids, lengths_to_offsets(entry_counts), *payload
            ),
            schema=schema,
        )

    return parcels.groupBy("shard").applyInArrow(process_shard, MESSAGE_SCHEMA)


def _pack_messages(
    shard: np.ndarray,
    block: np.ndarray,
    bounds: np.ndarray,
    records: np.ndarray | None,
    lists: Ragged | None,
) -> list:
    payload = [pa.nulls(len(shard), pa.binary())] * 3
    if records is not None:
        payload[0] = Ragged(records, bounds).to_binary()
    if lists is not None:
        length_offsets = lengths_to_offsets(lists.lengths // _UINT8_MAX + 1)
        length_bytes = np.full(length_offsets[-1], _UINT8_MAX, np.uint8)
        length_bytes[length_offsets[1:] - 1] = lists.lengths % _UINT8_MAX
        payload[1] = Ragged(length_bytes, length_offsets[bounds]).to_binary()
        payload[2] = Ragged(lists.values, lists.offsets[bounds]).to_binary()
    return [shard, block, np.diff(bounds), *payload]
