"""Compact shingle set representations for similarity joins."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starload.llm.arrays import (
    Ragged,
    change_mask,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from starload.llm.blocks import Block, Blocks
from starload.llm.frames import checkpoint
from starload.llm.lookups import MESSAGE_SCHEMA, ShardRouter, answer, unpack_records
from starload.llm.words import sequence_fingerprints, split_words

_SETS_SCHEMA = (
    "node bigint, doc_id bigint, size bigint, digest binary, "
    "unique bigint, prefix array<bigint>, shared binary"
)
_SHINGLE_COUNT_DTYPE = np.dtype([("shingle", np.uint32), ("docs", np.uint8)])
_LEVELS_PER_DOUBLING = 4


class _Shingles(NamedTuple):
    distinct: np.ndarray
    """The distinct fingerprints in a block, in ascending order."""
    sets: Ragged
    """Each document's set, as sorted indices into ``distinct``."""


def shingle_sets(
    blocks: Blocks, shingle_words: int, threshold: Fraction, doc_id: str, shards: int
) -> DataFrame:
    """Return one row per document with ``node`` (its corpus position), ``doc_id`` and a shingle set summary.

    ``size`` and ``digest`` describe the full set, and ``unique`` counts shingles found in no other document.
    ``shared`` holds the rest as sorted 64-bit fingerprints. ``prefix`` lists the rarest of those, enough
    that any two sets meeting the threshold have one in common (Chaudhuri et al., 2006). Both are empty
    for a set with too many unique shingles to meet the threshold.
    """
    id_column = blocks.column_number(doc_id)

    def count_shingles(block: Block) -> list:
        distinct, sets = _extract_shingles(block.texts, shingle_words)
        counts = np.empty(len(distinct), _SHINGLE_COUNT_DTYPE)
        counts["shingle"], counts["docs"] = distinct, np.minimum(
            np.bincount(sets.values), 255
        )
        return ShardRouter(block.number, distinct, shards).parcels(counts)

    def summarize_sets(block: Block, responses: pa.Table) -> list:
        distinct, sets = _extract_shingles(block.texts, shingle_words)
        log_freq = ShardRouter(block.number, distinct, shards).records(
            responses, np.uint8
        )[sets.values]
        full_sets = Ragged(distinct[sets.values], sets.offsets)
        size = full_sets.lengths
        unique_count = full_sets.sums(log_freq == 0)
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        prefix_length = np.clip(size - min_overlap + 1 - unique_count, 0, size)
        shared_mask = (log_freq > 0) & np.repeat(prefix_length > 0, size)
        shared = full_sets.filter(shared_mask)
        rarest_first = np.argsort(
            parent_indices(shared.lengths) << 8 | log_freq[shared_mask], kind="stable"
        )
        prefix = shared.values[rarest_first[ranges(shared.offsets[:-1], prefix_length)]]
        return [
            block.origin + np.arange(len(full_sets)),
            block.rows.column(id_column),
            size,
            [xxhash.xxh3_128_digest(content) for content in full_sets.as_bytes()],
            unique_count,
            Ragged(prefix.view(np.int64), lengths_to_offsets(prefix_length)).to_lists(),
            shared.to_binary(),
        ]

    log_frequencies = checkpoint(
        answer(blocks.map(count_shingles, MESSAGE_SCHEMA), _log_doc_frequency)
    )
    return blocks.map(summarize_sets, _SETS_SCHEMA, log_frequencies)


def _extract_shingles(texts: Ragged, width: int) -> _Shingles:
    lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    words = split_words(Ragged(lowercased, texts.offsets)).fingerprints()
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    doc_idx = parent_indices(counts)
    fingerprints = sequence_fingerprints(
        words.values, ranges(words.offsets[:-1], counts), widths[doc_idx]
    )
    distinct, codes = np.unique(fingerprints, return_inverse=True)
    packed = np.sort(doc_idx << 32 | codes)
    return _Shingles(
        distinct,
        Ragged(packed.astype(np.int32), lengths_to_offsets(counts)).filter(
            change_mask(packed)
        ),
    )


def _log_doc_frequency(parcels: pa.Table) -> np.ndarray:
    """Return each shingle's log-scaled document frequency. May overestimate, but 0 always means one document."""
    counts = unpack_records(parcels, _SHINGLE_COUNT_DTYPE)
    _, codes = np.unique(counts["shingle"], return_inverse=True)
    return (_LEVELS_PER_DOUBLING * np.log2(np.bincount(codes, counts["docs"]))).astype(
        np.uint8
    )[codes]
