"""Remove word windows that occur in an earlier document, using a count-min sketch as a prefilter.

1. Each block builds a sketch of its windows. The merged sketch never underestimates, so a window with
   an estimated count of one is guaranteed to be unique. This costs four bytes per window.
2. Only the remaining windows are grouped by their full 128-bit fingerprints to find the smallest document
   id for each. This also eliminates the sketch's false positives.
3. Each block removes the windows that first occur in an earlier document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starload.llm.arrays import Ragged, span_mask, min_by_code, lengths_to_offsets
from starload.llm.blocks import BLOCK_BYTES, Block, Blocks
from starload.llm.dedup.count_min import PartialSketch, merge_and_estimate
from starload.llm.frames import checkpoint
from starload.llm.lookups import MESSAGE_SCHEMA, ShardRouter, answer, unpack_records
from starload.llm.words import (
    Words,
    is_space,
    sequence_fingerprints,
    split_words,
    window_starts,
)

_OCCURRENCE_DTYPE = np.dtype([("window", np.uint64, 2), ("doc_id", np.int64)])
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 50,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces.

    A word is removed if it is in a window of ``window_words`` consecutive words that also occurs in a document
    with a smaller integer id. Words are split on ASCII whitespace and compared without normalization.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Texts shorter
    than a window keep all their words; a null text has no words.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    blocks = Blocks.stored(docs, text, block_bytes)
    shards = blocks.shards(block_bytes)
    id_column = blocks.column_number(doc_id)

    def build_windows(block: Block) -> _Windows:
        return _Windows(block, id_column, window_words, shards)

    def emit_candidates(block: Block, estimates: pa.Table) -> list:
        return _CandidateWindows(build_windows(block), estimates).parcels()

    def deduplicate_block(
        block: Block, estimates: pa.Table, duplicate_flags: pa.Table
    ) -> list:
        windows = build_windows(block)
        starts = _CandidateWindows(windows, estimates).later_copies(duplicate_flags)
        return _remove_words(
            windows.words,
            span_mask(starts, starts + window_words, len(windows.words.starts)),
        )

    sketches = blocks.map(
        lambda block: build_windows(block).sketch.parcels(), MESSAGE_SCHEMA
    )
    estimates = checkpoint(answer(sketches, merge_and_estimate))
    duplicate_flags = checkpoint(
        answer(
            blocks.map(emit_candidates, MESSAGE_SCHEMA, estimates),
            _occurs_in_earlier_doc,
        )
    )
    return blocks.annotate(
        deduplicate_block,
        "n_words bigint, n_removed bigint, kept_text string",
        estimates,
        duplicate_flags,
    )


class _Windows:
    """All word windows in a block, with the first 64 bits of their fingerprints."""

    def __init__(self, block: Block, id_column: int, width: int, shards: int):
        self.block = block.number
        self.width = width
        self.shards = shards
        self.words = split_words(block.texts)
        starts = window_starts(self.words.offsets, width)
        doc_ids = (
            block.rows.column(id_column)
            .cast(pa.int64())
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()
        )
        self.starts = starts.values
        self.doc_ids = np.repeat(doc_ids, starts.lengths)
        self.keys = sequence_fingerprints(
            self.words.fingerprints().values, self.starts, width
        )
        self.sketch = PartialSketch(block.number, self.keys, shards)


class _CandidateWindows:
    """A block's potentially duplicated windows, each with the smallest id it occurs under in that block."""

    def __init__(self, windows: _Windows, estimates: pa.Table):
        is_candidate = windows.sketch.estimates(estimates) > 1
        self._starts = windows.starts[is_candidate]
        self._doc_ids = windows.doc_ids[is_candidate]
        second_hash = sequence_fingerprints(
            windows.words.fingerprints(seed=1).values, self._starts, windows.width
        )
        fingerprints = np.column_stack([windows.keys[is_candidate], second_hash])
        self._claims, self._claim_of_window = _first_occurrences(
            fingerprints, self._doc_ids
        )
        self._route = ShardRouter(
            windows.block, self._claims["window"][:, 1], windows.shards
        )

    def parcels(self) -> list:
        return self._route.parcels(self._claims)

    def later_copies(self, duplicate_flags: pa.Table) -> np.ndarray:
        """Return the start word indices of windows that also occur under a smaller id, in any block."""
        in_other_block = self._route.records(duplicate_flags, bool)[
            self._claim_of_window
        ]
        return self._starts[
            in_other_block
            | (self._doc_ids > self._claims["doc_id"][self._claim_of_window])
        ]


def _first_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows with their smallest ids, and each input window's index into them."""
    distinct, codes = Ragged(
        fingerprints.ravel(), 2 * np.arange(len(doc_ids) + 1)
    ).distinct()
    occurrences = np.empty(len(distinct), _OCCURRENCE_DTYPE)
    occurrences["window"] = distinct.values.reshape(-1, 2)
    occurrences["doc_id"] = min_by_code(codes, doc_ids, len(distinct))
    return occurrences, codes


def _occurs_in_earlier_doc(parcels: pa.Table) -> np.ndarray:
    occurrences = unpack_records(parcels, _OCCURRENCE_DTYPE)
    earliest, codes = _first_occurrences(occurrences["window"], occurrences["doc_id"])
    return occurrences["doc_id"] > earliest["doc_id"][codes]


def _remove_words(words: Words, remove_mask: np.ndarray) -> list:
    word_bytes = Ragged(
        words.content[~is_space(words.content)], lengths_to_offsets(words.lengths)
    )
    kept_indices = Ragged(np.arange(len(remove_mask)), words.offsets).filter(
        ~remove_mask
    )
    word_lists = pa.LargeListArray.from_arrays(
        kept_indices.offsets, word_bytes.to_binary().take(kept_indices.values)
    )
    kept_text = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
    word_counts = np.diff(words.offsets)
    return [
        word_counts,
        word_counts - kept_indices.lengths,
        kept_text.view(pa.large_string()),
    ]
