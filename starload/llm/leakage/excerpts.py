"""Exact-match retrieval of benchmark passages by word n-gram, regardless of how common the words are."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from starload.llm.arrays import Ragged, change_mask, parent_indices, portions, ranges
from starload.llm.leakage.passages import STRIDE, Passages
from starload.llm.words import sequence_fingerprints, window_starts

_PAIRS_PER_BATCH = 1 << 13


class ExcerptIndex(NamedTuple):
    """Inverted index from n-grams of ``width`` words to the passages they start in, sorted by fingerprint."""

    width: int
    fingerprints: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(cls, words: Ragged, passages: Passages, width: int) -> Self:
        """Build the index from the output of ``normalized_word_fingerprints`` and its passages."""
        return cls(
            width, *_distinct_pairs(*_window_fingerprints(words, passages, width))
        )

    def search(
        self, words: Ragged, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query passage, indexed passage) pairs in which the same n-gram starts."""
        if not len(self.fingerprints):
            return
        fingerprints, query_ids = _window_fingerprints(words, passages, self.width)
        offsets = np.searchsorted(self.fingerprints, fingerprints)
        in_index = self.fingerprints.take(offsets, mode="clip") == fingerprints
        query_ids, offsets = _distinct_pairs(query_ids[in_index], offsets[in_index])
        counts = (
            np.searchsorted(self.fingerprints, self.fingerprints[offsets], "right")
            - offsets
        )
        for start, end in portions(counts, _PAIRS_PER_BATCH):
            match_ids = self.passages[ranges(offsets[start:end], counts[start:end])]
            yield _distinct_pairs(
                np.repeat(query_ids[start:end], counts[start:end]), match_ids
            )


def _window_fingerprints(
    words: Ragged, passages: Passages, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's fingerprint and the last passage that contains its first word."""
    starts = window_starts(words.offsets, width)
    text_ids = parent_indices(starts.lengths)
    bounds = np.searchsorted(passages.text, np.arange(len(words) + 1))
    passage_ids = np.minimum(
        bounds[text_ids] + ranges(0, starts.lengths) // STRIDE, bounds[text_ids + 1] - 1
    )
    return sequence_fingerprints(words.values, starts.values, width), passage_ids


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (left, right) pairs and return them in ascending order."""
    order = np.lexsort((right, left))
    order = order[change_mask(left[order], right[order])]
    return left[order], right[order]
