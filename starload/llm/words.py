"""Vectorized word splitting, and 64-bit fingerprints of words and word sequences."""

from typing import NamedTuple

import numpy as np

from starload.llm.arrays import Ragged, lengths_to_offsets, ranges

# The multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)

BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection that maps similar inputs to unrelated outputs."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


class Words(NamedTuple):
    """Word spans for a batch of texts, indexed consecutively across the batch."""

    content: np.ndarray
    """The concatenated bytes of all texts."""
    starts: np.ndarray
    """The byte offset of each word in ``content``."""
    lengths: np.ndarray
    """The length of each word in bytes."""
    offsets: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    def fingerprints(self, seed: int = 0) -> Ragged:
        """Return the word fingerprints of each text. Different seeds give independent fingerprints."""
        blocks = sliding_uint64(self.content)

        def hash_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            block = blocks[start] & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(block + mix64(remaining_bytes + (seed << 32)))

        hashes = hash_block(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        block_offsets = 8 * ranges(1, tail_block_counts)
        tail_hashes = hash_block(
            self.starts[word_indices] + block_offsets,
            self.lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return Ragged(hashes, self.offsets)


def split_words(texts: Ragged, word_mask: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of bytes selected by ``word_mask`` (default: all but ASCII whitespace)."""
    if word_mask is None:
        word_mask = ~is_space(texts.values)
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return Words(
        texts.values, starts, ends - starts + 1, np.searchsorted(starts, texts.offsets)
    )


def window_starts(offsets: np.ndarray, window_size: int) -> Ragged:
    """Return the start index of every sliding window of ``window_size`` words within each text."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return Ragged(ranges(offsets[:-1], counts), lengths_to_offsets(counts))


def sequence_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Fingerprint each span of word hashes with a rolling hash, at a cost independent of the span's length."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), _INVERSE_HASH_BASE, np.uint64)
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
