"""Initial ranks for prefix doubling, computed by grouping suffixes on their leading bytes (the *seed*).

A position's rank is the smallest corpus position with the same seed. Seeds are compared byte by byte;
hashes only determine which shard compares them.

Seeds are sharded by their *anchor*, the minimum hash of their n-grams (a minimizer: Roberts et al.,
2004). Adjacent seeds usually share an anchor, so they are shuffled as one span of text, a *tile*. Anchors
are counted first: a suffix with a unique anchor is itself unique, so its text is never shuffled.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starload.llm.arrays import (
    Ragged,
    change_mask,
    min_by_code,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from starload.llm.blocks import Block, Blocks
from starload.llm.dedup.rank_runs import RUNS_SCHEMA, Runs
from starload.llm.frames import checkpoint
from starload.llm.lookups import (
    MESSAGE_SCHEMA,
    ShardRouter,
    answer,
    lists_in,
    unpack_records,
)
from starload.llm.words import BYTE_MASKS, sliding_uint64, mix64

CROWD = 20_000
"""Skew threshold. An anchor with more distinct tiles is a hot key, and its seeds are sharded individually."""

_UNIQUE, _REPEATED, _CROWDED = range(3)
_ANCHOR_STATS_DTYPE = np.dtype(
    [("anchor", np.uint32), ("repeated", bool), ("variants", np.uint16)]
)
_TILE_DTYPE = np.dtype([("position", np.int64), ("repeated", bool)])
_PIECE_DTYPE = np.dtype([("length", np.uint8), ("rank", np.int64)])
_HASH_BATCH_SIZE = 1 << 16


def seed_ranks(
    blocks: Blocks, seed: int, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return rank runs based on the first ``seed`` bytes, for all positions within a repeat of ``min_bytes``.

    ``seed`` must be 1 or at most half of ``min_bytes``. This ensures that a self-overlapping repeat still
    spans two tiles, so their anchor is counted as repeated.
    """
    stats_shards = blocks.shards(2 * block_bytes)
    text_shards = blocks.shards(-(-block_bytes // 4))

    def build_tiles(block: Block) -> _Tiles:
        return _Tiles(block, seed, min_bytes, stats_shards)

    def find_candidates(block: Block, kinds: pa.Table) -> _CandidateTiles:
        return _CandidateTiles(build_tiles(block), kinds, text_shards)

    def build_runs(block: Block, kinds: pa.Table, ranks: pa.Table) -> list:
        return find_candidates(block, kinds).runs(ranks).columns()

    anchor_kinds = checkpoint(
        answer(
            blocks.map(lambda block: build_tiles(block).census(), MESSAGE_SCHEMA),
            _classify_anchors,
        )
    )
    tile_messages = blocks.map(
        lambda block, kinds: find_candidates(block, kinds).parcels(),
        MESSAGE_SCHEMA,
        anchor_kinds,
    )
    ranks = checkpoint(
        answer(tile_messages, lambda parcels: _rank_seeds(parcels, seed))
    )
    return blocks.map(build_runs, RUNS_SCHEMA, anchor_kinds, ranks)


class _Tiles:
    """A block's seeds grouped into tiles, each with a ``start``, a ``length`` in seeds and a ``doc`` index."""

    def __init__(self, block: Block, seed: int, min_bytes: int, shards: int):
        self.block = block
        self.seed = seed
        self.min_bytes = min_bytes
        texts, ngram_size = block.texts, -(-2 * seed // 5)
        change_points, anchors = _anchors(
            texts.values, ngram_size, seed - ngram_size + 1
        )
        start = np.sort(np.r_[change_points, texts.offsets[:-1][texts.lengths > 0]])
        doc_idx = np.searchsorted(texts.offsets, start, "right") - 1
        length = (
            np.minimum(
                np.r_[start[1:], len(texts.values)],
                texts.offsets[doc_idx + 1] - seed + 1,
            )
            - start
        )
        max_length = seed - ngram_size + 1
        tile_counts = np.where(
            (length > 0) & (texts.lengths[doc_idx] >= min_bytes),
            -(-length // max_length),
            0,
        )
        span_idx = parent_indices(tile_counts)
        span_offset = max_length * ranges(0, tile_counts)
        self.start = start[span_idx] + span_offset
        self.doc = doc_idx[span_idx]
        self.length = np.minimum(length[span_idx] - span_offset, max_length)
        self.anchor = mix64(
            anchors[np.searchsorted(change_points, self.start, "right") - 1]
        )
        self._anchors, self._anchor_of_tile = np.unique(
            self.anchor, return_inverse=True
        )
        self._route = ShardRouter(block.number, self._anchors, shards)

    def census(self) -> list:
        """Build per-anchor messages: whether it repeats in this block, and its number of additional distinct tiles."""
        stats = np.zeros(len(self._anchors), _ANCHOR_STATS_DTYPE)
        stats["anchor"], stats["repeated"] = (
            self._anchors,
            np.bincount(self._anchor_of_tile) > 1,
        )
        repeated_idx = np.flatnonzero(stats["repeated"][self._anchor_of_tile])
        variants, codes = self.text(
            self.start[repeated_idx], self.length[repeated_idx]
        ).distinct()
        variant_anchors = min_by_code(
            codes, self._anchor_of_tile[repeated_idx], len(variants)
        )
        stats["variants"] = np.clip(
            np.bincount(variant_anchors, minlength=len(stats)) - 1, 0, CROWD + 1
        )
        return self._route.parcels(stats)

    def kinds(self, anchor_kinds: pa.Table) -> np.ndarray:
        """Return the kind of each tile's anchor: ``_UNIQUE``, ``_REPEATED`` or ``_CROWDED`` (a hot key)."""
        return self._route.records(anchor_kinds, np.uint8)[self._anchor_of_tile]

    def text(self, start: np.ndarray, length: np.ndarray) -> Ragged:
        """Return the bytes covered by the given spans of seeds."""
        sizes = length + self.seed - 1
        max_width = 2 * self.seed
        rows = sliding_window_view(
            np.r_[self.block.texts.values, np.zeros(max_width, np.uint8)], max_width
        )[start]
        return Ragged(
            rows[np.arange(max_width) < sizes[:, None]], lengths_to_offsets(sizes)
        )


class _CandidateTiles:
    """A block's tiles within spans that have no unique anchor and are long enough to contain a repeat."""

    def __init__(self, tiles: _Tiles, anchor_kinds: pa.Table, shards: int):
        kind = tiles.kinds(anchor_kinds)
        span_idx = np.cumsum(change_mask(kind == _UNIQUE, tiles.doc))
        is_long_enough = (
            np.bincount(span_idx, tiles.length)[span_idx] > tiles.min_bytes - tiles.seed
        )
        part_counts = (
            np.where(kind == _CROWDED, tiles.length, kind == _REPEATED) * is_long_enough
        )
        tile_idx = parent_indices(part_counts)
        is_hot = kind[tile_idx] == _CROWDED
        start = ranges(tiles.start, part_counts)
        self._position = tiles.block.origin + tiles.doc[tile_idx] + start
        self._texts, self._codes = tiles.text(
            start, np.where(is_hot, 1, tiles.length[tile_idx])
        ).distinct()
        self._first = min_by_code(
            self._codes, np.arange(len(tile_idx)), len(self._texts)
        )

        keys = tiles.anchor[tile_idx[self._first]]
        rehash_mask = is_hot[self._first]
        loads = sliding_uint64(self._texts.values)
        seed_starts = self._texts.offsets[:-1][rehash_mask]
        keys[rehash_mask] = _hashes(
            [loads[seed_starts + offset] for offset in _load_offsets(tiles.seed)],
            tiles.seed,
        )
        self._route = ShardRouter(tiles.block.number, keys, shards)

    def parcels(self) -> list:
        """Build messages containing each distinct tile and its first position in the block."""
        records = np.empty(len(self._texts), _TILE_DTYPE)
        records["position"], records["repeated"] = (
            self._position[self._first],
            np.bincount(self._codes) > 1,
        )
        return self._route.parcels(records, self._texts)

    def runs(self, ranks: pa.Table) -> Runs:
        """Return the rank runs of all tiles, excluding unique positions."""
        pieces = self._route.lists(ranks, _PIECE_DTYPE).take(self._codes)
        length = pieces.values["length"].astype(np.int64)
        rank = pieces.values["rank"]
        offsets = lengths_to_offsets(length)
        position = (
            np.repeat(self._position - offsets[pieces.offsets[:-1]], pieces.lengths)
            + offsets[:-1]
        )
        return Runs(position[rank >= 0], length[rank >= 0], rank[rank >= 0]).joined()


def _load_offsets(width: int) -> list[int]:
    """Return the offsets of the 8-byte loads needed to cover ``width`` bytes."""
    return [*range(0, width - 8, 8), max(width - 8, 0)]


def _hashes(loads: list[np.ndarray], width: int) -> np.ndarray:
    hashes = mix64(loads[0] & BYTE_MASKS[min(width, 8)])
    for load in loads[1:]:
        hashes = mix64(hashes + load)
    return hashes


def _anchors(
    content: np.ndarray, ngram_size: int, num_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the minimum hash of the next ``num_ngrams`` n-grams changes, and its values."""
    loads = sliding_uint64(np.r_[content, np.zeros(ngram_size + num_ngrams, np.uint8)])
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(content), _HASH_BATCH_SIZE):
        count = min(_HASH_BATCH_SIZE, len(content) - batch_start) + num_ngrams - 1
        batch = loads[batch_start : batch_start + count + ngram_size].copy()
        min_hashes = _hashes(
            [batch[i : i + count] for i in _load_offsets(ngram_size)], ngram_size
        )
        window_size = 1
        while step := min(window_size, num_ngrams - window_size):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        changed = np.flatnonzero(change_mask(min_hashes))
        change_points.append(batch_start + changed)
        anchors.append(min_hashes[changed])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    changed = change_mask(anchors)
    return change_points[changed], anchors[changed]


def _classify_anchors(parcels: pa.Table) -> np.ndarray:
    stats = unpack_records(parcels, _ANCHOR_STATS_DTYPE)
    _, codes = np.unique(stats["anchor"], return_inverse=True)
    is_repeated = np.bincount(codes, 1 + stats["repeated"]) > 1
    is_hot = np.bincount(codes, stats["variants"]) > CROWD
    return np.select([is_hot, is_repeated], [_CROWDED, _REPEATED], _UNIQUE).astype(
        np.uint8
    )[codes]


def _rank_seeds(parcels: pa.Table, seed: int) -> Ragged:
    """Return the run-length encoded ranks of each tile in a shard. Unique seeds have rank -1."""
    records = unpack_records(parcels, _TILE_DTYPE)
    texts, codes = lists_in(parcels).distinct()
    counts = texts.lengths - seed + 1
    tile_idx = parent_indices(counts)
    position = ranges(min_by_code(codes, records["position"], len(texts)), counts)
    seed_bytes = sliding_window_view(texts.values, seed)[
        ranges(texts.offsets[:-1], counts)
    ]
    seed_codes = Ragged(
        seed_bytes.ravel(), seed * np.arange(len(tile_idx) + 1)
    ).distinct()[1]
    frequencies = np.bincount(
        seed_codes, np.bincount(codes, 1 + records["repeated"])[tile_idx]
    )
    rank = np.where(
        frequencies > 1, min_by_code(seed_codes, position, len(frequencies)), -1
    )[seed_codes]

    piece_starts = np.flatnonzero(
        change_mask(tile_idx, np.where(rank < 0, -1, position - rank))
    )
    pieces = np.empty(len(piece_starts), _PIECE_DTYPE)
    pieces["length"], pieces["rank"] = (
        np.diff(np.r_[piece_starts, len(rank)]),
        rank[piece_starts],
    )
    return Ragged(
        pieces, np.searchsorted(piece_starts, lengths_to_offsets(counts))
    ).take(codes)
