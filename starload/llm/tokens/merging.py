"""Byte-pair merging with a heap and a linked list, in O(n log n) for a pre-token of n bytes."""

from heapq import heapify, heappop, heappush
from typing import NamedTuple

REMOVED_SYMBOL = -1
"""Sentinel for a symbol that has been merged into its predecessor."""


class MergeRules(NamedTuple):
    """The adjacent symbol pairs that can be merged, and their priority."""

    byte_symbols: list[int]
    """The symbol for each of the 256 byte values."""
    ranks: dict[int, int]
    """The rank of each mergeable pair, keyed by ``left << 32 | right``."""
    merged: list[int]
    """The symbol produced by each merge, indexed by rank."""


def merge_pairs(pretoken: bytes, rules: MergeRules) -> tuple[list[int], int]:
    """Merge the lowest-ranked adjacent pair (leftmost on ties) until no mergeable pair remains.

    Returns the symbol or ``REMOVED_SYMBOL`` at each position, and the merge count. Heap entries are
    ``rank << 32 | pos``. Entries invalidated by a neighbouring merge are skipped when popped.
    """
    byte_symbols, ranks, merged = rules
    get_rank, size = ranks.get, len(pretoken)
    # Index -1 also reads the trailing REMOVED_SYMBOL, so neither end needs a bounds check.
    symbols = [byte_symbols[byte] for byte in pretoken]
    symbols.append(REMOVED_SYMBOL)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        rank << 32 | pos
        for pos in range(size - 1)
        if (rank := get_rank(symbols[pos] << 32 | symbols[pos + 1])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        entry = heappop(heap)
        rank, pos = entry >> 32, entry & 0xFFFFFFFF
        right_pos = next_pos[pos]
        if get_rank(symbols[pos] << 32 | symbols[right_pos]) != rank:
            continue
        num_merges += 1
        symbols[pos] = symbol = merged[rank]
        symbols[right_pos] = REMOVED_SYMBOL
        predecessor = prev_pos[pos]
        successor = next_pos[right_pos]
        next_pos[pos], prev_pos[successor] = successor, pos
        if (rank := get_rank(symbols[predecessor] << 32 | symbol)) is not None:
            heappush(heap, rank << 32 | predecessor)
        if (rank := get_rank(symbol << 32 | symbols[successor])) is not None:
            heappush(heap, rank << 32 | pos)
    return symbols, num_merges
