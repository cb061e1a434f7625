"""Exact overlap checks that verify whether a document span copies or paraphrases a benchmark item."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starload.llm.leakage.passages import to_term_ids


class Evidence(NamedTuple):
    """Overlap metrics between a benchmark item and a document span."""

    in_order: float
    """Length of the longest common subsequence, as a fraction of the item's word count."""
    content: float
    """IDF-weighted fraction of the item's distinct words found in the span, in any order."""
    answer: float
    """Same as ``content``, for the words of the item's answer."""
    verbatim: int
    """Length of the longest contiguous match, in words."""


class Criteria(NamedTuple):
    """Thresholds for classifying a document span as a leak."""

    min_cosine: float = 0.35
    """Minimum cosine similarity for a passage pair to be a candidate. Exact excerpts bypass this check."""
    min_content: float = 0.5
    """Minimum ``content`` score for a copy or paraphrase, so common words in order are not enough."""
    copy_in_order: float = 0.65
    """Minimum ``in_order`` score for a copy, whether or not the answer is present."""
    paraphrase_in_order: float = 0.35
    """Minimum ``in_order`` score for a paraphrase, which also requires the answer to be present."""
    min_answer: float = 0.7
    excerpt_words: int = 13
    """A contiguous match of this many words is a leak, regardless of item length."""

    def are_met(self, evidence: Evidence) -> bool:
        """Return whether the evidence indicates an excerpt, a copy or a paraphrase."""
        if evidence.verbatim >= self.excerpt_words:
            return True
        min_in_order = (
            self.paraphrase_in_order
            if evidence.answer >= self.min_answer
            else self.copy_in_order
        )
        return (
            evidence.content >= self.min_content and evidence.in_order >= min_in_order
        )


def common_subsequence_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP column (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    column = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = column & mask
        column = (column + matched | column - matched) & full_mask
    return len(left) - column.bit_count()


def common_run_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest contiguous run of words common to both sequences."""
    positions = defaultdict(list)
    for position, word in enumerate(left):
        positions[word].append(position)
    longest, run_lengths = 0, {}
    for word in right:
        run_lengths = {
            position: run_lengths.get(position - 1, 0) + 1
            for position in positions.get(word, ())
        }
        longest = max([longest, *run_lengths.values()])
    return longest


def compute_evidence(
    item: np.ndarray, answer: np.ndarray, span: np.ndarray, idf: np.ndarray
) -> Evidence:
    """Compute overlap metrics from the word fingerprints of an item, its answer and a document span."""
    item_words = item.tolist()
    span_words = span.tolist()
    span_vocab = set(span_words)

    def weighted_recall(words: np.ndarray) -> float:
        weights = dict(zip(words.tolist(), idf[to_term_ids(words)].tolist()))
        return sum(
            weight for word, weight in weights.items() if word in span_vocab
        ) / sum(weights.values())

    lcs_ratio = common_subsequence_length(item_words, span_words) / len(item)
    return Evidence(
        lcs_ratio,
        weighted_recall(item),
        weighted_recall(answer),
        common_run_length(item_words, span_words),
    )
