"""Toxicity scoring with a weighted lexicon, matched in a single Aho-Corasick pass over each text."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starload.llm.arrays import Ragged
from starload.llm.frames import map_texts
from starload.llm.labels import with_prediction
from starload.llm.safety.folding import normalize_text

# Common benign phrases that contain an otherwise offensive word.
ALLOWLIST_PHRASES = (
    "circus clown*",
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

PRIOR_WORDS = 50
"""Smoothing term added to the word count so that a single match doesn't flag a very short text."""


class Match(NamedTuple):
    """The span of an entry in normalized text, from the preceding space to the space after its last word."""

    start: int
    end: int
    entry: str


class Matcher:
    """Finds lexicon entries in normalized text.

    An entry is a word or phrase matched on word boundaries. A trailing ``*`` matches its last word as a prefix.
    """

    def __init__(self, terms: Iterable[str], allowlist: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for entries, is_allowlisted in ((terms, False), (allowlist, True)):
            for entry in entries:
                pattern = (
                    normalize_text(entry).rstrip()
                    if entry.endswith("*")
                    else normalize_text(entry)
                )
                if pattern.strip():
                    self._automaton.add_word(
                        pattern, (len(pattern), entry, is_allowlisted)
                    )

    def matches(self, normalized: str) -> list[Match]:
        """Return all term matches that are not contained in an allowlist match."""
        matches_by_kind: tuple[list[Match], list[Match]] = [], []
        if self._automaton.kind == ahocorasick.TRIE:
            self._automaton.make_automaton()
        for last, (length, entry, is_allowlisted) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            matches_by_kind[is_allowlisted].append(
                Match(last - length + 1, normalized.index(" ", last), entry)
            )
        term_matches = matches_by_kind[False]
        allowlist_matches = sorted(matches_by_kind[True])
        starts = [match.start for match in allowlist_matches]
        max_ends = [-1, *accumulate((match.end for match in allowlist_matches), max)]
        return [
            term
            for term in term_matches
            if max_ends[bisect_right(starts, term.start)] < term.end
        ]


class Lexicon(NamedTuple):
    """Positively weighted terms, allowlisted phrases, and the cutoff used to convert match density to a score."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLIST_PHRASES
    cutoff: float = 0.1
    """The match density that gives a score of 0.5."""

    def matcher(self) -> Matcher:
        """Build a matcher for all terms and allowlisted phrases."""
        return Matcher(self.weights, self.exceptions)

    def density(self, normalized: str, matcher: Matcher) -> float:
        """Return the total match weight divided by the square root of the smoothed word count.

        Only the highest-weighted match at each start position counts. The square root keeps a toxic
        passage detectable in a long text while still discounting isolated matches.
        """
        max_weight_by_start: dict[int, float] = {}
        for start, _, entry in matcher.matches(normalized):
            max_weight_by_start[start] = max(
                max_weight_by_start.get(start, 0), self.weights[entry]
            )
        return sum(max_weight_by_start.values()) / math.sqrt(
            normalized.count(" ") - 1 + PRIOR_WORDS
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` and ``predicted`` columns. Texts that are null, empty or have no matches score 0."""

        def score_batch(texts: Ragged) -> pa.Array:
            matcher = self.matcher()
            normalized_texts = (
                normalize_text(content.decode(errors="replace"))
                for content in texts.as_bytes()
            )
            odds = [
                (self.density(normalized, matcher) / self.cutoff) ** 2
                for normalized in normalized_texts
            ]
            return pa.array([x / (1 + x) for x in odds], pa.float64())

        return with_prediction(
            docs, map_texts(col(text_col), score_batch, "double", 16 << 20)
        )
