"""Per-document text statistics and the features derived from them for the quality models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asin, col, greatest, lit, log, log1p, sqrt

from starload.llm.arrays import Ragged, change_mask, span_mask, parent_indices
from starload.llm.frames import map_texts
from starload.llm.words import (
    is_space,
    mix64,
    sequence_fingerprints,
    split_words,
    window_starts,
)

REPEAT_WINDOW_WORDS = 8
SHORT_WORD_BYTES = 3

# Count field -> the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}
COUNT_FIELDS = (
    *_CHARACTER_CLASSES,
    "word_chars",
    "n_words",
    "n_short_words",
    "n_echoes",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Ratio feature -> (numerator field, denominator field).
_RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "short_words": ("n_short_words", "n_words"),
    "echoes": ("n_echoes", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
}
FEATURES = ("length", "brevity", "word_length", *_RATIO_FEATURES)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``statistics`` struct with the ``COUNT_FIELDS`` of each full text. All counts are 0 for null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_echoes``
    counts words equal to the previous word. ``n_repeat_words`` counts the words covered by 8-grams that
    occur at least twice in the text, including the first occurrence. Lines are split on line feeds and
    blank lines are ignored; a line is a duplicate if it equals an earlier one.
    """
    fields = ",".join(f"{name}:bigint" for name in COUNT_FIELDS)
    return docs.withColumn(
        "statistics", map_texts(col(text_col), _compute_statistics, f"struct<{fields}>")
    )


def feature_vector() -> Column:
    """Build an array column of the ``FEATURES`` from ``statistics``. Values are finite for every text.

    Lengths are log-transformed and ratios are arcsine-square-root-transformed to stabilize their variance.
    """
    counts = col("statistics")
    smoothed_word_count = counts["n_words"] + 1
    ratios = (
        counts[num] / greatest(counts[denom], lit(1))
        for num, denom in _RATIO_FEATURES.values()
    )
    return array(
        log(smoothed_word_count),
        1 / sqrt(smoothed_word_count),
        log1p(counts["word_chars"] / smoothed_word_count),
        *(asin(sqrt(ratio)) for ratio in ratios),
    )


def _compute_statistics(texts: Ragged) -> pa.Array:
    counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _character_counts(texts: Ragged) -> dict[str, np.ndarray]:
    content = texts.values.tobytes()
    byte_values = np.arange(256)
    class_masks = {
        name: np.isin(byte_values, list(chars))
        for name, chars in _CHARACTER_CLASSES.items()
    }
    class_masks["other"] = is_space(byte_values) | (byte_values >> 6 == 0b10)
    counts = {}
    for name, mask in class_masks.items():
        positions = np.flatnonzero(
            np.frombuffer(content.translate(mask.tobytes()), bool)
        )
        counts[name] = np.diff(np.searchsorted(positions, texts.offsets))
    return counts | {"word_chars": texts.lengths - counts["other"]}


def _word_counts(texts: Ragged) -> dict[str, np.ndarray]:
    words = split_words(texts)
    hashes = words.fingerprints()
    windows = window_starts(words.offsets, REPEAT_WINDOW_WORDS)
    keys = sequence_fingerprints(hashes.values, windows.values, REPEAT_WINDOW_WORDS)
    keys += np.repeat(mix64(np.arange(len(texts))), windows.lengths)
    _, inverse, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = windows.values[key_counts[inverse] > 1]
    return {
        "n_words": hashes.lengths,
        "n_short_words": hashes.sums(words.lengths <= SHORT_WORD_BYTES),
        "n_echoes": hashes.sums(
            ~change_mask(hashes.values, parent_indices(hashes.lengths))
        ),
        "n_repeat_words": hashes.sums(
            span_mask(repeated, repeated + REPEAT_WINDOW_WORDS, len(hashes.values))
        ),
    }


def _line_counts(texts: Ragged) -> dict[str, np.ndarray]:
    counts = np.zeros((2, len(texts)), np.int64)
    for row, content in enumerate(texts.as_bytes()):
        lines = list(filter(bytes.strip, content.split(b"\n")))
        counts[:, row] = len(lines), len(lines) - len(set(lines))
    return {"n_lines": counts[0], "n_dup_lines": counts[1]}
